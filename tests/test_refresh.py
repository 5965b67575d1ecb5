"""Refreshed yearly statistics equal those computed in full, after any mix of revisions."""

from __future__ import annotations

import random

import pytest

from tests.conftest import assert_same_rows
from tremora import schemas
from tremora.operators import refresh
from tremora.workspace import run_folder

CATALOG = "id_num long, id string, updated string, time string, mag string, place string"


def invented_download(seed: int, n: int = 60) -> list[tuple]:
    """Events made up for the test; with another seed some are revised, gone or new."""
    rows = []
    for i in range(n):
        rng = random.Random(f"{i} {seed if i % 5 == 0 else 0}")
        if i % 11 or seed % 2:
            rows.append((i, f"e{i}", f"2020-01-0{rng.randint(1, 9)}T00:00:00Z", f"{rng.choice([1990, 2000, 2001])}-05-05T00:00:00Z",
                         rng.choice(["5.0", "5.6", "7.25", "unknown", None, "1e30"]), rng.choice(["near Alpha", "Beta-Alpha", "10 km S of Town, OH", "sea", None])))
    return rows


@pytest.fixture(scope="module")
def dimensions(spark):
    countries = spark.createDataFrame([("A", "Alpha", 1), ("B", "Beta", 2)], schemas.COUNTRIES)
    return countries, spark.createDataFrame([("State", "Ohio", "OH")], "state_type string, name string, abbreviation string")


def test_refreshes_end_equal_to_a_full_computation(spark, dimensions):
    folder = run_folder(spark, "test-refresh")
    refresh.publish_statistics(spark.createDataFrame(invented_download(0), CATALOG), *dimensions, folder)
    for seed in (1, 2, 2, 3):
        download = spark.createDataFrame(invented_download(seed), CATALOG)
        before = refresh.read_statistics(spark, folder)
        changes = refresh.refresh_statistics(download, *dimensions, folder)
        full = run_folder(spark, "test-full")
        refresh.publish_statistics(download, *dimensions, full)
        assert_same_rows(refresh.read_statistics(spark, folder).collect(), refresh.read_statistics(spark, full).collect())
        assert_same_rows(changes.collect(), refresh.statistics_changes(before, refresh.read_statistics(spark, full)).collect())


def test_only_changed_events_are_attributed(spark):
    old = spark.createDataFrame([(1, "a", "t", "5", "p"), (2, "b", "t", "5", None), (3, "c", "t", "5", "p")], "id_num long, id string, time string, mag string, place string")
    new = spark.createDataFrame([(9, "a", "t", "5", "p"), (2, "b", "t", "6", None), (4, "d", "t", "5", "p")], old.schema)
    got = sorted((r.sign, r.id_num, r.mag) for r in refresh.changed_events(old, new).collect())
    assert got == [(-1, 2, "5"), (-1, 3, "5"), (1, 2, "6"), (1, 4, "5")]
