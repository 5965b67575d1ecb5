"""Shared fixtures: a local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``
(and the small ``odd`` copy with nulls and repeated keys, when present).
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tremora-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def small() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_root("sf0.01")


def duckdb_views(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per table of ``root``, named after the table."""
    con = duckdb.connect()
    for f in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


def normalise(rows) -> list[tuple]:
    """Rows as sortable tuples: floats rounded to 9 places, times without zone."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 9)
            elif hasattr(v, "tzinfo") and hasattr(v, "hour"):
                v = v.replace(tzinfo=None)
            elif isinstance(v, (bytes, bytearray)):
                v = bytes(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same_rows(actual, expected) -> None:
    a, b = normalise(actual), normalise(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only actual: {list(sa - sb)[:3]}; only expected: {list(sb - sa)[:3]}"
        )
