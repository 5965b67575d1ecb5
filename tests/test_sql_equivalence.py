"""Jobs against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tests.conftest import DATA_DIR, data_root, duckdb_views
from tremora.plans import catalog, curated, impact, indicators, seismic

ROOTS = ["sf0.01"] + (["odd"] if os.path.isdir(os.path.join(DATA_DIR, "odd")) else [])


def test_corrected_curated_rows_come_from_corrected_stats(spark):
    folder = data_root("sf0.01")
    stats = {(r.country_name, r.year): r for r in seismic.seismic_by_country_corrected(spark, folder).collect()}
    con = duckdb_views(folder)
    keys = set(con.execute(
        f"SELECT country_name, year FROM ({indicators.ARRIVALS_LONG_SQL}) INTERSECT "
        f"SELECT country_name, year FROM ({indicators.DEPARTURES_LONG_SQL}) INTERSECT "
        f"SELECT country_name, year FROM ({indicators.NET_MIGRATION_SQL}) INTERSECT "
        f"SELECT country_name, year FROM ({indicators.BIRTH_DEATH_RATES_SQL})").fetchall())
    rows = curated.curated_country_year_corrected(spark, folder).collect()
    got_keys = {(r.country_name, r.occurrence_y) for r in rows}
    assert got_keys == {k for k, s in stats.items() if s.num_quakes_high_mag > 0 and k in keys}
    for r in rows:
        s = stats[(r.country_name, r.occurrence_y)]
        assert (r.num_quakes, r.avg_mag, r.num_quakes_high_mag) == (s.num_quakes, s.avg_mag, s.num_quakes_high_mag)
