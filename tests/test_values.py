"""Edge cases of time, magnitude, panel and tourism handling on hand-made rows."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tremora.functions.numbers import parse_double, parse_float
from tremora.functions.timeparse import event_year
from tremora.operators import panel, seismic
from tremora.session import settings_for


def test_time_cut_and_year(spark):
    times = ["1994-12-31T23:59:59.999Z", "1995", None, "1995-01-01T00:00:00.000Z", "2021-06-01T00:00:00.000Z",
             "junk", "", "2019-02-30T00:00:00Z", "2019-07-06 03:19:53", "2019-07-06", "2019-07-06T03:19:53+02:00"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id_num bigint, time string")
    got = {r.time: r.year for r in seismic.with_event_year(df).collect()}
    assert got == {
        "1995-01-01T00:00:00.000Z": 1995, "2021-06-01T00:00:00.000Z": 2021, "junk": None,
        "2019-02-30T00:00:00Z": None, "2019-07-06 03:19:53": 2019, "2019-07-06": None,
        "2019-07-06T03:19:53+02:00": None,
    }


def test_year_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("1995-01-01T00:00:00.000Z",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(event_year(F.col("t"))).first()[0] == 1995
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_group_counts_mean_and_strong(spark):
    rows = [(1, "A", 2000, m) for m in ["4.0", "5.5", "7.0", "n/a"]]
    df = spark.createDataFrame(rows, "id_num bigint, country_name string, year int, mag string")
    r = seismic.yearly_stats(df, ["country_name", "year"]).first()
    assert (r.num_quakes, r.avg_mag, r.num_quakes_high_mag) == (4, 5.5, 1)


def test_float_threshold(spark):
    df = spark.createDataFrame([(1, "5.5"), (2, "5.5000001"), (3, "5.51"), (4, " 6 "), (5, "NaN"), (6, "1.5d"), (7, None)],
                               "id_num bigint, mag string")
    assert sorted(r.id_num for r in seismic.strong_events(df).collect()) == [3, 4]


def test_magnitude_text_rules(spark):
    texts = ["4", "4.3", " 1.27 ", "1e3", "+.5", "-3.", "1.5d", "NaN", "Infinity", "unknown", "", "\t2\n"]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = {r.m: r.d for r in df.select("m", parse_double(F.col("m")).alias("d")).collect()}
    assert got == {"4": 4.0, "4.3": 4.3, " 1.27 ": 1.27, "1e3": 1000.0, "+.5": 0.5, "-3.": -3.0, "1.5d": None,
                   "NaN": None, "Infinity": None, "unknown": None, "": None, "\t2\n": 2.0}


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=10, allow_nan=False).map(lambda x: round(x, 2)), min_size=1, max_size=30))
def test_strong_never_exceeds_all_and_mean_is_exact(spark, mags):
    df = spark.createDataFrame([(i, "X", 2001, str(m)) for i, m in enumerate(mags)],
                               "id_num bigint, country_name string, year int, mag string")
    r = seismic.yearly_stats(df.repartition(3), ["country_name", "year"]).first()
    assert r.num_quakes_high_mag <= r.num_quakes == len(mags)
    assert math.isclose(r.avg_mag, sum(mags) / len(mags), rel_tol=1e-12, abs_tol=1e-12)


def test_mean_does_not_depend_on_partitioning(spark):
    rows = [(i, "X", 2001, f"{(i * 37) % 1000 / 100:.2f}") for i in range(500)]
    df = spark.createDataFrame(rows, "id_num bigint, country_name string, year int, mag string")
    means = {seismic.yearly_stats(df.repartition(n), ["country_name", "year"]).first().avg_mag for n in (1, 3, 7)}
    assert len(means) == 1


def test_year_range(spark):
    df = spark.createDataFrame([(y,) for y in (1994, 1995, 2019, 2020, None)], "year int")
    assert sorted(r.year for r in panel.year_range(df).collect()) == [1995, 2019]


@settings(max_examples=10, deadline=None)
@given(st.integers(min_value=1, max_value=6))
def test_unpivot_gives_rows_times_years(spark, n):
    cols = panel.year_columns(1993, 2021)
    rows = [tuple([f"c{i}"] + [None if (i + j) % 4 == 0 else float(i * 100 + j) for j in range(len(cols))]) for i in range(n)]
    wide = spark.createDataFrame(rows, "country_name string, " + ", ".join(f"{c} double" for c in cols))
    long = panel.arrivals_long(wide).collect()
    assert len(long) == n * 25
    assert {r.year for r in long} == set(range(1995, 2020))
    assert any(r.arrivals is None for r in long) == any(v is None for row in rows for v in row[3:28])


def test_departures_need_every_arrivals_column(spark):
    arrivals = spark.createDataFrame([("A", 1.0, 2.0)], "country_name string, y1995 double, y1996 double")
    departures = spark.createDataFrame([("A", 1.0)], "country_name string, y1995 double")
    try:
        panel.align_columns(departures, arrivals.columns).collect()
    except Exception as e:
        assert "y1996" in str(e)
    else:
        raise AssertionError("a missing arrivals column must fail")


def test_curated_join_rules(spark):
    keys = "country_name string, year int"
    q = spark.createDataFrame([("A", 2000, 3, 5.0), ("B", 2000, 2, 4.0), ("C", None, 1, 6.0)],
                              keys + ", num_quakes bigint, avg_mag double")
    s = spark.createDataFrame([("A", 2000, 1), ("C", None, 1)], keys + ", num_quakes_high_mag bigint")
    a = spark.createDataFrame([(2000, None, "A"), (2000, 7.0, "B")], "year int, arrivals double, country_name string")
    d = spark.createDataFrame([(2000, 1.0, "A"), (2000, 2.0, "A")], "year int, departures double, country_name string")
    m = spark.createDataFrame([("A", 2000, 0.5), ("B", 2000, 0.1)], keys + ", net_migration double")
    r = spark.createDataFrame([("A", 2000, 1.0, 2.0, 3.0)], keys + ", crude_birth_rate double, crude_death_rate double, "
                              "rate_natural_increase double")
    got = panel.curated_join(q, s, a, d, m, r).collect()
    assert sorted((x.country_name, x.arrivals, x.departures) for x in got) == [("A", None, 1.0), ("A", None, 2.0)]
    left = {(x.country_name, x.departures): x for x in panel.curated_left_join(q, s, a, d, m, r).collect()}
    assert left[("B", None)].num_quakes_high_mag == 0 and left[("B", None)].arrivals == 7.0
    assert all(k[0] != "C" for k in left)


def test_settings_scale_with_input():
    small = settings_for(10 * 1024 * 1024, cores=8)
    big = settings_for(100 * 1024**4, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024 * 1024)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_float_rounding_of_magnitudes(spark):
    df = spark.createDataFrame([("5.5000001",), ("5.51",), (" 4 ",), ("4.3.1",)], "m string")
    got = [r.f for r in df.select(parse_float(F.col("m")).alias("f")).collect()]
    assert got[0] == 5.5 and got[1] > 5.5 and got[2] == 4.0 and got[3] is None
