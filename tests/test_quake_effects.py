"""Aftershocks, name matching and post alerts at their edges, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from tremora.operators.aftershocks import aftershock_sequences
from tremora.operators.alerts import post_alerts
from tremora.operators.names import name_crosswalk
from tremora.operators.refresh import statistics_changes
from tremora.schemas import SEISMIC_BY_COUNTRY


def test_aftershocks_across_the_meridian_and_at_the_limits(spark):
    rows = [  # id, time, latitude, longitude, mag
        ("main", "2010-01-01T00:00:00Z", "10", "179.9", "6"),
        ("across", "2010-01-02 00:00:00", "10", "-179.9", "4"),
        ("last moment", "2011-01-01T00:00:00.000Z", "10", "179.9", "6.0"),
        ("too late", "2011-01-01T00:00:00.001Z", "10", "179.9", "3"),
        ("same instant", "2010-01-01T00:00:00Z", "10", "179.9", "3"),
        ("stronger", "2010-02-01T00:00:00Z", "10", "179.9", "6.1"),
        ("far", "2010-02-01T00:00:00Z", "11", "179.9", "3"),
        ("pole", "2010-01-01T00:00:00Z", "89.9", "0", "5.6"),
        ("over the pole", "2010-01-03T00:00:00Z", "89.9", "180", "5"),
        ("nowhere", "2010-01-03T00:00:00Z", "90.1", "180", "9"),
        ("weak", "2010-01-03T00:00:00Z", "50", "50", "5.5"),
    ]
    catalog = spark.createDataFrame(
        [(n, i, None, t, lat, lon, m) for n, (i, t, lat, lon, m) in enumerate(rows)],
        "id_num long, id string, updated string, time string, latitude string, longitude string, mag string")
    got = {r.id: (r.num_aftershocks, r.max_aftershock_mag) for r in aftershock_sequences(catalog).collect()}
    assert got == {"main": (2, 6.0), "stronger": (2, 6.0), "last moment": (1, 3.0), "pole": (1, 5.0)}
    assert aftershock_sequences(catalog.limit(0)).count() == 0


def test_names_match_by_their_words(spark):
    listed = spark.createDataFrame([("Côte Blanche",), ("Arda",), ("North Arda",), ("Arda North",), ("The",)], "country_name string")
    names = ["COTE-BLANCHE", "Republic of Arda", "North Arda", "north arda", "The", "of the", "Arda-2", None]
    got = name_crosswalk(listed, {"panel": spark.createDataFrame([(n,) for n in names + names], "country_name string")})
    assert {r.country_name: (r.match, r.matched_name) for r in got.collect()} == {
        "COTE-BLANCHE": ("spelling", "Côte Blanche"), "Republic of Arda": ("spelling", "Arda"),
        "North Arda": ("exact", "North Arda"), "north arda": ("ambiguous", None), "The": ("exact", "The"),
        "of the": ("none", None), "Arda-2": ("none", None)}
    assert got.count() == 7


def _counts(spark, posts: dict[int, int], names: dict[tuple[int, str], int]):
    at = lambda slot: dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=30 * slot)
    rows = [(at(s), "", n) for s, n in posts.items()] + [(at(s), name, n) for (s, name), n in names.items()]
    return spark.createDataFrame(rows, "window_start timestamp, country_name string, num_posts long")


def test_alerts_are_runs_of_surging_windows(spark):
    posts = {0: 5, 1: 4, 2: 6, 3: 7, 200: 200, 319: 5, 320: 5, 321: 5}
    names = {(0, "Arda"): 2, (2, "Arda"): 1, (2, "Bela"): 3, (3, "North Arda"): 3, (3, "Bela"): 1, (200, "Bela"): 9, (200, "Arda"): 9,
             (1, "Arda"): 4}
    got = sorted(post_alerts(_counts(spark, posts, names)).collect())
    start = got[0].alert_start
    slots = [((r.alert_start - start).seconds // 30, (r.alert_end - start).seconds // 30) for r in got]
    # Windows 319 and 320 still have the 200 posts among the 120 windows before them; 321 does not.
    assert slots == [(0, 1), (2, 4), (200, 201), (321, 322)]
    assert [(r.num_posts, r.peak_posts, r.country_name) for r in got] == [
        (5, 5, "Arda"), (13, 7, "Bela"), (200, 200, "Arda"), (5, 5, None)]


def test_statistics_changes_cover_new_gone_and_changed_groups(spark):
    stats = lambda rows: spark.createDataFrame(rows, SEISMIC_BY_COUNTRY)
    old = stats([("Arda", 2000, 2, 4.0, None), ("Arda", None, 1, None, None), ("Bela", 2001, 1, 5.0, 1), ("Bela", 2002, 1, 5.0, None)])
    new = stats([("Arda", 2000, 2, 4.0 + 1e-12, None), ("Arda", None, 1, 3.0, None), ("Bela", 2002, 1, 5.0, 1), ("Cera", 2000, 1, 4.0, None)])
    got = {(r.country_name, r.year): tuple(r)[2:] for r in statistics_changes(old, new).collect()}
    assert got == {
        ("Arda", None): (1, 1, None, 3.0, None, None), ("Bela", 2001): (1, None, 5.0, None, 1, None),
        ("Bela", 2002): (1, 1, 5.0, 5.0, None, 1), ("Cera", 2000): (None, 1, None, 4.0, None, None)}
