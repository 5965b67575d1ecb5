"""Clusters, nearest countries, panel effects and towns against plain computations.

Rows are made up for the tests, but for those of the test tables.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tests.conftest import data_root
from tests.test_sql_equivalence import ROOTS
from tremora.operators import clusters
from tremora.operators.aftershocks import located_events
from tremora.operators.clusters import quake_clusters
from tremora.operators.effect import quake_effect
from tremora.operators.nearest import nearest_country, nearest_names
from tremora.plans import inputs

CATALOG = "id_num long, id string, updated string, time string, latitude string, longitude string, mag string, place string"


def distances(lat, lon, lats, lons):
    h = np.sin((lats - lat) / 2) ** 2 + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(1, h)))


def plain_clusters(events) -> dict[str, tuple[str, int]]:
    """Every pair is compared."""
    ids, at = [e.id for e in events], np.array([e.instant.replace(tzinfo=dt.timezone.utc).timestamp() for e in events])
    mag, lat, lon = (np.array([e[c] for e in events]) for c in ("mag", "lat", "lon"))
    group = np.arange(len(events))
    for i, m in enumerate(mag):
        days = 10.0 ** (0.032 * m + 2.7389) if m >= 6.5 else 10.0 ** (0.5409 * m - 0.547)
        linked = (mag <= m) & (abs(at - at[i]) <= days * 86400) & (distances(lat[i], lon[i], lat, lon) <= 10.0 ** (0.1238 * m + 0.983))
        touched = np.unique(group[linked])
        group[np.isin(group, touched)] = touched[0]
    out = {}
    for g in np.unique(group):
        members = np.flatnonzero(group == g)
        main = min(members, key=lambda i: (-mag[i], at[i], ids[i]))
        out |= {ids[i]: (ids[main], len(members)) for i in members}
    return out


def clusters_of(catalog):
    rows = quake_clusters(catalog).collect()
    got = {r.id: (r.main_id, r.num_quakes) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("root", ROOTS)
def test_clusters_of_the_catalog_equal_plain_ones(spark, root):
    catalog = inputs.catalog(spark, data_root(root))
    assert clusters_of(catalog) == plain_clusters(located_events(catalog).collect())


def test_clusters_of_dense_swarms_and_odd_magnitudes(spark):
    rng = np.random.default_rng(5)
    rows = []
    for n in range(900):
        centre = [(10, 179.99), (-40, 20), (89.95, 0)][n % 3]
        lat, lon = min(centre[0] + rng.normal() * 0.3, 90), centre[1] + rng.normal() * 0.3
        lon = lon - 360 if lon > 180 else lon
        day = dt.datetime(1969, 12, 1) + dt.timedelta(days=float(rng.exponential(400)))
        mag = ["-1.2", "0", "7.9", "6.5", "6.49"][n // 50 % 5] if n % 50 == 0 else f"{rng.exponential(1.2):.1f}"
        rows.append((n, f"e{n}", None, f"{day:%Y-%m-%dT%H:%M:%S}Z", str(lat), str(lon), mag, None))
    catalog = spark.createDataFrame(rows, CATALOG)
    got = clusters_of(catalog)
    assert got == plain_clusters(located_events(catalog).collect())
    assert len({main for main, _ in got.values()}) > 3
    assert clusters_of(catalog.limit(0)) == {}
    endless = spark.createDataFrame([(1000, "huge", None, "1990-01-01T00:00:00Z", "0", "0", "400", None)], CATALOG)
    assert set(clusters_of(catalog.union(endless)).values()) == {("huge", 901)}


def test_clusters_across_regions_pass_on_few_links(spark, monkeypatch):
    """1,500 earthquakes with about 14 links each, the stronger ones reaching over many regions."""
    passed_on = []
    components = clusters.components
    monkeypatch.setattr(clusters, "components", lambda links: passed_on.append(links.distinct().count()) or components(links))
    monkeypatch.setattr(clusters, "REGION", 100, raising=False)
    monkeypatch.setattr(clusters, "PAIRS", 500, raising=False)
    rng = np.random.default_rng(8)
    rows = []
    for n, (x, y, day) in enumerate(rng.uniform(size=(1500, 3))):
        time = dt.datetime(1999, 12, 1) + dt.timedelta(days=100 * float(day))
        lon = 179 + 1.8 * float(x)
        rows.append((n, f"e{n}", None, f"{time:%Y-%m-%dT%H:%M:%S}Z", str(1.8 * float(y)), str(lon - 360 if lon > 180 else lon),
                     "5.5" if n % 500 == 0 else "3" if n % 3 else "0.5", None))
    catalog = spark.createDataFrame(rows, CATALOG)
    assert clusters_of(catalog) == plain_clusters(located_events(catalog).collect())
    assert 0 < passed_on[0] < len(rows) / 2


def test_nearest_names_equal_plain_search(spark):
    rng = np.random.default_rng(6)
    turn = lambda n: [(float(a), float(b)) for a, b in zip(np.arcsin(rng.uniform(-1, 1, n)), rng.uniform(-math.pi, math.pi, n))]
    dense = [(0.5 + float(a) * 1e-4, math.pi - float(b) * 1e-4) for a, b in rng.uniform(size=(300, 2))]
    points = [(*p, f"c{i % 7}") for i, p in enumerate(turn(60) + dense)] + [(*dense[0], "a"), (*dense[0], "z")]
    searches = turn(150) + dense[:3] + [(0.5, -math.pi + 1e-5), (math.pi / 2, 0.0), dense[0]]
    got = {(r.lat, r.lon): r for r in nearest_names(
        spark.createDataFrame(searches, "lat double, lon double"), spark.createDataFrame(points, "lat double, lon double, name string")).collect()}
    assert len(got) == len(set(searches))
    lats, lons = np.array([p[0] for p in points]), np.array([p[1] for p in points])
    for at in searches:
        away = distances(*at, lats, lons)
        assert got[at].distance_km == pytest.approx(away.min(), abs=1e-6)
        assert got[at].name == min(p[2] for p, d in zip(points, away) if d <= away.min() + 1e-6)


def test_nearest_country_of_events_without_one(spark):
    rows = [(1, "5 km N of Town, Arda", "0", "179.9"), (2, "at sea", "0", "-179.9"), (3, None, "0", "-179.9"),
            (4, "at sea", "91", "0"), (5, "Bela", None, "0"), (6, "Bela", "0", "100")]
    catalog = spark.createDataFrame(rows, "id_num long, place string, latitude string, longitude string")
    countries = spark.createDataFrame([("AR", "Arda"), ("BE", "Bela")], "country_code string, country_name string")
    states = spark.createDataFrame([], "name string, abbreviation string")
    got = {r.id_num: (r.country_name, r.distance_km) for r in nearest_country(catalog, countries, states).collect()}
    assert got == {n: ("Arda", pytest.approx(math.radians(0.2) * 6371)) for n in (2, 3)}
    nowhere = nearest_country(catalog, countries.limit(0), states).collect()
    assert {r.id_num: (r.country_name, r.distance_km) for r in nowhere} == {n: (None, None) for n in (1, 2, 3, 6)}


def test_effect_equals_a_fit_with_a_column_per_country_and_year(spark):
    rng = np.random.default_rng(7)
    rows = [("a", f"c{c}", int(y), float(c + y % 7 + rng.normal()), float(rng.random() < 0.3))
            for c in range(12) for y in range(1995, 2020) if rng.random() < 0.6]
    rows += [("alone", "c1", 2000, 1.0, 1.0), ("calm", "c1", 2000, 1.0, 0.0), ("calm", "c2", 2001, 1.0, 0.0)]
    schema = "indicator string, country_name string, year int, value double, x double"
    got = {r.indicator: r for r in quake_effect(spark.createDataFrame(rows, schema)).collect()}
    a = [r for r in rows if r[0] == "a"]
    country, year = np.array([int(r[1][1:]) for r in a]), np.array([r[2] - 1995 for r in a])
    value, x = np.array([r[3] for r in a]), np.array([r[4] for r in a])
    levels = np.hstack([np.eye(12)[country], np.eye(25)[year]])
    rest = lambda v: v - levels @ np.linalg.lstsq(levels, v, rcond=None)[0]
    u, v = rest(x), rest(value)
    effect = (u @ v) / (u @ u)
    error = math.sqrt(sum((u * (v - effect * u))[country == c].sum() ** 2 for c in range(12))) / (u @ u)
    assert tuple(got["a"]) == ("a", len(a), int(x.sum()), pytest.approx(effect), pytest.approx(error))
    assert tuple(got["alone"]) == ("alone", 1, 1, None, None)
    assert tuple(got["calm"]) == ("calm", 2, 0, None, None)
    assert quake_effect(spark.createDataFrame([], schema)).count() == 0
