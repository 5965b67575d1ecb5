"""Place attribution on hand-written places, and the whole-word option against a
brute-force Python statement of its rule."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_root
from tremora.operators import attribution
from tremora.operators.dimension import names_in, occurrence_join
from tremora.plans import inputs
from tremora.plans import seismic as jobs

COUNTRIES = ["Japan", "Niger", "Nigeria", "Mexico", "Georgia", "United States"]
STATES = [(" California ", " CA "), ("Nebraska", "NE"), ("Alaska ", "AK"), ("Virginia", "VA"),
          ("West Virginia", "WV"), ("New Mexico", "NM"), ("Georgia", "GA")]

# place -> (country matches, state codes matched)
PLACES = {
    "20km S of Sendai, Japan": (["Japan"], []),
    "20km NE of Sendai, Japan": (["Japan"], []),
    "20km ENE of Sendai, Japan": (["Japan"], ["NE"]),
    "10km NE of Anza, CA": ([], ["CA"]),
    "10km NNE of Anza, CA": ([], ["CA", "NE"]),
    "5km NE of Omaha, NE": ([], ["NE"]),
    "central Nigeria": (["Niger", "Nigeria"], []),
    "southern New Mexico": (["Mexico"], ["NM"]),
    "3km N of Dalton, Georgia": (["Georgia"], ["GA"]),
    "southern West Virginia": ([], ["VA", "WV"]),
    "Central Alaska": ([], ["AK"]),
    "Alaska Peninsula": ([], ["AK"]),
    "off the Alaska coast, AK": ([], ["AK"]),
    "Alaska": ([], []),
    "Baja California, Mexico": (["Mexico"], []),
    "near japan": ([], []),
    "Mid-Atlantic Ridge": ([], []),
    "100% sure_place": (["%", "_"], []),
}


def _frames(spark):
    events = spark.createDataFrame(
        [(i, p) for i, p in enumerate(list(PLACES) + [None])], "id_num bigint, place string"
    )
    countries = spark.createDataFrame([(f"C{i}", n, None) for i, n in enumerate(COUNTRIES + ["%", "_"])],
                                      "country_code string, country_name string, country_area int")
    states = spark.createDataFrame([("State", n, a, None, None, None, None) for n, a in STATES],
                                   "state_type string, name string, abbreviation string, capital string, "
                                   "population_2015 string, population_2019 string, area_sq_miles string")
    return events, countries, states


def test_country_and_state_rules(spark):
    events, countries, states = _frames(spark)
    places = {i: p for i, p in enumerate(list(PLACES) + [None])}
    got_c = Counter((places[r.id_num], r.country_name) for r in attribution.country_matches(events, countries).collect())
    got_s = Counter((places[r.id_num], r.state_code) for r in attribution.state_matches(events, states).collect())
    want_c = Counter((p, c) for p, (cs, _) in PLACES.items() for c in cs)
    # '%' and '_' are names here to show that they match only themselves.
    want_s = Counter((p, s) for p, (_, ss) in PLACES.items() for s in ss)
    assert got_c == want_c
    assert got_s == want_s


def test_state_rows_are_united_states_and_stripped(spark):
    events, _, states = _frames(spark)
    rows = attribution.state_matches(events, states).collect()
    assert {r.country_name for r in rows} == {"United States"}
    assert "California" in {r.state_name for r in rows}
    assert "CA" in {r.state_code for r in rows}


def test_union_keeps_duplicates(spark):
    events, countries, states = _frames(spark)
    rows = attribution.attributed(events, countries, states, ["id_num"]).collect()
    nne = list(PLACES).index("10km NNE of Anza, CA")
    assert sum(1 for r in rows if r.id_num == nne) == 2


def test_unattributed_includes_null_place(spark):
    events, countries, states = _frames(spark)
    got = {r.place for r in attribution.unattributed(events, countries, states).collect()}
    want = {p for p, (cs, ss) in PLACES.items() if not cs and not ss} | {None}
    assert got == want


@pytest.mark.parametrize("limits", [{"max_broadcast_rows": 0}, {"max_loop_rows": 0}])
def test_other_joins_equal_the_nested_loop(spark, limits):
    """The plans for dimensions too large for a nested loop, or to broadcast, give the same pairs."""
    events, countries, states = _frames(spark)
    cond_c = attribution.country_condition(F.col("place"), F.col("country_name"))
    dim = attribution.country_dimension(countries)
    small = occurrence_join(events, "place", dim, ["country_name"], cond_c)
    large = occurrence_join(events, "place", dim, ["country_name"], cond_c, **limits)
    assert sorted(small.collect()) == sorted(large.collect())
    sdim = attribution.state_dimension(states)
    cond_s = attribution.state_condition(F.col("place"), F.col("state_code"), F.col("state_name"))
    s_small = occurrence_join(events, "place", sdim, ["state_code", "state_name"], cond_s)
    s_large = occurrence_join(events, "place", sdim, ["state_code", "state_name"], cond_s, **limits)
    assert sorted(s_small.collect()) == sorted(s_large.collect())
    anti_small = occurrence_join(events, "place", dim, ["country_name"], cond_c, how="left_anti")
    anti_large = occurrence_join(events, "place", dim, ["country_name"], cond_c, how="left_anti",
                                 key="id_num", **limits)
    assert sorted(anti_small.collect()) == sorted(anti_large.collect())


def test_automaton_finds_overlapping_and_empty_names(spark):
    texts = spark.createDataFrame([(1, "Nigeria"), (2, ""), (3, None), (4, "sea")], "i int, text string")
    for names, want in ((["Niger", "Nigeria", "geria", "x"], {1: {"Niger", "Nigeria", "geria"}, 2: set(), 3: None, 4: set()}),
                        (["", "sea"], {1: {""}, 2: {""}, 3: None, 4: {"", "sea"}}), ([], {1: set(), 2: set(), 3: None, 4: set()})):
        got = texts.select("i", names_in(spark, names)(F.col("text")).alias("found")).collect()
        assert {r.i: None if r.found is None else {*r.found} for r in got} == want


@pytest.mark.parametrize("whole_word", [False, True])
def test_attribution_is_the_same_for_large_dimensions(spark, whole_word):
    events, countries, states = _frames(spark)
    for operator in (attribution.attributed, attribution.attributed_distinct):
        small = operator(events, countries, states, ["id_num"], whole_word=whole_word)
        large = operator(events, countries, states, ["id_num"], whole_word=whole_word, max_broadcast_rows=0)
        assert sorted(small.collect()) == sorted(large.collect())


def _word_hit(place: str, term: str, bearing_guard: bool) -> bool:
    for m in re.finditer(re.escape(term), place):
        s, e = m.start(), m.end()
        before = place[s - 1] if s > 0 else ""
        after = place[e] if e < len(place) else ""
        if (before and before.isalnum()) or (after and after.isalnum()):
            continue
        if bearing_guard and place[max(0, s - 3):s] == "km " and after == " ":
            continue
        return True
    return False


def _name_hit(place: str, name: str, names: list[str]) -> bool:
    """Whole-word ``name`` outside every whole-word occurrence of a longer state name."""
    covered = set()
    for other in names:
        if other != name and name in other:
            for m in re.finditer(re.escape(other), place):
                b = place[m.start() - 1] if m.start() > 0 else ""
                a = place[m.end()] if m.end() < len(place) else ""
                if not (b and b.isalnum()) and not (a and a.isalnum()):
                    covered.update(range(m.start(), m.end()))
    for m in re.finditer(re.escape(name), place):
        b = place[m.start() - 1] if m.start() > 0 else ""
        a = place[m.end()] if m.end() < len(place) else ""
        if (b and b.isalnum()) or (a and a.isalnum()):
            continue
        if not set(range(m.start(), m.end())) <= covered:
            return True
    return False


def test_whole_word_rule_matches_brute_force(spark, small):
    catalog = inputs.catalog(spark, small).select("id_num", "place")
    states_df = inputs.states(spark, small)
    got = Counter((r.id_num, r.state_code) for r in attribution.state_matches(catalog, states_df, whole_word=True).collect())
    dims = [(r.state_name, r.state_code) for r in attribution.state_dimension(states_df).collect()]
    want = Counter()
    for r in catalog.collect():
        if r.place is None:
            continue
        names = [n for n, _ in dims]
        for name, code in dims:
            if _word_hit(r.place, code, code == "NE") or _name_hit(r.place, name, names):
                want[(r.id_num, code)] += 1
    assert got == want


def test_whole_word_fixes_bearings(spark):
    events = spark.createDataFrame(
        [(1, "10km NNE of Anza, CA"), (2, "5km NE of Omaha, NE"), (3, "12km NE of Town"), (4, "Alaska"),
         (5, "southern West Virginia"), (6, "Virginia, near West Virginia")],
        "id_num bigint, place string",
    )
    _, _, states = _frames(spark)
    got = sorted((r.id_num, r.state_code) for r in attribution.state_matches(events, states, whole_word=True).collect())
    assert got == [(1, "CA"), (2, "NE"), (4, "AK"), (5, "WV"), (6, "VA"), (6, "WV")]


def test_real_tables_use_broadcast_nested_loop(spark):
    root = data_root("sf0.001")
    df = attribution.country_matches(inputs.catalog(spark, root), inputs.countries(spark, root))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" in plan
    assert "CartesianProduct" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_corrected_yearly_stats_match_python(spark, small):
    cat = {r.id_num: r for r in inputs.catalog(spark, small).collect()}
    pairs = {(r.id_num, r.country_name) for r in jobs.country_attribution(spark, small).collect()}
    pairs |= {(r.id_num, "United States") for r in jobs.state_attribution_whole_word(spark, small).collect()}
    groups = {}
    for id_num, country in pairs:
        r = cat[id_num]
        if r.time is None or not r.time > "1995" or r.mag is None:
            continue
        year = r.time[:4] if re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$", r.time) else None
        try:
            if year is not None:
                dt.datetime.fromisoformat(r.time.rstrip("Z").replace(" ", "T"))
        except ValueError:
            year = None
        g = groups.setdefault((country, int(year) if year else None), [0, []])
        g[0] += 1
        t = r.mag.strip(" \t\n\r\f\v")
        if re.match(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$", t):
            g[1].append(float(t))
    got = {(r.country_name, r.year): (r.num_quakes, r.avg_mag) for r in jobs.seismic_by_country_corrected(spark, small).collect()}
    want = {k: (n, (sum(v) / len(v)) if v else None) for k, (n, v) in groups.items()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][0] == want[k][0]
        assert (got[k][1] is None) == (want[k][1] is None)
        if got[k][1] is not None:
            assert abs(got[k][1] - want[k][1]) < 1e-9


def _py_state_hit(place: str, code: str, name: str) -> bool:
    marker = "km NE "
    at = place.find(marker)
    code_hit = (code in place[at + len(marker):]) if at >= 0 else (code in place)
    name_hit = f" {name} " in f" {place} " and place != name
    return code_hit or name_hit


PIECES = ["km NE ", "km NNE ", " of ", ", ", "NE", "CA", "Alaska", "West Virginia", "Virginia", " ", "x", "Niger",
          "Nigeria", "12", "New Mexico", "Mexico"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), min_size=0, max_size=6).map("".join), min_size=1, max_size=20))
def test_rules_match_python_on_random_places(spark, places):
    events = spark.createDataFrame(list(enumerate(places)), "id_num bigint, place string")
    _, countries, states = _frames(spark)
    got_s = Counter((r.id_num, r.state_code) for r in attribution.state_matches(events, states).collect())
    dims = [(n.strip(" "), c.strip(" ")) for n, c in STATES]
    want_s = Counter((i, c) for i, p in enumerate(places) for n, c in dims if _py_state_hit(p, c, n))
    assert got_s == want_s
    got_c = Counter((r.id_num, r.country_name) for r in attribution.country_matches(events, countries).collect())
    want_c = Counter((i, n) for i, p in enumerate(places) for n in COUNTRIES + ["%", "_"] if n in p)
    assert got_c == want_c
    got_d = Counter((r.id_num, r.country_name)
                    for r in attribution.attributed_distinct(events, countries, states, ["id_num"]).collect())
    want_d = Counter(set(want_c) | {(i, "United States") for i, _ in want_s})
    assert got_d == want_d
