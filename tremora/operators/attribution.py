"""Attributing catalog records to countries from their free-text place.

A record pairs with every country whose name occurs in ``place`` as a literal,
case-sensitive substring, and with every US state it matches by code or by name;
each state match is labelled ``United States``. Attribution is many-to-many and
keeps duplicates: ``Nigeria`` also yields ``Niger``, and a place hitting two states
counts twice for the United States.

State rules:

* code: when ``place`` contains the marker ``km NE ``, the code must occur after
  the marker's first occurrence; otherwise anywhere. Bearings such as ``NNE``
  contain a code and match it.
* name: the space-padded ``place`` contains the space-padded name, and ``place``
  is not exactly the name (a bare name, or a name followed by a comma, is missed).

``whole_word=True`` is the opt-in correction: codes and names match only with no
letter or digit on either side, the ``NE`` of a ``km NE `` bearing is not a code,
and a name found only inside a longer matching state name (``Virginia`` inside
``West Virginia``) does not count unless it also stands alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.functions.text import mask_words, occurs_as_word, strip_spaces
from tremora.operators.dimension import DEFAULT_BROADCAST_ROWS, fits_broadcast, occurrence_join

UNITED_STATES = "United States"
BEARING_MARKER = "km NE "


def state_dimension(states: DataFrame) -> DataFrame:
    """State names and codes with leading and trailing U+0020 spaces removed."""
    return states.select(
        strip_spaces(F.col("name")).alias("state_name"),
        strip_spaces(F.col("abbreviation")).alias("state_code"),
    )


def country_dimension(countries: DataFrame) -> DataFrame:
    return countries.select("country_code", "country_name").where(F.col("country_name").isNotNull())


def country_condition(place: Column, name: Column) -> Column:
    """The country name occurs in ``place`` as a literal substring."""
    return place.contains(name)


def state_condition(
    place: Column, code: Column, name: Column, marker: str = BEARING_MARKER,
    marker_at: Column | None = None, padded_place: Column | None = None, padded_name: Column | None = None,
) -> Column:
    """The code rule or the name rule of the module docstring.

    ``marker_at`` (position of the marker in ``place``), ``padded_place`` and
    ``padded_name`` may be passed precomputed, so that a join tests each pair
    without recomputing what depends on one side only.
    """
    pad = F.lit(" ")
    at = F.instr(place, marker) if marker_at is None else marker_at
    padded_place = F.concat(pad, place, pad) if padded_place is None else padded_place
    padded_name = F.concat(pad, name, pad) if padded_name is None else padded_name
    after_marker = F.position(code, place, at + F.lit(len(marker))) > 0
    code_hit = F.when(at > 0, after_marker).otherwise(place.contains(code))
    name_hit = padded_place.contains(padded_name) & (place != name)
    return code_hit | name_hit


def with_place_parts(events: DataFrame, marker: str = BEARING_MARKER) -> DataFrame:
    """Adds what the state rule needs from the place alone, once per event."""
    pad = F.lit(" ")
    return events.select(
        "*", F.instr(F.col("place"), marker).alias("_marker_at"),
        F.concat(pad, F.col("place"), pad).alias("_padded_place"),
    )


def _prepared_state_condition(code: Column, name: Column, padded_name: Column) -> Column:
    return state_condition(F.col("place"), code, name, marker_at=F.col("_marker_at"),
                           padded_place=F.col("_padded_place"), padded_name=padded_name)


def state_condition_whole_word(place: Column, code: Column, name: Column, longer_names: Column) -> Column:
    """Whole-word code or name; the ``NE`` of a ``km NE `` bearing is not a code, and
    occurrences of the name inside ``longer_names`` (other state names holding it)
    are masked first."""
    bearing = BEARING_MARKER.strip().split()[-1]
    code_word = F.when(code == F.lit(bearing), occurs_as_word(place, code, not_after="km ")).otherwise(
        occurs_as_word(place, code)
    )
    name_word = occurs_as_word(place, name) & occurs_as_word(mask_words(place, longer_names), name)
    return code_word | name_word


def with_longer_names(dim: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Adds ``longer_names``: the other state names that contain this state's name."""
    holders = dim.select(F.col("state_name").alias("holder"))
    inner = dim.select(F.col("state_name").alias("inner"))
    cond = F.col("holder").contains(F.col("inner")) & (F.col("holder") != F.col("inner"))
    pairs = occurrence_join(holders, "holder", inner, ["inner"], cond, max_broadcast_rows=max_broadcast_rows)
    lists = pairs.groupBy("inner").agg(F.collect_set("holder").alias("longer_names"))
    return dim.join(lists, dim.state_name == lists.inner, "left").select(
        *dim.columns, F.coalesce(F.col("longer_names"), F.array().cast("array<string>")).alias("longer_names")
    )


def country_matches(
    events: DataFrame, countries: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """One row per (event, country) whose name occurs in the event's place."""
    dim = country_dimension(countries)
    cond = country_condition(F.col("place"), F.col("country_name"))
    return occurrence_join(events, "place", dim, ["country_name"], cond,
                           max_broadcast_rows=max_broadcast_rows)


def state_matches(
    events: DataFrame, states: DataFrame, whole_word: bool = False,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """One row per (event, state) match, with ``country_name`` 'United States'.

    A state hit by both rules gives one row.
    """
    dim = state_dimension(states)
    if whole_word:
        dim = with_longer_names(dim, max_broadcast_rows)
        cond = state_condition_whole_word(F.col("place"), F.col("state_code"), F.col("state_name"),
                                          F.col("longer_names"))
        joined = occurrence_join(events, "place", dim, ["state_code", "state_name"], cond,
                                 max_broadcast_rows=max_broadcast_rows)
        return joined.drop("longer_names").withColumn("country_name", F.lit(UNITED_STATES))
    dim = dim.withColumn("_padded_name", F.concat(F.lit(" "), F.col("state_name"), F.lit(" ")))
    cond = _prepared_state_condition(F.col("state_code"), F.col("state_name"), F.col("_padded_name"))
    joined = occurrence_join(with_place_parts(events), "place", dim, ["state_code", "state_name"], cond,
                             max_broadcast_rows=max_broadcast_rows)
    return joined.drop("_padded_name", "_marker_at", "_padded_place").withColumn("country_name", F.lit(UNITED_STATES))


def attribution_union(by_country: DataFrame, by_state: DataFrame, columns: list[str]) -> DataFrame:
    """Country matches followed by state matches, duplicates kept."""
    return by_country.select(*columns).unionByName(by_state.select(*columns))


def attribution_dimension(countries: DataFrame, states: DataFrame) -> DataFrame:
    """Countries and states in one small table: whether the row is a country, the
    name to look for (``_needle``, space-padded in ``_padded_needle`` for states),
    the state code (``_code``) and the attributed ``country_name``."""
    pad = F.lit(" ")
    c = country_dimension(countries).select(
        F.lit(True).alias("_is_country"), F.col("country_name").alias("_needle"),
        F.lit(None).cast("string").alias("_code"), F.lit(None).cast("string").alias("_padded_needle"),
        "country_name",
    )
    s = state_dimension(states).select(
        F.lit(False).alias("_is_country"), F.col("state_name").alias("_needle"), F.col("state_code").alias("_code"),
        F.concat(pad, F.col("state_name"), pad).alias("_padded_needle"), F.lit(UNITED_STATES).alias("country_name"),
    )
    return c.unionByName(s)


def attributed(
    events: DataFrame, countries: DataFrame, states: DataFrame, columns: list[str],
    whole_word: bool = False, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """All attributions of ``events``: ``columns`` of the event plus ``country_name``,
    one row per country match and one per state match, duplicates kept.

    Countries and states form one broadcast dimension, so the events are scanned
    and joined once.
    """
    keep = [c for c in columns if c != "country_name"] + ["country_name"]
    if whole_word:
        return attribution_union(
            country_matches(events, countries, max_broadcast_rows),
            state_matches(events, states, True, max_broadcast_rows), keep,
        )
    cond = F.when(F.col("_is_country"), country_condition(F.col("place"), F.col("_needle"))).otherwise(
        _prepared_state_condition(F.col("_code"), F.col("_needle"), F.col("_padded_needle"))
    )
    dim = attribution_dimension(countries, states)
    joined = occurrence_join(with_place_parts(events), "place", dim, ["_needle", "_code"], cond,
                             max_broadcast_rows=max_broadcast_rows)
    return joined.select(*keep)


def distinct_dimension(countries: DataFrame, states: DataFrame, whole_word: bool = False) -> DataFrame:
    """One row per attributed country: ``country_name``, the literal name standing
    for it (``_name``, NULL for a United States row that only states produce) and,
    on the United States row, the list of states (``_states``, with ``_is_us``).
    Bounded by the number of countries plus one."""
    names = country_dimension(countries).select("country_name").distinct().withColumn(
        "_name", F.col("country_name")
    )
    sdim = state_dimension(states)
    fields = [F.col("state_code"), F.col("state_name")]
    if whole_word:
        sdim = with_longer_names(sdim)
        fields.append(F.col("longer_names"))
    us = sdim.agg(F.collect_list(F.struct(*fields)).alias("_states")).select(
        F.lit(UNITED_STATES).alias("country_name"), "_states"
    )
    joined = names.join(us, "country_name", "full_outer")
    return joined.select(
        "country_name", "_name",
        F.col("_states").isNotNull().alias("_is_us"),
        F.coalesce(F.col("_states"), F.array().cast(us.schema["_states"].dataType)).alias("_states"),
    )


def attributed_distinct(
    events: DataFrame, countries: DataFrame, states: DataFrame, columns: list[str], key: str = "id_num",
    whole_word: bool = False, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Attributions with each event counted at most once per country.

    When the country and state lists pass the broadcast check, the dimension has
    one row per country (the state list folded into the United States row), the
    join emits each (event, country) pair once and the events are not shuffled.
    Otherwise the full attribution is de-duplicated on (``key``, ``country_name``).
    """
    keep = [c for c in columns if c != "country_name"] + ["country_name"]
    small = fits_broadcast(country_dimension(countries), max_broadcast_rows) and fits_broadcast(
        state_dimension(states), max_broadcast_rows
    )
    if not small:
        return attributed(events, countries, states, columns, whole_word, max_broadcast_rows).dropDuplicates(
            [key, "country_name"]
        )
    dim = distinct_dimension(countries, states, whole_word)
    place = F.col("place")
    if whole_word:
        def state_hit(s):
            return state_condition_whole_word(place, s["state_code"], s["state_name"], s["longer_names"])
    else:
        def state_hit(s):
            return state_condition(place, s["state_code"], s["state_name"], marker_at=F.col("_marker_at"),
                                   padded_place=F.col("_padded_place"))
    # The name test is compiled code for every pair; only the United States row
    # evaluates the state list.
    cond = F.coalesce(country_condition(place, F.col("_name")), F.lit(False)) | (
        F.col("_is_us") & F.exists("_states", state_hit)
    )
    return with_place_parts(events).join(F.broadcast(dim), cond).select(*keep)


def unattributed(events: DataFrame, countries: DataFrame, states: DataFrame, key: str = "id_num") -> DataFrame:
    """Events that match no country and no state (NULL places included): one
    left-anti join against the combined dimension."""
    cond = F.when(F.col("_is_country"), country_condition(F.col("place"), F.col("_needle"))).otherwise(
        _prepared_state_condition(F.col("_code"), F.col("_needle"), F.col("_padded_needle"))
    )
    dim = attribution_dimension(countries, states)
    kept = occurrence_join(with_place_parts(events), "place", dim, ["_needle", "_code"], cond,
                           how="left_anti", key=key)
    return kept.select(*events.columns)
