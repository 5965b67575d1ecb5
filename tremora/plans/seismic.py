"""Seismic jobs: attribution of catalog records and yearly statistics per country.

Each job takes the Spark session and the folder holding the input tables. The
``*_SQL`` constants state the same results in DuckDB SQL over views named after
the tables; the test suite compares the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora import schemas
from tremora.functions.timeparse import event_year
from tremora.operators import attribution, nearest, seismic
from tremora.plans import inputs
from tremora.sources.staging import stage_read, stage_write, write_all
from tremora.workspace import run_folder

KEYS = ["country_name", "year"]


def run_seismic_job(
    catalog: DataFrame, countries: DataFrame, states: DataFrame, stage_root: str,
    format: str = "parquet", mode: str = "ignore",
) -> None:
    """Stage ``num_quakes_avg_mag`` and ``num_quakes_high_mag`` under ``stage_root``.

    Both come from one aggregation over the attributed rows; its small result
    (countries times years) is cached for the two writes and then released.
    """
    stats = seismic.yearly_stats(seismic.attributed_events(catalog, countries, states, with_parts=True), KEYS)
    write_all(stats, [
        lambda s: stage_write(seismic.quake_count_avg_mag(s), f"{stage_root}/num_quakes_avg_mag", format, mode),
        lambda s: stage_write(seismic.strong_quake_count(s), f"{stage_root}/num_quakes_high_mag", format, mode),
    ])


def read_seismic_stage(spark: SparkSession, stage_root: str, format: str = "parquet") -> tuple[DataFrame, DataFrame]:
    return (
        stage_read(spark, f"{stage_root}/num_quakes_avg_mag", schemas.NUM_QUAKES_AVG_MAG, format),
        stage_read(spark, f"{stage_root}/num_quakes_high_mag", schemas.NUM_QUAKES_HIGH_MAG, format),
    )


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return inputs.catalog(spark, root), inputs.countries(spark, root), inputs.states(spark, root)


def seismic_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Yearly quake count, mean magnitude and strong count per country (staged first)."""
    stage = run_folder(spark, "seismic")
    run_seismic_job(*_inputs(spark, root), stage)
    return seismic.combine_stats(*read_seismic_stage(spark, stage))


def stage_read_back(spark: SparkSession, root: str) -> DataFrame:
    """The seismic result staged as a folder of UTF-8 CSV part files and read back
    with its declared types."""
    target = f"{run_folder(spark, 'stage-read-back')}/seismic_by_country"
    stage_write(seismic_by_country(spark, root), target, "csv")
    return stage_read(spark, target, schemas.SEISMIC_BY_COUNTRY, "csv")


def seismic_stats(spark: SparkSession, root: str) -> DataFrame:
    """The same statistics straight from the aggregation, without staging."""
    return seismic.yearly_stats(seismic.attributed_events(*_inputs(spark, root), with_parts=True), KEYS)


def quake_count_avg_mag(spark: SparkSession, root: str) -> DataFrame:
    return seismic.quake_count_avg_mag(seismic_stats(spark, root))


def strong_quake_count(spark: SparkSession, root: str) -> DataFrame:
    return seismic.strong_quake_count(seismic_stats(spark, root))


def country_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every (record, country) pair whose name occurs in the record's place."""
    return attribution.country_matches(inputs.catalog(spark, root), inputs.countries(spark, root)).select(
        "id_num", "country_code", "country_name"
    )


def _state_attribution(spark: SparkSession, root: str, whole_word: bool) -> DataFrame:
    events = inputs.catalog(spark, root).select("id_num", "place")
    return attribution.state_matches(events, inputs.states(spark, root), whole_word).select(
        "id_num", "state_name", "state_code", "country_name"
    )


def state_attribution(spark: SparkSession, root: str) -> DataFrame:
    return _state_attribution(spark, root, whole_word=False)


def state_attribution_whole_word(spark: SparkSession, root: str) -> DataFrame:
    return _state_attribution(spark, root, whole_word=True)


def event_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Attributions of records since 1995 with a magnitude, duplicates kept."""
    return seismic.attributed_events(*_inputs(spark, root))


def event_attribution_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Each record counted at most once per attributed country."""
    return seismic.attributed_events(*_inputs(spark, root), distinct=True)


def seismic_by_country_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Yearly statistics with both attribution corrections: states matched as whole
    words, and each record counted at most once per country. ``num_quakes_high_mag``
    is 0 where a group has no strong quake."""
    rows = seismic.attributed_events(*_inputs(spark, root), whole_word=True, with_parts=True, distinct=True)
    return seismic.yearly_stats(rows, KEYS)


def unattributed_events(spark: SparkSession, root: str) -> DataFrame:
    events = inputs.catalog(spark, root).select("id_num", "place")
    return attribution.unattributed(events, inputs.countries(spark, root), inputs.states(spark, root))


def nearest_country_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Quakes whose place names no country, with the country of the nearest quake that has one."""
    return nearest.nearest_country(*_inputs(spark, root))


def multi_country_events(spark: SparkSession, root: str) -> DataFrame:
    """Records attributed to at least two distinct countries."""
    catalog, countries, states = _inputs(spark, root)
    events = catalog.select("id_num", "place")
    rows = attribution.attributed(events, countries, states, ["id_num", "place"])
    # Matches per (record, country) first, then per record: two plain aggregations
    # instead of a distinct count, which would duplicate every row.
    # ``place`` follows from ``id_num``; as a key it keeps both in hash tables.
    per_country = rows.groupBy("id_num", "place", "country_name").agg(F.count(F.lit(1)).alias("_n"))
    per_event = per_country.groupBy("id_num", "place").agg(
        F.count(F.lit(1)).alias("num_countries"),
        F.sum("_n").alias("num_matches"),
    )
    return per_event.where(F.col("num_countries") >= 2)


def quakes_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly statistics per US state, before states fold into the country."""
    events = seismic.with_magnitude_parts(seismic.counted_events(inputs.catalog(spark, root)).select(
        "place", "mag", event_year(F.col("time")).alias("year")))
    rows = attribution.state_matches(events, inputs.states(spark, root))
    return seismic.yearly_stats(rows, ["state_name", "year"])


def events_since_1995(spark: SparkSession, root: str) -> DataFrame:
    return seismic.with_event_year(inputs.catalog(spark, root))


def magnitude_parse(spark: SparkSession, root: str) -> DataFrame:
    return seismic.magnitudes(inputs.catalog(spark, root))


def strong_events(spark: SparkSession, root: str) -> DataFrame:
    return seismic.strong_events(inputs.catalog(spark, root))


def top_quake_countries_by_year(spark: SparkSession, root: str) -> DataFrame:
    return seismic.top_by_year(seismic_stats(spark, root))


def approx_median_mag_by_country_year(spark: SparkSession, root: str) -> DataFrame:
    return seismic.approx_median_mag(event_attribution(spark, root), KEYS)


def state_dimension(spark: SparkSession, root: str) -> DataFrame:
    return attribution.state_dimension(inputs.states(spark, root))


# --- The same results in DuckDB SQL -------------------------------------------------

_STATES_SQL = "SELECT trim(name, ' ') AS state_name, trim(abbreviation, ' ') AS state_code FROM state_list"
_STATE_RULE_SQL = """(
  CASE WHEN strpos(q.place, 'km NE ') > 0
       THEN strpos(substr(q.place, strpos(q.place, 'km NE ') + 6), s.state_code) > 0
       ELSE contains(q.place, s.state_code) END
  OR (contains(' ' || q.place || ' ', ' ' || s.state_name || ' ') AND q.place <> s.state_name))"""
_YEAR_SQL = r"""CASE WHEN regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$')
  THEN year(try_cast(replace(replace(time, 'T', ' '), 'Z', '') AS TIMESTAMP)) END"""
_TRIMMED_MAG_SQL = "trim(mag, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
_IS_NUMBER_SQL = (
    f"regexp_matches({_TRIMMED_MAG_SQL}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')"
)
_MAG_DOUBLE_SQL = f"CASE WHEN {_IS_NUMBER_SQL} THEN try_cast({_TRIMMED_MAG_SQL} AS DOUBLE) END"
_MAG_FLOAT_SQL = f"CASE WHEN {_IS_NUMBER_SQL} THEN try_cast({_TRIMMED_MAG_SQL} AS FLOAT) END"

COUNTRY_ATTRIBUTION_SQL = """
SELECT q.id_num, c.country_code, c.country_name
FROM quake_catalog q JOIN country_areas c ON contains(q.place, c.country_name)
"""

STATE_ATTRIBUTION_SQL = f"""
WITH s AS ({_STATES_SQL})
SELECT q.id_num, s.state_name, s.state_code, 'United States' AS country_name
FROM quake_catalog q JOIN s ON {_STATE_RULE_SQL}
"""

_ATTRIBUTED_SQL = f"""
WITH s AS ({_STATES_SQL}),
ev AS (SELECT id_num, time, mag, place FROM quake_catalog WHERE time > '1995' AND mag IS NOT NULL),
att AS (
  SELECT q.id_num, c.country_name, q.time, q.mag FROM ev q JOIN country_areas c ON contains(q.place, c.country_name)
  UNION ALL
  SELECT q.id_num, 'United States', q.time, q.mag FROM ev q JOIN s ON {_STATE_RULE_SQL})
"""

EVENT_ATTRIBUTION_SQL = _ATTRIBUTED_SQL + f"SELECT id_num, country_name, {_YEAR_SQL} AS year, mag FROM att"

EVENT_ATTRIBUTION_DISTINCT_SQL = (
    _ATTRIBUTED_SQL
    + f"SELECT DISTINCT ON (id_num, country_name) id_num, country_name, {_YEAR_SQL} AS year, mag FROM att"
)

_STATS_SQL = (
    _ATTRIBUTED_SQL
    + f""", y AS (SELECT country_name, {_YEAR_SQL} AS year, {_MAG_DOUBLE_SQL} AS m,
                 {_MAG_FLOAT_SQL} > 5.5 AS strong FROM att)
SELECT country_name, year, count(*) AS num_quakes, avg(m) AS avg_mag,
       count(*) FILTER (WHERE strong) AS num_quakes_high_mag
FROM y GROUP BY country_name, year"""
)

SEISMIC_BY_COUNTRY_SQL = (
    f"SELECT country_name, year, num_quakes, avg_mag, nullif(num_quakes_high_mag, 0) AS num_quakes_high_mag "
    f"FROM ({_STATS_SQL})"
)
QUAKE_COUNT_AVG_MAG_SQL = f"SELECT country_name, year, num_quakes, avg_mag FROM ({_STATS_SQL})"
STRONG_QUAKE_COUNT_SQL = (
    f"SELECT country_name, year, num_quakes_high_mag FROM ({_STATS_SQL}) WHERE num_quakes_high_mag > 0"
)
TOP_QUAKE_COUNTRIES_BY_YEAR_SQL = f"""
SELECT year, rank, country_name, num_quakes FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY num_quakes DESC, country_name) AS INT) AS rank,
         country_name, num_quakes
  FROM ({_STATS_SQL}) WHERE year IS NOT NULL) WHERE rank <= 10
"""

UNATTRIBUTED_EVENTS_SQL = f"""
WITH s AS ({_STATES_SQL})
SELECT q.id_num, q.place FROM quake_catalog q
WHERE NOT EXISTS (SELECT 1 FROM country_areas c WHERE contains(q.place, c.country_name))
  AND NOT EXISTS (SELECT 1 FROM s WHERE {_STATE_RULE_SQL})
"""

MULTI_COUNTRY_EVENTS_SQL = f"""
WITH s AS ({_STATES_SQL}),
att AS (
  SELECT q.id_num, q.place, c.country_name FROM quake_catalog q JOIN country_areas c ON contains(q.place, c.country_name)
  UNION ALL
  SELECT q.id_num, q.place, 'United States' FROM quake_catalog q JOIN s ON {_STATE_RULE_SQL})
SELECT id_num, any_value(place) AS place, count(DISTINCT country_name) AS num_countries, count(*) AS num_matches
FROM att GROUP BY id_num HAVING count(DISTINCT country_name) >= 2
"""

QUAKES_BY_STATE_YEAR_SQL = f"""
WITH s AS ({_STATES_SQL}),
att AS (SELECT s.state_name, q.time, q.mag FROM quake_catalog q JOIN s ON {_STATE_RULE_SQL}
        WHERE q.time > '1995' AND q.mag IS NOT NULL),
y AS (SELECT state_name, {_YEAR_SQL} AS year, {_MAG_DOUBLE_SQL} AS m, {_MAG_FLOAT_SQL} > 5.5 AS strong FROM att)
SELECT state_name, year, count(*) AS num_quakes, avg(m) AS avg_mag,
       count(*) FILTER (WHERE strong) AS num_quakes_high_mag
FROM y GROUP BY state_name, year
"""

EVENTS_SINCE_1995_SQL = f"SELECT id_num, time, {_YEAR_SQL} AS year FROM quake_catalog WHERE time > '1995'"

MAGNITUDE_PARSE_SQL = f"""
SELECT id_num, mag, {_MAG_DOUBLE_SQL} AS mag_double, {_MAG_FLOAT_SQL} AS mag_float
FROM quake_catalog WHERE mag IS NOT NULL
"""

STRONG_EVENTS_SQL = f"SELECT id_num, mag FROM quake_catalog WHERE {_MAG_FLOAT_SQL} > 5.5"

STATE_DIMENSION_SQL = _STATES_SQL
