"""Demographic and tourism jobs, and checks of those inputs against the country list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora import schemas
from tremora.operators import names, panel, validation
from tremora.plans import inputs
from tremora.sources.csv import csv_scan_strings
from tremora.sources.staging import stage_read, stage_write, write_all
from tremora.workspace import run_folder

KEYS = ["country_name", "year"]


def run_demographics_job(
    panel_df: DataFrame, stage_root: str, format: str = "parquet", mode: str = "ignore",
) -> None:
    """Stage ``birth_death_rate`` and ``migrations`` from one read of the panel.

    The kept rows (a fixed-size panel) are read once, cached for both writes and
    released.
    """
    kept = panel.year_range(panel_df).select(
        "country_name", "year", "crude_birth_rate", "crude_death_rate", "rate_natural_increase", "net_migration"
    )
    write_all(kept, [
        lambda k: stage_write(panel.birth_death_rates(k), f"{stage_root}/birth_death_rate", format, mode),
        lambda k: stage_write(panel.net_migration(k), f"{stage_root}/migrations", format, mode),
    ])


def run_tourism_job(
    arrivals: DataFrame, departures: DataFrame, stage_root: str, format: str = "parquet",
    mode: str = "ignore",
) -> None:
    """Stage long ``arrivals`` and ``departures``; departures go through the arrivals columns."""
    stage_write(panel.arrivals_long(arrivals), f"{stage_root}/arrivals", format, mode)
    stage_write(panel.departures_long(departures, arrivals.columns), f"{stage_root}/departures", format, mode)


def read_stage(spark: SparkSession, stage_root: str, name: str, format: str = "parquet") -> DataFrame:
    return stage_read(spark, f"{stage_root}/{name}", schemas.STAGED[name], format)


def demographics_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Stage rates and migration, then return the kept panel rows with both.

    The staged outputs are two projections of the same rows; joining them back
    on a key that repeats would multiply rows, so the combined view is the kept
    rows themselves, returned once both stages are committed.
    """
    stage = run_folder(spark, "demographics")
    run_demographics_job(inputs.demographics(spark, root), stage)
    for name in ("birth_death_rate", "migrations"):
        read_stage(spark, stage, name)
    return panel.year_range(inputs.demographics(spark, root)).select(
        "country_name", "year", "crude_birth_rate", "crude_death_rate", "rate_natural_increase",
        "net_migration",
    )


def birth_death_rates(spark: SparkSession, root: str) -> DataFrame:
    return panel.birth_death_rates(inputs.demographics(spark, root))


def net_migration(spark: SparkSession, root: str) -> DataFrame:
    return panel.net_migration(inputs.demographics(spark, root))


def tourism_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Staged long arrivals and departures, read back as one long table."""
    return staged_tourism(spark, inputs.arrivals(spark, root), inputs.departures(spark, root))


def staged_tourism(spark: SparkSession, arrivals: DataFrame, departures: DataFrame) -> DataFrame:
    """Wide ``arrivals`` and ``departures`` reshaped, staged and read back as one long table:
    ``country_name``, ``year``, ``indicator`` and ``value``."""
    stage = run_folder(spark, "tourism")
    run_tourism_job(arrivals, departures, stage)
    a = read_stage(spark, stage, "arrivals").select(
        "country_name", "year", F.lit("arrivals").alias("indicator"), F.col("arrivals").alias("value"))
    d = read_stage(spark, stage, "departures").select(
        "country_name", "year", F.lit("departures").alias("indicator"), F.col("departures").alias("value"))
    return a.unionByName(d)


def read_tourism_csv(spark: SparkSession, path: str, first: int = panel.FIRST_YEAR, last: int = panel.LAST_YEAR,
                     name_column: str = "country_name", year_prefix: str = "y") -> DataFrame:
    """A wide tourism CSV file: ``country_name`` and the year columns as doubles.

    ``name_column`` and ``year_prefix`` describe the file's header; the published downloads
    have ``Country Name`` and plain years (an empty prefix).

    Every column is read as text (no inference pass) and the year columns are
    then cast, so large counts come back exactly.
    """
    years = panel.year_columns(first, last)
    wide = csv_scan_strings(spark, path)
    named = [F.col(f"`{year_prefix}{year[1:]}`").alias(year) for year in years]
    return panel.cast_columns(wide.select(F.col(f"`{name_column}`").alias("country_name"), *named), years)


def arrivals_long(spark: SparkSession, root: str) -> DataFrame:
    return panel.arrivals_long(inputs.arrivals(spark, root))


def departures_long(spark: SparkSession, root: str) -> DataFrame:
    return panel.departures_long(inputs.departures(spark, root), inputs.arrivals(spark, root).columns)


def panel_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return validation.duplicate_keys(inputs.demographics(spark, root), KEYS)


def _named_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "demographic_rates": inputs.demographics(spark, root),
        "tourism_arrivals": inputs.arrivals(spark, root),
        "tourism_departures": inputs.departures(spark, root),
    }


def country_name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return validation.name_mismatches(inputs.countries(spark, root), _named_sources(spark, root))


def country_name_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """The country list's spelling of every name in the panel and tourism inputs."""
    return names.name_crosswalk(inputs.countries(spark, root), _named_sources(spark, root))


# --- The same results in DuckDB SQL -------------------------------------------------

BIRTH_DEATH_RATES_SQL = """
SELECT country_name, year, crude_birth_rate, crude_death_rate, rate_natural_increase
FROM demographic_rates WHERE year BETWEEN 1995 AND 2019
"""
NET_MIGRATION_SQL = "SELECT country_name, year, net_migration FROM demographic_rates WHERE year BETWEEN 1995 AND 2019"
DEMOGRAPHICS_BY_COUNTRY_SQL = """
SELECT country_name, year, crude_birth_rate, crude_death_rate, rate_natural_increase, net_migration
FROM demographic_rates WHERE year BETWEEN 1995 AND 2019
"""


def _long_sql(table: str, value: str, first: int = 1995, last: int = 2019) -> str:
    return " UNION ALL ".join(
        f"SELECT {y} AS year, CAST(y{y} AS DOUBLE) AS {value}, country_name FROM {table}"
        for y in range(first, last + 1)
    )


ARRIVALS_LONG_SQL = _long_sql("tourism_arrivals", "arrivals")
DEPARTURES_LONG_SQL = _long_sql("tourism_departures", "departures")
TOURISM_BY_COUNTRY_SQL = (
    f"SELECT country_name, year, 'arrivals' AS indicator, arrivals AS value FROM ({ARRIVALS_LONG_SQL}) "
    f"UNION ALL SELECT country_name, year, 'departures', departures FROM ({DEPARTURES_LONG_SQL})"
)

PANEL_DUPLICATE_KEYS_SQL = """
WITH v AS (SELECT country_name, year, count(*) AS n FROM demographic_rates
           GROUP BY country_code, country_name, year, crude_birth_rate, crude_death_rate, net_migration,
                    rate_natural_increase, growth_rate)
SELECT country_name, year, sum(n)::BIGINT AS num_rows, count(*) AS num_versions
FROM v GROUP BY country_name, year HAVING sum(n) > 1
"""

_MISMATCH_PART_SQL = """
SELECT '{src}' AS source, n.country_name, 'not_in_countries' AS direction
FROM (SELECT DISTINCT country_name FROM {src} WHERE country_name IS NOT NULL) n
WHERE n.country_name NOT IN (SELECT country_name FROM country_areas WHERE country_name IS NOT NULL)
UNION ALL
SELECT '{src}', c.country_name, 'missing_in_source'
FROM (SELECT DISTINCT country_name FROM country_areas WHERE country_name IS NOT NULL) c
WHERE c.country_name NOT IN (SELECT country_name FROM {src} WHERE country_name IS NOT NULL)
"""
COUNTRY_NAME_MISMATCHES_SQL = " UNION ALL ".join(
    _MISMATCH_PART_SQL.format(src=s) for s in ("demographic_rates", "tourism_arrivals", "tourism_departures")
)

_NAME_WORDS_SQL = r"""list_sort(list_filter(list_distinct(regexp_extract_all(lower(strip_accents(country_name)), '[\p{L}\p{N}]+')),
  lambda w: w NOT IN ('the', 'of', 'republic')))"""
_NAMED_SOURCES_SQL = " UNION ".join(
    f"SELECT '{s}' AS source, country_name FROM {s}" for s in ("demographic_rates", "tourism_arrivals", "tourism_departures"))
COUNTRY_NAME_CROSSWALK_SQL = f"""
WITH c AS (SELECT DISTINCT country_name, {_NAME_WORDS_SQL} AS words FROM country_areas),
n AS (SELECT source, country_name, {_NAME_WORDS_SQL} AS words FROM ({_NAMED_SOURCES_SQL}) WHERE country_name IS NOT NULL),
m AS (SELECT n.source, n.country_name, count(c.country_name) AS candidates, min(c.country_name) AS candidate,
             coalesce(bool_or(c.country_name = n.country_name), false) AS listed
      FROM n LEFT JOIN c ON c.country_name = n.country_name OR (len(n.words) > 0 AND c.words = n.words) GROUP BY ALL)
SELECT source, country_name,
       CASE WHEN listed THEN 'exact' WHEN candidates = 1 THEN 'spelling' WHEN candidates > 1 THEN 'ambiguous' ELSE 'none' END AS match,
       CASE WHEN listed THEN country_name WHEN candidates = 1 THEN candidate END AS matched_name
FROM m
"""
