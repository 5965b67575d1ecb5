"""The curated country-year table: the seismic, demographic and tourism jobs stage
their six datasets, which are read back with declared types, joined and
published as a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremora import schemas
from tremora.operators import panel
from tremora.operators import seismic as seismic_ops
from tremora.plans import indicators, inputs, seismic
from tremora.sources.csv import csv_scan_declared, csv_scan_inferred, csv_scan_strings
from tremora.sources.snapshot import publish_snapshot, read_snapshot
from tremora.sources.splittable import read_csv_records
from tremora.sources.staging import stage_read
from tremora.workspace import run_folder

STAGED_ORDER = ["num_quakes_avg_mag", "num_quakes_high_mag", "arrivals", "departures", "migrations", "birth_death_rate"]


def run_producers(spark: SparkSession, root: str, stage_root: str, format: str = "parquet", mode: str = "ignore") -> None:
    """Run the three producing jobs over the tables of ``root``, each staging its
    outputs under ``stage_root``."""
    run_producers_on(table_inputs(spark, root), stage_root, format, mode)


def table_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six inputs from the Parquet tables of ``root``."""
    return {
        "catalog": inputs.catalog(spark, root), "countries": inputs.countries(spark, root),
        "states": inputs.states(spark, root), "demographics": inputs.demographics(spark, root),
        "arrivals": inputs.arrivals(spark, root), "departures": inputs.departures(spark, root),
    }


def csv_inputs(spark: SparkSession, paths: dict[str, str], tourism_header: dict | None = None) -> dict[str, DataFrame]:
    """The six inputs from raw CSV files in the source dialect, keyed like
    ``table_inputs``: the catalog and country list by declared schema (the catalog
    in parallel splits), states as text, the panel with inferred types, tourism
    with numeric year columns."""
    return {
        "catalog": read_csv_records(spark, paths["catalog"], schemas.CATALOG),
        "countries": csv_scan_declared(spark, paths["countries"], schemas.COUNTRIES),
        "states": csv_scan_strings(spark, paths["states"]),
        "demographics": inputs.conform(csv_scan_inferred(spark, paths["demographics"]), schemas.DEMOGRAPHICS),
        "arrivals": indicators.read_tourism_csv(spark, paths["arrivals"], **(tourism_header or {})),
        "departures": indicators.read_tourism_csv(spark, paths["departures"], **(tourism_header or {})),
    }


def run_producers_on(
    tables: dict[str, DataFrame], stage_root: str, format: str = "parquet", mode: str = "ignore",
) -> None:
    """Run the three producing jobs over the given inputs, staging under ``stage_root``."""
    seismic.run_seismic_job(tables["catalog"], tables["countries"], tables["states"], stage_root, format, mode)
    indicators.run_demographics_job(tables["demographics"], stage_root, format, mode)
    indicators.run_tourism_job(tables["arrivals"], tables["departures"], stage_root, format, mode)


def run_curated_from_csv(
    spark: SparkSession, paths: dict[str, str], work: str, snapshot_format: str = "json",
    snapshot_options: dict | None = None, tourism_header: dict | None = None,
) -> str:
    """The whole flow from raw files: read the six CSV sources, stage the producers'
    outputs, join them and publish the snapshot. ``tourism_header`` names the columns of the
    tourism files (see ``indicators.read_tourism_csv``). Returns the snapshot target."""
    stage_root = f"{work}/stage"
    run_producers_on(csv_inputs(spark, paths, tourism_header), stage_root)
    result = panel.curated_join(*read_staged(spark, stage_root))
    target = f"{work}/curated"
    publish_snapshot(result, target, snapshot_format, snapshot_options)
    return target


def read_staged(spark: SparkSession, stage_root: str, format: str = "parquet") -> list[DataFrame]:
    """The six committed staged datasets, in join order, with declared types."""
    return [stage_read(spark, f"{stage_root}/{n}", schemas.STAGED[n], format) for n in STAGED_ORDER]


def run_curated_job(
    spark: SparkSession, root: str, work: str, stage_format: str = "parquet",
    snapshot_format: str = "json", snapshot_options: dict | None = None, left: bool = False,
) -> str:
    """Producers, then the join, then a snapshot replacing the target collection.

    Returns the snapshot target (a folder for file formats).
    """
    stage_root = f"{work}/stage"
    run_producers(spark, root, stage_root, stage_format)
    tables = read_staged(spark, stage_root, stage_format)
    result = panel.curated_left_join(*tables) if left else panel.curated_join(*tables)
    target = f"{work}/curated"
    publish_snapshot(result, target, snapshot_format, snapshot_options)
    return target


def _curated(spark: SparkSession, root: str, label: str, stage_format: str, left: bool) -> DataFrame:
    target = run_curated_job(spark, root, run_folder(spark, label), stage_format, left=left)
    return read_snapshot(spark, target, schemas.CURATED)


def curated_country_year(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: the published curated table, read back from the snapshot."""
    return _curated(spark, root, "curated", "parquet", left=False)


def curated_from_staged(spark: SparkSession, root: str) -> DataFrame:
    """The curated table with the six datasets staged as UTF-8 CSV folders."""
    return _curated(spark, root, "curated-csv", "csv", left=False)


def curated_country_year_left(spark: SparkSession, root: str) -> DataFrame:
    """Opt-in: every quake country-year of 1995 to 2019, zero strong quakes where none."""
    return _curated(spark, root, "curated-left", "parquet", left=True)


def curated_preview(spark: SparkSession, root: str) -> DataFrame:
    """First twenty curated rows by country, year, then the other columns."""
    cols = ["country_name", "occurrence_y"] + [c for c in schemas.CURATED_COLUMNS if c not in ("country_name", "occurrence_y")]
    return panel.preview(curated_country_year(spark, root), cols, 20)


def curated_country_year_corrected(spark: SparkSession, root: str) -> DataFrame:
    """The curated join over the corrected yearly statistics: states matched as
    whole words and each record counted once per country. The statistics hold both
    seismic measures, so they are computed once and read twice."""
    path = run_folder(spark, "corrected-statistics")
    corrected = seismic.seismic_by_country_corrected(spark, root)
    corrected.write.parquet(path)
    stats = spark.read.schema(corrected.schema).parquet(path)
    demo = inputs.demographics(spark, root)
    arr, dep = inputs.arrivals(spark, root), inputs.departures(spark, root)
    return panel.curated_join(
        seismic_ops.quake_count_avg_mag(stats), seismic_ops.strong_quake_count(stats), panel.arrivals_long(arr),
        panel.departures_long(dep, arr.columns), panel.net_migration(demo), panel.birth_death_rates(demo),
    )


# --- The same result in DuckDB SQL --------------------------------------------------

CURATED_COUNTRY_YEAR_SQL = f"""
WITH q AS ({seismic.QUAKE_COUNT_AVG_MAG_SQL}),
s AS ({seismic.STRONG_QUAKE_COUNT_SQL}),
a AS ({indicators.ARRIVALS_LONG_SQL}),
d AS ({indicators.DEPARTURES_LONG_SQL}),
m AS ({indicators.NET_MIGRATION_SQL}),
r AS ({indicators.BIRTH_DEATH_RATES_SQL})
SELECT q.country_name, q.num_quakes, q.avg_mag, s.num_quakes_high_mag, a.arrivals, d.departures,
       m.net_migration, r.crude_birth_rate, r.crude_death_rate, r.rate_natural_increase, q.year AS occurrence_y
FROM q JOIN s USING (country_name, year) JOIN a USING (country_name, year) JOIN d USING (country_name, year)
       JOIN m USING (country_name, year) JOIN r USING (country_name, year)
"""

CURATED_COUNTRY_YEAR_LEFT_SQL = f"""
WITH q AS ({seismic.QUAKE_COUNT_AVG_MAG_SQL}),
s AS ({seismic.STRONG_QUAKE_COUNT_SQL}),
a AS ({indicators.ARRIVALS_LONG_SQL}),
d AS ({indicators.DEPARTURES_LONG_SQL}),
m AS ({indicators.NET_MIGRATION_SQL}),
r AS ({indicators.BIRTH_DEATH_RATES_SQL})
SELECT q.country_name, q.num_quakes, q.avg_mag, coalesce(s.num_quakes_high_mag, 0) AS num_quakes_high_mag,
       a.arrivals, d.departures, m.net_migration, r.crude_birth_rate, r.crude_death_rate,
       r.rate_natural_increase, q.year AS occurrence_y
FROM q LEFT JOIN s USING (country_name, year) LEFT JOIN a USING (country_name, year)
       LEFT JOIN d USING (country_name, year) LEFT JOIN m USING (country_name, year)
       LEFT JOIN r USING (country_name, year)
WHERE q.year BETWEEN 1995 AND 2019
"""

CURATED_FROM_STAGED_SQL = CURATED_COUNTRY_YEAR_SQL

CURATED_PREVIEW_SQL = f"""
SELECT * FROM ({CURATED_COUNTRY_YEAR_SQL})
ORDER BY country_name NULLS FIRST, occurrence_y NULLS FIRST, num_quakes NULLS FIRST, avg_mag NULLS FIRST,
         num_quakes_high_mag NULLS FIRST, arrivals NULLS FIRST, departures NULLS FIRST, net_migration NULLS FIRST,
         crude_birth_rate NULLS FIRST, crude_death_rate NULLS FIRST, rate_natural_increase NULLS FIRST
LIMIT 20
"""
