"""Catalog maintenance jobs: slim projection, validation with a quarantine output,
de-duplication to the latest revision of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tremora.operators import catalog as ops
from tremora.plans import inputs
from tremora.workspace import run_folder

FAILURE = T.StructType([
    T.StructField("id_num", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("value", T.StringType()),
])


def catalog_projection(spark: SparkSession, root: str) -> DataFrame:
    return ops.projection(inputs.catalog(spark, root))


def run_catalog_quarantine(catalog: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Records passing every check go to ``clean_path``; one row per failed check
    goes to ``quarantine_path``. Every record is read and checked once."""
    path = run_folder(catalog.sparkSession, "checked-catalog")
    ops.checked(catalog).write.parquet(path)
    checked = catalog.sparkSession.read.parquet(path)
    ops.clean(checked).write.mode("errorifexists").parquet(clean_path)
    ops.failures(checked).write.mode("errorifexists").parquet(quarantine_path)


def catalog_quarantine(spark: SparkSession, root: str) -> DataFrame:
    work = run_folder(spark, "catalog-quarantine")
    run_catalog_quarantine(inputs.catalog(spark, root), f"{work}/clean", f"{work}/quarantine")
    return spark.read.schema(FAILURE).parquet(f"{work}/quarantine")


def catalog_latest_version(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_versions(inputs.catalog(spark, root))


# --- The same results in DuckDB SQL -------------------------------------------------

_UPDATED_TS_SQL = r"""CASE WHEN regexp_matches(updated, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$')
  THEN try_cast(replace(replace(updated, 'T', ' '), 'Z', '') AS TIMESTAMP) END"""

CATALOG_LATEST_VERSION_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_UPDATED_TS_SQL} DESC NULLS LAST, id_num) AS rn
  FROM quake_catalog WHERE id IS NOT NULL) WHERE rn = 1
"""

CATALOG_PROJECTION_SQL = """
SELECT id_num, time, latitude, longitude, depth, mag, magType, gap, dmin, id, place, type FROM quake_catalog
"""
