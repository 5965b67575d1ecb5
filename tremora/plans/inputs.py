"""Reading the job inputs from a folder of tables, bound to their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremora import schemas
from tremora.sources.tables import read_table


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name with their declared types.

    A missing column fails analysis; extra columns are dropped at the scan.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return conform(read_table(spark, root, "quake_catalog"), schemas.CATALOG)


def countries(spark: SparkSession, root: str) -> DataFrame:
    return conform(read_table(spark, root, "country_areas"), schemas.COUNTRIES)


def states(spark: SparkSession, root: str) -> DataFrame:
    return conform(read_table(spark, root, "state_list"), schemas.STATES)


def demographics(spark: SparkSession, root: str) -> DataFrame:
    return conform(read_table(spark, root, "demographic_rates"), schemas.DEMOGRAPHICS)


def arrivals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tourism_arrivals")


def departures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tourism_departures")


def messages(spark: SparkSession, root: str) -> DataFrame:
    return conform(read_table(spark, root, "post_messages"), schemas.ENVELOPE)


def statuses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_statuses")


def accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watch_accounts")
