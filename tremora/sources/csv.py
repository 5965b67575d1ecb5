"""CSV files in the source dialect.

The raw inputs are comma-separated, have one header line, are encoded in the
Windows-1250 code page, and quote fields that hold commas, quotes, line breaks
or outer spaces, doubling inner quotes. Spark reads that code page only with
``spark.sql.legacy.javaCharsets`` on, and reads it again when the action runs,
so the flag is set on the session and left set.

``multiline=True`` lets quoted fields span lines, but Spark then reads a whole
file in one task. ``read_csv_records`` in ``tremora.sources.splittable`` reads the
same dialect in parallel splits; the declared-schema catalog scan uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SOURCE_ENCODING = "Windows-1250"


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow Java charsets such as Windows-1250 in CSV options."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def dialect_options(encoding: str = SOURCE_ENCODING, multiline: bool = True, sep: str = ",") -> dict:
    """Reader options of the source dialect."""
    return {
        "header": "true",
        "sep": sep,
        "encoding": encoding,
        "multiLine": str(multiline).lower(),
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
    }


def _reader(spark: SparkSession, encoding: str, multiline: bool, sep: str):
    if encoding.upper().replace("_", "-") not in ("UTF-8", "UTF8"):
        enable_legacy_charsets(spark)
    return spark.read.options(**dialect_options(encoding, multiline, sep))


def csv_scan_declared(
    spark: SparkSession, path: str, schema: T.StructType, encoding: str = SOURCE_ENCODING,
    multiline: bool = True, sep: str = ",",
) -> DataFrame:
    """Read with a declared schema bound by position; header names are ignored.

    A field that does not parse as its declared type becomes NULL; trailing
    columns beyond the schema are ignored.
    """
    return _reader(spark, encoding, multiline, sep).option("enforceSchema", "true").schema(schema).csv(path)


def csv_scan_inferred(
    spark: SparkSession, path: str, encoding: str = SOURCE_ENCODING, multiline: bool = True,
    sep: str = ",",
) -> DataFrame:
    """Read with header names and column types inferred from the values (one extra pass)."""
    return _reader(spark, encoding, multiline, sep).option("inferSchema", "true").csv(path)


def csv_scan_strings(
    spark: SparkSession, path: str, encoding: str = SOURCE_ENCODING, multiline: bool = True,
    sep: str = ",",
) -> DataFrame:
    """Read with header names, every column as text (no inference pass)."""
    return _reader(spark, encoding, multiline, sep).option("inferSchema", "false").csv(path)
