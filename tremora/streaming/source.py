"""Stream sources.

Deployed, messages come from a Kafka topic (``format="kafka"`` with the
connector's options, e.g. ``subscribe`` and ``startingOffsets=latest``); the
connector supplies the envelope schema. Replays and tests stream files holding
the same envelope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tremora.schemas import ENVELOPE
from tremora.sources.tables import table_path
from tremora.workspace import is_folder


def message_stream(
    spark: SparkSession, path: str | None = None, format: str = "parquet",
    options: dict | None = None, schema: T.StructType = ENVELOPE, file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of bus messages with the envelope schema."""
    reader = spark.readStream.format(format)
    if format != "kafka":
        reader = reader.schema(schema)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    reader = reader.options(**(options or {}))
    return reader.load(path) if path is not None else reader.load()


def table_stream(
    spark: SparkSession, folder: str, table: str, schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet table ``<table>.parquet`` inside ``folder``.

    A table stored as a folder of part files is streamed itself. A file stream needs a
    folder as its base path, so a table in a single file is picked by name from ``folder``.
    """
    path = table_path(folder, table)
    if is_folder(spark, path):
        return message_stream(spark, path, "parquet", schema=schema, max_files_per_trigger=max_files_per_trigger)
    return message_stream(spark, folder, "parquet", schema=schema, file_glob=f"{table}.parquet",
                          max_files_per_trigger=max_files_per_trigger)
