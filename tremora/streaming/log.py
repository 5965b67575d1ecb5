"""A message log in files: producers append, subscribers read on from where they stopped.

The log is a folder of segments, one for each batch that was sent. A segment appears under its
final name only when it is complete, so a batch that breaks off leaves nothing that readers see,
and sending it again adds it once. Records are numbered without gaps within each partition.

Subscribers stream the segments with Spark's file source. A subscriber that joins for the first
time notes where each partition ends at that moment and receives only what comes after.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.schemas import ENVELOPE
from tremora.streaming.source import message_stream
from tremora.workspace import create_file, folder_names, path_exists, read_file, remove_folder, rename_folder

ENDS_FILE = "_ends.json"


def log_ends(spark: SparkSession, log: str) -> dict[int, int]:
    """The next offset of each partition; partitions without records are left out."""
    segments = sorted(n for n in folder_names(spark, log) if n.startswith("segment-"))
    return {int(p): n for p, n in json.loads(read_file(spark, f"{log}/{segments[-1]}/{ENDS_FILE}")).items()} if segments else {}


def _start(ends: dict[int, int]) -> Column:
    """The offset that ``ends`` gives for the column ``partition``, else 0."""
    known = [F.when(F.col("partition") == p, F.lit(n)) for p, n in ends.items()]
    return F.coalesce(*known, F.lit(0)).cast("long")


def append_batch(messages: DataFrame, log: str, producer: str, batch_id: int, topic: str, partitions: int = 4) -> None:
    """Append ``messages`` (``value``, ``timestamp``) to the log as batch ``batch_id`` of ``producer``.

    A batch that the log holds already is not added again. One producer appends at a time.
    Records have no key; they are spread evenly over the partitions.
    """
    spark, log = messages.sparkSession, log.rstrip("/")
    mark = f"{hashlib.sha256(producer.encode()).hexdigest()[:12]}-{batch_id}"
    segments = sorted(n for n in folder_names(spark, log) if n.startswith("segment-"))
    if any(n.endswith(f"-{mark}") for n in segments):
        return
    ends = log_ends(spark, log)
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # counts the rows of a task
    rows = messages.select("value", "timestamp").repartition(partitions).select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"), within.alias("offset"), "timestamp", F.lit(0).alias("timestampType"))
    aside = f"{log}/_sending-{uuid.uuid4().hex[:12]}"
    try:
        rows.withColumn("offset", F.col("offset") + _start(ends)).write.parquet(aside)
        sent = spark.read.schema(ENVELOPE).parquet(aside).groupBy("partition").agg(F.max("offset")).collect()  # one row per partition
        create_file(spark, f"{aside}/{ENDS_FILE}", json.dumps({**ends, **{p: last + 1 for p, last in sent}}))
        rename_folder(spark, aside, f"{log}/segment-{len(segments):012d}-{mark}")
    finally:
        remove_folder(spark, aside)


def log_writer(log: str, producer: str, topic: str, partitions: int = 4) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` callback that appends each micro-batch once, also when the stream is restarted.

    ``producer`` names the stream's checkpoint, as batches are numbered there.
    """
    return lambda batch, batch_id: append_batch(batch, log, producer, batch_id, topic, partitions)


def subscribe(spark: SparkSession, log: str, position: str, max_segments_per_trigger: int | None = None) -> DataFrame:
    """A stream of the log's records from the end that it has when ``position`` is first used.

    ``position`` is a file that keeps that start. How far a stream has come since is saved in its
    checkpoint, so use one checkpoint with one ``position``.
    """
    if not path_exists(spark, position):
        create_file(spark, position, json.dumps(log_ends(spark, log)))
    start = {int(p): n for p, n in json.loads(read_file(spark, position)).items()}
    records = message_stream(spark, f"{log.rstrip('/')}/segment-*", schema=ENVELOPE, max_files_per_trigger=max_segments_per_trigger)
    return records.where(F.col("offset") >= _start(start))
