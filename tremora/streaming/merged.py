"""Running window counts published by time range.

In update mode a micro-batch carries only windows whose counts changed. They are merged into a
collection that is divided into hours: hours with a changed window are written anew, all others
stay as they are. A small list of the folders that make up the collection is published as a snapshot, so
readers always find all windows so far, each from the same micro-batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tremora.sources.snapshot import SnapshotPublisher, read_snapshot
from tremora.workspace import remove_folder

RANGES = "range string, folder string"
AVAILABLE_NOW = {"availableNow": True}


def _folders(spark: SparkSession, target: str) -> dict[str, str]:
    """The folder of each time range."""
    try:
        return dict(tuple(r) for r in read_snapshot(spark, f"{target}/ranges", RANGES).collect())
    except FileNotFoundError:
        return {}


def read_windows(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """All windows published so far."""
    folders = [*_folders(spark, target).values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


class WindowMerger:
    """Merges changed windows into the collection at ``target``; ``keys`` tell rows of a window apart.

    Merging the same rows again changes nothing. Folders that this merger wrote are removed one
    micro-batch after others took their place.
    """

    def __init__(self, target: str, keys: Sequence[str] = ()):
        self.target, self.keys = target, ["window_start", *keys]
        self.ranges = SnapshotPublisher(f"{target}/ranges")
        self.made: set[str] = set()
        self.replaced: list[str] = []

    def merge(self, changed: DataFrame, batch_id: int | None = None) -> None:
        spark = changed.sparkSession
        hour = F.date_format("window_start", "yyyy-MM-dd-HH")
        changed.persist()
        try:
            touched = [r[0] for r in changed.select(hour).distinct().collect()]  # as many as hours with news
            if not touched:
                return
            folders = _folders(spark, self.target)
            held = [folders[h] for h in touched if h in folders]
            rows = changed
            if held:
                same = [F.col(f"held.{k}").eqNullSafe(F.col(f"changed.{k}")) for k in self.keys]
                others = spark.read.schema(changed.schema).parquet(*held).alias("held").join(changed.alias("changed"), same, "left_anti")
                rows = others.unionByName(changed)
            written = f"{self.target}/batch-{uuid.uuid4().hex[:12]}"
            rows.withColumn("range", hour).hint("rebalance", "range").write.partitionBy("range").parquet(written)
        finally:
            changed.unpersist()
        new = {h: f"{written}/range={h}" for h in touched}
        self.ranges.publish(spark.createDataFrame([*{**folders, **new}.items()], RANGES))
        for folder in self.replaced:
            remove_folder(spark, folder)
        self.replaced = [f for f in held if f in self.made]
        self.made |= {*new.values()}


def merged_stream(
    counts: DataFrame, target: str, checkpoint: str, keys: Sequence[str] = (), trigger: dict | None = None,
) -> StreamingQuery:
    """Start a query that keeps all window counts published at ``target``, late records included."""
    return (counts.writeStream.outputMode("update").foreachBatch(WindowMerger(target, keys).merge)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())
