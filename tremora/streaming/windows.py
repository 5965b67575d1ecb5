"""Counting rows in tumbling windows of record time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = "30 seconds"


def tumbling_counts(
    rows: DataFrame, count_name: str, keys: Sequence[str] = (), time_col: str = "timestamp",
    duration: str = WINDOW, watermark: str | None = None,
) -> DataFrame:
    """Rows per half-open, epoch-aligned window (and ``keys``): ``window_start,
    window_end, *keys, count_name``. Empty windows give no row.

    Without ``watermark`` every window stays in state, so a late row always adds
    to its own window. With one, state older than the watermark is dropped and,
    in append mode, each window is emitted once when it closes.
    """
    src = rows.withWatermark(time_col, watermark) if watermark else rows
    agg = src.groupBy(F.window(F.col(time_col), duration).alias("window"), *keys).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        *keys, count_name,
    )
