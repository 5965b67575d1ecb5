"""Connected components of a graph of links, on data of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.workspace import stored


def _toward_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` of (``u``, ``v``) with ``m``, the smallest of ``u`` and all its ``v``."""
    smallest = pairs.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("low"))
    return pairs.join(smallest, F.col("u") == F.col("of")).select("u", "v", F.least("u", "low").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links`` (``a``, ``b``).

    Large-star and small-star steps alternate: each links neighbours to the smallest id
    around, until every id hangs directly from its component. A hub's links are spread over
    tasks by Spark's handling of skewed joins; what is joined to them is one row per id.
    Links of an id to itself are ignored.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        down = _toward_smallest(large)
        small = down.select(F.col("v").alias("u"), F.col("m").alias("v")).union(down.select("u", F.col("m").alias("v")))
        edges = stored(small.where("u <> v").distinct(), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
