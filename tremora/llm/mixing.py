"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key whose rate is its quality weight (Efraimidis and
Spirakis), so better documents tend to come first in their source. A source's target is met
by whole passes over it, then by its documents in key order up to the words still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.llm.words import WORD_PATTERN
from tremora.sources.tables import read_table
from tremora.workspace import stored

#: Each source's documents are summed in this many ranges of their keys, so that running
#: totals of a source need not pass through one task.
RANGES = 1024
SEED = 17


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, most_repeats: int = 3) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with ``target``: words to take from each source.

    ``weights`` gives ``source`` and a positive ``weight``; the targets share the sum of all
    sizes in proportion to them. No target exceeds ``most_repeats`` times its source: the
    excess is shared anew by weight among the others. In order of the ratio of limit to
    weight, the sources at their limit come first, so running sums find them in one pass
    over one row per source.
    """
    limit = (F.col("source_size") * most_repeats).cast("double")
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weighted = weights.select(F.col("source").alias("weighted"), "weight")
    return (
        sizes.join(weighted, F.col("source").eqNullSafe(F.col("weighted"))).select("source", "source_size", "weight", limit.alias("limit"), (limit / F.col("weight")).alias("ratio"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onward))
        .withColumn("level", F.first(F.when(F.col("level") <= F.col("ratio"), F.col("level")), ignorenulls=True).over(everything))
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def cycled_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``weights`` given in turn to the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.select("source", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double").alias("weight"))


def drawn_identity(seed: int = SEED) -> Column:
    """What the draw knows a document by: a hash of id, source and text. Nulls differ from any value."""
    return F.xxhash64(F.isnull("doc_id"), "doc_id", F.isnull("source"), "source", "text", F.lit(seed))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] | DataFrame = (1, 2, 3), quality: DataFrame | None = None,
    most_repeats: int = 3, seed: int = SEED,
) -> DataFrame:
    """How often each document enters the mix: ``doc_id``, ``text_hash``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``copies`` and ``taken`` (words, copies counted).

    ``weights`` is a table of ``source`` and ``weight``, or weights to deal in turn.
    ``quality`` gives ``doc_id`` and a positive ``quality``, the rate of the document's key
    (1 for documents without one). A source's last document is taken if more than half of it
    fits, so a source misses its target by half a document at most. Keys depend only on
    ``doc_id``, source, text and ``seed``: reruns agree. Documents without words are never taken; a
    null source is a source of its own; repeated rows are drawn one by one.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), drawn_identity(seed).alias("text_hash"))
    if quality is not None:
        rates = quality.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("rate"))
        rows = rows.join(rates, "doc_id", "left")
    else:
        rows = rows.withColumn("rate", F.lit(1.0))
    uniform = (F.pmod(F.xxhash64("text_hash"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = rows.withColumn("key", -F.log(uniform) / F.coalesce("rate", F.lit(1.0)))
    # Ranges of the key follow the exponential curve, which spreads documents evenly over them.
    rows = stored(rows.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * RANGES).cast("int")).drop("rate"), "mix")

    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    dealt = cycled_weights(sizes, weights) if isinstance(weights, tuple) else weights
    targets = source_targets(sizes, dealt, most_repeats).withColumnRenamed("source", "of")
    in_source = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.withColumn("start", F.coalesce(F.sum("range_size").over(in_source), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .select("of", F.col("range").alias("at"), "start", "source_size", "target")
    )
    in_range = Window.partitionBy("source", "range").orderBy("key", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    missing = F.col("target") - passes * F.col("source_size")
    middle = F.col("start") + F.col("upto") - F.col("size") / 2
    copies = F.when(F.col("size") > 0, passes + F.when(middle < missing, 1).otherwise(0)).otherwise(0).cast("int")
    return (
        rows.withColumn("upto", F.sum("size").over(in_range))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
        .select("doc_id", "text_hash", "source", "size", "source_size", "target", copies.alias("copies"),
                (copies * F.col("size")).cast("long").alias("taken"))
    )


def label_quality(labels: DataFrame) -> DataFrame:
    """Key rates from quality labels: good documents come first four times as readily as bad ones."""
    return labels.where("quality IS NOT NULL").select("doc_id", F.when(F.col("quality") > 0, 2.0).otherwise(0.5).alias("quality"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all sources, weighted 1, 2, 3 in turn, takes from every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    mix = mix_sources(docs, quality=label_quality(read_table(spark, root, "labels")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
