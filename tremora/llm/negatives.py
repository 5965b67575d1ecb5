"""Hard negatives for training embeddings: near misses of another label.

Vectors are kept by column and scanned vertically: an anchor reads the dimensions in which it is
largest first. After each few, the least and the most that the dimensions left can add bound every
candidate's score, and candidates that no longer can fall into a wanted range drop out. Only those
left at the end have been read in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremora.workspace import stored

#: Vectors that meet in one task: bounds on its memory. Their number of groups grows with the data.
ANCHORS_AT_ONCE, CANDIDATES_AT_ONCE = 1024, 16_384
#: Dimensions read between two looks at the bounds.
STEP = 8
#: No score lies outside of these.
LOWEST, HIGHEST = -(2**62), 2**62


def scan_columns(anchor: np.ndarray, columns: np.ndarray, low: np.ndarray, high: np.ndarray,
                 alive: np.ndarray, ranges: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Candidates that may be among the ``k`` best scores within any of ``ranges``, with their scores.

    ``columns`` holds one row per dimension, ``low`` and ``high`` its extremes, ``alive`` the
    candidates to begin with. The third value is the number of components that were read.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor[order] * low[order], anchor[order] * high[order]
    least = np.append(np.cumsum(np.minimum(*ends)[::-1])[::-1], 0)
    most = np.append(np.cumsum(np.maximum(*ends)[::-1])[::-1], 0)
    scores, read = np.zeros(len(alive), np.int64), 0
    for at in range(0, len(order), STEP):
        dims = order[at : at + STEP]
        for d in dims.tolist():
            scores += anchor[d] * columns[d][alive]
        read += len(dims) * len(alive)
        lower, upper = scores + least[min(at + STEP, len(order))], scores + most[min(at + STEP, len(order))]
        open_ = np.zeros(len(alive), bool)
        for start, end in ranges:
            sure = lower[(lower >= start) & (upper <= end)]  # k of these leave no place for lower ones
            bar = start if len(sure) < k else max(start, np.partition(sure, len(sure) - k)[-k])
            open_ |= (upper >= bar) & (lower <= end)
        alive, scores = alive[open_], scores[open_]
        if not len(alive):
            break
    return alive, scores, read


def _columns(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as a matrix with one row per dimension; short ones are filled up with zeros."""
    lists = pa.concat_arrays([c.cast(pa.large_list(pa.int64())) for c in vectors.chunks])
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return np.ascontiguousarray(out.T)


def _best_in_ranges(anchors: DataFrame, candidates: DataFrame, same_label: bool, k: int) -> DataFrame:
    """For each anchor (``vec_id``, ``label``, ``vector``, ``ranges``: array of ``low``, ``high``), the ``k``
    best candidates within each range: ``anchor_id``, ``place`` (of the range), ``rank``, ``vec_id``, ``score``.

    Candidates are other rows of the same label, or rows of different ones. Every group of anchors
    meets every group of candidates once, in tasks of bounded size.
    """
    rows = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    columns = max(1, -(-candidates.count() // CANDIDATES_AT_ONCE))
    width = candidates.agg(F.max(F.size("vector"))).first()[0] or 0
    group = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("vec_id", "label", "vector", "ranges", group(rows).alias("i"), each(columns).alias("j"))
    right = candidates.select("vec_id", "label", "vector", group(columns).alias("j"), each(rows).alias("i"))
    names = ["anchor_id", "place", "vec_id", "score"]

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [[np.empty(0, np.int64)] for _ in names]
        if asked.num_rows and held.num_rows:
            by_dimension = _columns(held["vector"], width)
            low, high = by_dimension.min(axis=1), by_dimension.max(axis=1)
            ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
            vectors = _columns(asked["vector"], width).T
            for anchor_id, label, anchor, ranges in zip(
                    asked["vec_id"].to_pylist(), asked["label"].to_pylist(), vectors, asked["ranges"].to_pylist(), strict=True):
                usable = np.flatnonzero((labels == label) & (ids != anchor_id) if same_label else labels != label)
                bounds = [(r["low"], r["high"]) for r in ranges]
                found, scores, _ = scan_columns(anchor, by_dimension, low, high, usable, bounds, k)
                for place, (start, end) in enumerate(bounds):
                    inside = np.flatnonzero((scores >= start) & (scores <= end))
                    inside = inside[np.lexsort((ids[found[inside]], -scores[inside]))[:k]]
                    for column, values in zip(out, (np.full(len(inside), anchor_id), np.full(len(inside), place),
                                                    ids[found[inside]], scores[inside]), strict=True):
                        column.append(values)
        return pa.table([np.concatenate(c) for c in out], names=names)

    met = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(
        search, "anchor_id long, place long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.col("score").desc(), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def labelled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: components times ``scale``, rounded down. Rows without id,
    label or vector and vectors with null or non-finite components are left out. Of rows that repeat
    an id, the one with the smallest vector and label stays."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .groupBy("vec_id").agg(F.min(F.struct(whole.alias("vector"), F.col("label").cast("long").alias("label"))).alias("row"))
            .select("vec_id", "row.label", "row.vector"))


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
) -> DataFrame:
    """Hard negatives for every anchor and positive: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Both tables hold ``vec_id`` (unique), ``label`` and ``vector`` (array of long); none is null. An anchor's positives are its
    best ``positives`` other rows of the same label by inner product. The negatives of a pair are the
    best ``negatives`` rows of other labels that score between ``least_percent`` and ``most_percent``
    in 100 of the positive. Ties go to the smaller id. Anchors without positives, and pairs with no
    row in that range, have no result; a positive with a negative score has an empty range.
    """
    vectors = stored(vectors, "vectors")
    every = F.array(F.struct(F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high")))
    pairs = stored(_best_in_ranges(anchors.withColumn("ranges", every), vectors, True, positives).select(
        "anchor_id", F.col("rank").alias("nth"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # The smallest and largest integers s with least_percent * p <= 100 * s <= most_percent * p.
    low = F.expr(f"-((-{least_percent} * positive_score - pmod(-{least_percent} * positive_score, 100)) div 100)")
    high = F.expr(f"({most_percent} * positive_score - pmod({most_percent} * positive_score, 100)) div 100")
    ranges = pairs.groupBy(F.col("anchor_id").alias("of")).agg(
        F.array_sort(F.collect_list(F.struct("nth", low.alias("low"), high.alias("high")))).alias("ranges"))
    found = _best_in_ranges(anchors.join(ranges, F.col("vec_id") == F.col("of")), vectors, False, negatives).select(
        F.col("anchor_id").alias("of"), (F.col("place") + 1).alias("th"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(pairs, (F.col("of") == F.col("anchor_id")) & (F.col("th") == F.col("nth"))).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
