"""Exact top-k search by inner product, skipping blocks of documents that cannot matter.

Candidates are cut into blocks of neighbouring ids. The largest and smallest value of each
dimension bound what any vector of a block can score. Every query visits blocks in order of
that bound and stops at the first one below its k-th best score so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.sources.tables import read_table

BLOCK = 256
#: Vectors that meet in one task: bounds on its memory. Their number of groups grows with the data.
QUERIES_AT_ONCE, CANDIDATES_AT_ONCE = 1024, 4096
#: The score of a missing match. Its negative is a 64-bit integer too, so it sorts last.
NONE = -np.iinfo(np.int64).max


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in rising order and their vectors, short vectors filled up with zeros."""
    ids = table["vec_id"].to_numpy()
    lists = table["vector"].combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(ids), max(sizes, default=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], out[order]


def search_blocks(query_ids, queries, ids, vectors, k: int):
    """The ``k`` best of ``vectors`` for each query: matrices of scores and ids, and the
    number of blocks scored. Missing places have the lowest score there is."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, vectors))
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(width, 1)
    exact = np.float64 if largest < 2**53 else np.int64  # floating point is faster and exact up to here
    queries, vectors = queries.astype(exact), vectors.astype(exact)
    starts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts).astype(float), np.minimum.reduceat(vectors, starts).astype(float)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    if exact is np.int64:  # a bound may exceed 64 bits where no score does; allow for its rounding
        bounds += largest * 1e-12
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best, best_ids = np.full((len(queries), k), NONE), np.full((len(queries), k), np.iinfo(np.int64).max)
    active, scored = np.arange(len(queries)), 0
    for turn in range(len(starts)):
        block_of = visits[active, turn]
        open_ = bounds[active, block_of] >= best[active, -1]
        active, block_of = active[open_], block_of[open_]
        for block in np.unique(block_of):
            who = active[block_of == block]
            part = slice(starts[block], starts[block] + BLOCK)
            scores = (queries[who] @ vectors[part].T).astype(np.int64)
            scores[query_ids[who, None] == ids[part]] = NONE
            top = np.argsort(-scores.astype(exact), axis=1, kind="stable")[:, :k]
            scores = np.hstack((best[who], np.take_along_axis(scores, top, 1)))
            owners = np.hstack((best_ids[who], ids[part][top]))
            order = np.lexsort((owners, -scores.astype(exact)), axis=1)[:, :k]
            best[who], best_ids[who] = np.take_along_axis(scores, order, 1), np.take_along_axis(owners, order, 1)
            scored += len(who)
    return best, best_ids, scored


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query: ``query_id``, ``rank``
    (from 1), ``vec_id``, ``score``; ties go to the smaller id, and a query is not its own candidate.

    Both tables hold ``vec_id`` (long) and ``vector`` (array of long); scores must fit 64 bits. Rows without id or
    vector take no part. Every query group meets every candidate group once, in tasks of
    bounded size; equal ids stand for one query and their best candidates are given once.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    queries = queries.where(usable).select("vec_id", "vector").dropDuplicates(["vec_id"])
    candidates = candidates.where(usable).select("vec_id", "vector")
    rows = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    columns = max(1, -(-candidates.count() // CANDIDATES_AT_ONCE))
    group = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", group(rows).alias("i"), each(columns).alias("j"))
    right = candidates.select("*", group(columns).alias("j"), each(rows).alias("i"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asked.num_rows or not held.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        query_ids, asked_for = _matrix(asked)
        best, ids, _ = search_blocks(query_ids, asked_for, *_matrix(held), k)
        found = best > NONE
        return pa.table([np.repeat(query_ids, k).reshape(-1, k)[found], ids[found], best[found]], names=names)

    met = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: components times ``scale``, rounded down. Vectors that are
    null or hold null or non-finite components are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = quantized(read_table(spark, root, "embeddings"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)
