"""Ranked lexical search: the best documents for each item of a query set.

Documents are reduced to the terms of the items, most frequent term first. In that order they are
paths of a trie: documents that begin alike lie next to each other and share a path. Every subtree
knows the largest count of each term and the smallest length measure among its documents, which
bounds the score of all of them. Each item searches the trie depth first, the most promising branch
before others, and leaves out subtrees below its tenth best score so far.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.sources.tables import read_table
from tremora.workspace import stored

#: Bytes of item texts that are searched at once, about: a bound on what travels with the tasks.
ITEMS_AT_ONCE = 16_000_000
#: Documents of a subtree that is scored document by document, and terms by which paths are compared.
LEAF, DEPTH = 64, 64
#: Terms for which a trie keeps maxima at once.
TERMS_AT_ONCE = 8192

#: Separators become spaces and capitals A to Z small. Other characters than ASCII are part of
#: terms, and in UTF-8 all their bytes are above the ASCII ones.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() and not chr(b).isupper() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Maximal runs of ASCII letters, digits and characters beyond ASCII; only A to Z are lower-cased."""
    return (text or "").encode().translate(_FOLD).split()


def _restricted(docs: DataFrame, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms with repeats) and, for terms of the vocabulary, ``terms`` and ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for value in batch.column(1):
                words = terms_of(value.as_py())
                found = np.fromiter((i for i in map(known.get, words) if i is not None), np.int32)
                own, times = np.unique(found, return_counts=True)
                sizes.append(len(words))
                terms.append(own)
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", F.col(text)).mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


def saturated(count, m):
    """What ``count`` occurrences add per unit of weight in a document of length measure ``m``."""
    return (1_000_000_000 * count) // (1000 * count + 8 * m)


class Trie:
    """Documents in the order of their paths, with a tree of subtrees over them.

    ``offsets`` cut ``terms`` (ranks by falling frequency, ascending within a document) and
    ``counts`` into documents; ``m`` is their length measure.
    """

    def __init__(self, offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray, m: np.ndarray):
        self.offsets, self.terms, self.counts, self.m = offsets, terms, counts, m
        sizes = np.diff(offsets)
        self.gains = saturated(counts, np.repeat(m, sizes))
        heads = np.full((len(m), DEPTH), -1, terms.dtype)
        within = np.arange(len(terms)) - np.repeat(offsets[:-1], sizes)
        near = within < DEPTH
        heads[np.repeat(np.arange(len(m)), sizes)[near], within[near]] = terms[near]
        differ = heads[1:] != heads[:-1]
        self.shared = np.where(differ.any(axis=1), differ.argmax(axis=1), DEPTH)  # with the document before
        self.bounds: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self._grow(0, len(m))

    def _grow(self, start: int, end: int) -> int:
        """Add the subtree of documents ``start`` to ``end``: where their common path forks, it
        branches, and small neighbouring branches stay together."""
        node = len(self.bounds)
        self.bounds.append((start, end))
        self.children.append([])
        if end - start > LEAF:
            shared = self.shared[start : end - 1]
            fork = int(shared.min())
            cuts = [*(start + 1 + np.flatnonzero(shared == fork)).tolist(), end] if fork < DEPTH else [*range(start + LEAF, end, LEAF), end]
            parts, at = [], start
            for before, cut in zip([start, *cuts], cuts, strict=False):
                if cut - at > LEAF and before > at:
                    parts.append((at, before))
                    at = before
            parts.append((at, end))
            self.children[node] = [self._grow(a, b) for a, b in parts]
        return node

    def limits(self, columns: np.ndarray) -> np.ndarray:
        """For each subtree and term of ``columns``, the most that the term can add in any of its documents."""
        place = np.full(int(max(self.terms.max(initial=0), columns.max(initial=0))) + 1, -1, np.int64)
        place[columns] = np.arange(len(columns))
        document = np.repeat(np.arange(len(self.m)), np.diff(self.offsets))
        most, least_m = np.zeros((len(self.bounds), len(columns)), np.int64), np.zeros(len(self.bounds), np.int64)
        used = place[self.terms] >= 0
        document, column, counts = document[used], place[self.terms[used]], self.counts[used]
        for node in reversed(range(len(self.bounds))):  # subtrees come after their parents
            start, end = self.bounds[node]
            least_m[node] = self.m[start:end].min()
            if self.children[node]:
                most[node] = most[self.children[node]].max(axis=0)
            else:
                own = slice(*np.searchsorted(document, (start, end)))
                np.maximum.at(most[node], column[own], counts[own])
        return saturated(most, least_m[:, None])

    def scores(self, node: int, weights: np.ndarray) -> np.ndarray:
        start, end = self.bounds[node]
        first = self.offsets[start]
        own = slice(first, self.offsets[end])
        return np.add.reduceat(weights[self.terms[own]] * self.gains[own], self.offsets[start:end] - first)


def search_trie(trie: Trie, doc_ids: np.ndarray, weights: np.ndarray, limit: np.ndarray, best: list[tuple[int, int]], k: int) -> int:
    """Add documents of the trie to ``best``, a heap of the ``k`` best (score, -doc_id) of an item.

    ``limit`` bounds the score of each subtree. Returns how many subtrees were scored.
    """
    open_, scored = [0], 0
    while open_:
        node = open_.pop()
        if limit[node] <= 0 or (len(best) == k and limit[node] < best[0][0]):
            continue
        if trie.children[node]:
            open_ += sorted(trie.children[node], key=limit.__getitem__)
            continue
        scored += 1
        scores = trie.scores(node, weights)
        least = best[0][0] if len(best) == k else 1
        start = trie.bounds[node][0]
        for i in np.flatnonzero(scores >= least).tolist():
            found = (int(scores[i]), -int(doc_ids[start + i]))
            if len(best) < k:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)
    return scored


def _blocks_of_items(items: list[dict[int, int]]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Items in groups that have few enough terms together, and those terms."""
    group, terms = [], set()
    for i, weights in enumerate(items):
        if group and len(terms | weights.keys()) > TERMS_AT_ONCE:
            yield group, np.array(sorted(terms), np.int64)
            group, terms = [], set()
        group.append(i)
        terms |= weights.keys()
    if group:
        yield group, np.array(sorted(terms), np.int64)


def _ranked(docs: DataFrame, items: list[tuple[int, str]], text: str, k: int) -> DataFrame:
    """The ``k`` best documents of each item, by its place in ``items``: ``item``, ``doc_id``, ``score``."""
    spark = docs.sparkSession
    asked = [terms_of(t) for _, t in items]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    found = stored(_restricted(docs, text, vocabulary), "restricted")
    n_docs, n_terms = found.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():  # one row per term of the items
        holding[row[0]] = row[1]
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.argsort(-holding, kind="stable")] = np.arange(len(vocabulary))
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()]
    wanted = []
    for words in asked:
        weights: dict[int, int] = {}
        for i in map(vocabulary.__getitem__, words):
            weights[int(rank[i])] = weights.get(int(rank[i]), 0) + weight[i]
        wanted.append(weights)
    shared = spark.sparkContext.broadcast((rank, wanted))

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = shared.value[0]
        for batch in batches:
            out = []
            for terms, counts in zip(batch.column(2), batch.column(3), strict=True):
                own = rank[terms.values.to_numpy()]
                order = np.argsort(own)
                out.append((own[order].astype(">i4").tobytes(), counts.values.to_numpy()[order]))
            path, counts = zip(*out, strict=True) if out else ([], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(path, pa.binary()), pa.array(counts, pa.list_(pa.int64()))],
                names=["doc_id", "m", "path", "counts"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value[1]
        best: list[list[tuple[int, int]]] = [[] for _ in wanted]
        for batch in batches:
            if not batch.num_rows:
                continue
            path = [p.as_py() for p in batch.column(2)]
            offsets = np.cumsum([0, *[len(p) // 4 for p in path]])
            terms = np.frombuffer(b"".join(path), ">i4").astype(np.int64)
            trie = Trie(offsets, terms, batch.column(3).flatten().to_numpy(), batch.column(1).to_numpy())
            doc_ids = batch.column(0).to_numpy()
            for group, columns in _blocks_of_items(wanted):
                limits = trie.limits(columns)
                of = np.zeros(int(max(terms.max(), columns.max(initial=0))) + 1, np.int64)
                for i in group:
                    own, weights = np.array([*wanted[i]], np.int64), np.array([*wanted[i].values()], np.int64)
                    of[own] = weights
                    search_trie(trie, doc_ids, of, limits[:, np.searchsorted(columns, own)] @ weights, best[i], k)
                    of[own] = 0
        rows = [(i, -doc_id, score) for i, found in enumerate(best) for score, doc_id in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["item", "doc_id", "score"])

    # Documents are dealt by their first eight terms, since samples of what deals them go to the driver.
    # 64-bit integers with division rounding down; the measure of a document that has no term is never used.
    measure = F.expr(f"100 - 75 + ((75 * n * {n_docs}L) div {max(n_terms, 1)}L)").alias("m")
    sorted_paths = (found.where("size(terms) > 0 AND doc_id IS NOT NULL").select("doc_id", measure, "terms", "counts")
                    .mapInArrow(paths, "doc_id long, m long, path binary, counts array<long>")
                    .repartitionByRange(F.substring("path", 1, 32), "doc_id").sortWithinPartitions("path", "doc_id"))
    return sorted_paths.mapInArrow(search, "item long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank`` (from 1),
    ``doc_id``, ``score``. Equal scores come by ascending ``doc_id``.

    ``items`` holds ``item_id`` and ``text``. A term weighs more the fewer documents hold it, counts
    less and less with each occurrence, and less in long documents. Rows of ``docs`` without id take
    no part, though their terms count in the statistics; rows that repeat an id are ranked one by
    one. A repeated item is answered once; items of the same id with different texts are answered
    one after the other. Items without terms have no rows.

    All items are searched in one pass over the documents, unless their texts take more than
    ``ITEMS_AT_ONCE`` bytes: then in several, each for a part of the items.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", F.col("text").alias("item_text")).where("item_text IS NOT NULL").distinct()
    size = asked.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    parts, out = -(-size // ITEMS_AT_ONCE) or 1, None
    for part in range(parts):
        rows = [tuple(r) for r in asked.where(F.pmod(F.xxhash64("item_id", "item_text"), F.lit(parts)) == part).collect()]
        names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "place long, item_id long")
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
        best = _ranked(docs, rows, text, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        named = best.join(names, F.col("item") == F.col("place")).select("item_id", "rank", "doc_id", "score")
        out = named if out is None else out.union(named)
    return out


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most in their terms."""
    return ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
