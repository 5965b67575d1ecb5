"""Removing passages that already occur in an earlier document.

Repeats of a given length are found level by level. The first level compares short windows over
all documents, and every further level windows of twice the length. Only sampled windows are
compared: of the half windows inside a longer window, the one with the smallest hash stands for
it, and equal windows choose equal halves. Only where a window is repeated is it extended to
twice its length and compared again. What is left at the full length is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.llm.words import WordHasher, window_hashes
from tremora.sources.tables import read_table


#: Levels start with windows of at most this many words.
FIRST_LEVEL = 7


def level_lengths(length: int) -> list[int]:
    """Words in a window at each level, shortest first; each is half of the next, rounded up."""
    levels = [(length + 1) // 2, length]
    while levels[0] > FIRST_LEVEL:
        levels.insert(0, (levels[0] + 1) // 2)
    return levels


def sampled_halves(words: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` words, the smallest hash of the half windows inside it."""
    half = (length + 1) // 2
    hashes = window_hashes(words, half)
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    smallest = hashes[:n]
    for shift in range(1, length - half + 1):
        smallest = np.minimum(smallest, hashes[shift : shift + n])
    return smallest


def covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window that ``starts`` marks."""
    change = np.zeros(n_words + 1, np.int64)
    at = np.flatnonzero(starts)
    change[at] += 1
    change[at + length] -= 1
    return np.cumsum(change[:-1]) > 0


def _packed(docs: DataFrame, text: str) -> DataFrame:
    """``doc_id`` and the compressed words of each text: half as much to shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            texts = [squeeze((t.as_py() or "").encode()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["doc_id", "packed"])

    return docs.select("doc_id", F.col(text)).mapInArrow(pack, "doc_id long, packed binary")


def _window_rows(source: DataFrame, choose: Callable) -> DataFrame:
    """``window`` and ``doc_id`` for the distinct hashes that ``choose(text, marks, hasher)`` gives
    for each row of ``source``: ``doc_id``, the text and, if there is one, a list of hashes."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for i, doc_id in enumerate(batch.column(0)):
                marks = _hashes(batch.column(2)[i]) if batch.num_columns > 2 else None
                found = np.unique(choose(batch.column(1)[i].as_py(), marks, hasher))
                if len(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), pa.array(np.full(len(found), doc_id.as_py()), pa.int64())],
                        names=["window", "doc_id"])

    return source.mapInArrow(emit, "window long, doc_id long")


def _hashes(value: pa.Scalar) -> np.ndarray:
    return value.values.to_numpy().view(np.uint64) if value.is_valid else np.empty(0, np.uint64)


def _per_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list("window").alias("marks"))


def remove_repeats(docs: DataFrame, length: int = 13, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by one space).

    A word is removed if it lies in a window of ``length`` consecutive words that also starts
    in a document with a smaller ``doc_id``; windows are those of the input, not of what is
    left. The first document with a passage keeps it, and so does a document that repeats
    only itself. Null and short texts keep all they have, documents without id too; rows with
    the same id count as one document here but are returned one by one.

    A document names each distinct window once, so a window that every document holds is
    still a small share of all rows. Windows are compared by 64-bit hashes.
    """
    known = docs.where(F.col("doc_id").isNotNull() & F.col(text).isNotNull())
    same = Window.partitionBy("window")
    first_holder, last_holder = F.min("doc_id").over(same).alias("first"), F.max("doc_id").over(same).alias("last")
    levels = level_lengths(length)

    def extended(size: int, above: int | None) -> Callable:
        def choose(packed: bytes, marks: np.ndarray, hasher: WordHasher) -> np.ndarray:
            words = hasher.hashes(zstandard.decompress(packed).split())
            found = window_hashes(words, size)[np.isin(sampled_halves(words, size), marks)]
            return np.intersect1d(found, sampled_halves(words, above)) if above else found

        return choose

    texts = _packed(known, text)
    rows = _window_rows(
        known.select("doc_id", text), lambda t, _, hasher: sampled_halves(hasher.hashes(t.encode().split()), levels[1]))
    for size, above in zip(levels[1:], [*levels[2:], None], strict=True):
        repeated = rows.select("*", first_holder, last_holder).where("first < last")
        candidates = texts.join(_per_document(repeated), F.col("doc_id") == F.col("of")).select("doc_id", "packed", "marks")
        rows = _window_rows(candidates, extended(size, above))
    later = rows.select("*", first_holder).where("first < doc_id")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            rows = []
            for packed, marks in zip(batch.column(1), batch.column(2), strict=True):
                words = zstandard.decompress(packed.as_py()).split()
                removed = np.zeros(len(words), bool)
                if marks.is_valid:
                    starts = np.isin(window_hashes(hasher.hashes(words), length), _hashes(marks))
                    removed = covered(starts, length, len(words))
                kept = [w for w, gone in zip(words, removed.tolist(), strict=True) if not gone] if removed.any() else words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            columns = zip(*rows, strict=True) if rows else [[], [], []]
            types = (pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                names=["doc_id", "n_words", "n_removed", "kept"])

    marked = _packed(docs, text).join(_per_document(later), F.col("doc_id") == F.col("of"), "left")
    return marked.select("doc_id", "packed", "marks").mapInArrow(strip, "doc_id long, n_words long, n_removed long, kept string")


def first_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from every document, and a digest of those left."""
    kept = remove_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
