"""Language identification that allows for texts in several languages.

Each language is a distribution over byte trigrams of letters, counted over all labelled
texts. A document's trigrams are taken as drawn from a mixture of languages; expectation
maximisation finds the proportions, and a language stays in the mixture only if it raises
the likelihood by more than the penalty for one more language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.llm.arrow_text import add_text_columns
from tremora.sources.tables import read_table

#: Trigrams are hashed into this many buckets: the size of a language's distribution.
BUCKETS = 1 << 14

#: Bytes that count: letters folded to lower case, every other ASCII byte as one separator.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's trigrams and how often each occurs."""
    b = _FOLD[np.frombuffer(f" {text} ".encode(), np.uint8)]
    b = b[(b != 32) | np.concatenate(([True], b[:-1] != 32))]
    codes = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(18)
    counts = np.bincount(codes, minlength=1)
    found = np.flatnonzero(counts)
    return found, counts[found]


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def with_letters(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a letter."""
    found = add_text_columns(docs, "__letter boolean", lambda texts: [[has_letter(t) for t in texts]], text)
    return found.where("__letter").drop("__letter")


def train_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each bucket in each of them.

    Every labelled text counts. What reaches the driver is one row of at most ``BUCKETS``
    counts per language, however many documents there are. Rows without text, letter or
    language are left out.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, name in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                found, n = trigram_counts(value.as_py())
                totals.setdefault(name, np.zeros(BUCKETS, np.int64))[found] += n
        for name, row in totals.items():
            found = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(row[found])],
                names=["lang", "bucket", "n"])

    counts = (labelled.mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), 0.5)
    at = {name: i for i, name in enumerate(names)}
    table[counts["bucket"].to_numpy(), counts["lang"].map(at).to_numpy(int)] += counts["n"].to_numpy()
    return names, table / table.sum(axis=0)


def mixture(likelihood: np.ndarray, counts: np.ndarray, steps: int = 30) -> tuple[np.ndarray, float]:
    """Proportions of the columns of ``likelihood`` and the log-likelihood they reach."""
    total = counts.sum()
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    if len(share) == 1:
        return share, float(counts @ np.log(likelihood[:, 0]))
    for _ in range(steps):
        mixed = likelihood @ share
        new = share * (likelihood.T @ (counts / mixed)) / total
        moved = np.abs(new - share).max()
        share = new
        if moved < 1e-3:
            break
    return share, float(counts @ np.log(likelihood @ share))


def identify(text: str | None, names: list[str], table: np.ndarray, penalty: float = 12.0) -> tuple[str, float, dict]:
    """The main language of a text, its share, and the shares of all languages found in it.

    Languages join in order of their share in the full mixture while each raises the
    log-likelihood by more than ``penalty`` and one hundredth per trigram.
    """
    if not names or not has_letter(text):
        return "und", 0.0, {}
    found, counts = trigram_counts(text)
    likelihood = table[found]
    order = np.argsort(-mixture(likelihood, counts)[0], kind="stable")
    chosen, (share, best) = order[:1], mixture(likelihood[:, order[:1]], counts)
    for size in range(2, len(order) + 1):
        wider, reached = mixture(likelihood[:, order[:size]], counts)
        if reached - best <= penalty + 0.01 * counts.sum():
            break
        chosen, share, best = order[:size], wider, reached
    shares = {names[i]: float(p) for i, p in zip(chosen, share, strict=True)}
    top = max(shares, key=lambda name: (shares[name], name))
    return top, min(1.0, shares[top]), shares


def identify_languages(
    docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text", keep_text: bool = True
) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the share of that language) and ``lang_shares``.

    A text that is null or has no letter gets ``und``, 0 and no shares. Only the text counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list) -> list:
        names, table = shared.value
        return list(zip(*[identify(t, names, table) for t in texts], strict=True))

    return add_text_columns(docs, "lang_pred string, score double, lang_shares map<string,double>", compute, text, keep_text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document. One fifth of the documents, chosen by a
    checksum of their id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = train_languages(docs.where("NOT held_out"))
    found = identify_languages(docs.drop("lang"), model, keep_text=False)
    return found.select("doc_id", "held_out", "lang_pred", "score", "lang_shares")
