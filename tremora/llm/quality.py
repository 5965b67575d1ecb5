"""Quality rules: fixed limits on length and repetition, then an isolation forest on rule statistics.

Random splits of the statistics isolate unusual documents after few steps. The short
average path marks a document as an anomaly; how short is too short is read off from rows
that people have labelled.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.llm.arrow_text import add_text_columns
from tremora.llm.words import WordHasher, window_hashes
from tremora.sources.tables import read_table
from tremora.workspace import stored

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_shouts long, n_stutters long"

_SPACE = [9, 10, 11, 12, 13, 32]
_SYMBOLS = list(b"#*$%&|<>")
_SHOUTS = list(b"!?")


def text_statistics(text: str | None, words_of: WordHasher, window: int = 8) -> tuple[int, ...]:
    """The counts of ``COUNTS`` for one text; all zero for null.

    Repeated words are those covered by windows of ``window`` words found twice or more in
    the text, the first time included; duplicate lines hold a word and equal an earlier line;
    stutters are words equal to the two before.
    """
    if not text:
        return (0,) * 8
    raw = text.encode()
    bytes_ = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    hashes = words_of.hashes(words)
    n_stutters = int(((hashes[2:] == hashes[1:-1]) & (hashes[1:-1] == hashes[:-2])).sum())
    n_repeat = 0
    if len(words) > window:
        hashes = window_hashes(hashes, window)
        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        if same.any():
            starts = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
            steps = np.diff(starts, append=starts[-1] + window)
            n_repeat = int(np.minimum(steps, window).sum())
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words), len(text) - int(bytes_[_SPACE].sum()), int(bytes_[_SYMBOLS].sum()),
        len(lines) - len(set(lines)), n_repeat,
        int(bytes_[65:91].sum()), int(bytes_[_SHOUTS].sum()), n_stutters,
    )


def add_statistics(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with the counts of ``COUNTS`` over each whole text."""

    def compute(texts: list) -> list:
        words_of = WordHasher()
        return list(zip(*[text_statistics(t, words_of) for t in texts], strict=True))

    return add_text_columns(docs, COUNTS, compute, text, keep_text)


#: Rates that the forest splits on; documents of any length are alike in them.
RATES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "upper": "n_upper / greatest(word_chars, 1)",
    "shouts": "n_shouts / greatest(word_chars, 1)",
    "stutters": "n_stutters / greatest(n_words, 1)",
}


class IsolationForest:
    """``trees`` random trees, each grown on ``sample`` of the given rows."""

    def __init__(self, rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.size = min(sample, len(rows))
        self.depth = max(1, math.ceil(math.log2(max(2, self.size))))
        self.trees = [self._grow(rows[rng.choice(len(rows), self.size, replace=False)], rng) for _ in range(trees)]

    @staticmethod
    def expected(n: np.ndarray | int) -> np.ndarray:
        """Average path length of an unsuccessful search among ``n`` rows."""
        n = np.asarray(n, float)
        safe = np.maximum(n, 2)
        return np.where(n < 2, 0.0, 2 * (np.log(np.maximum(safe - 1, 1)) + 0.5772156649) - 2 * (safe - 1) / safe)

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        """A complete tree in arrays: the split column and value of each node, and leaf path lengths."""
        nodes = 2 ** (self.depth + 1)
        column, value, length = np.zeros(nodes, int), np.full(nodes, np.inf), np.zeros(nodes)
        stack = [(1, rows, 0)]
        while stack:
            node, part, depth = stack.pop()
            spread = np.flatnonzero(part.max(axis=0) > part.min(axis=0)) if len(part) > 1 else []
            if depth == self.depth or not len(spread):
                at = node  # rows that end early run on down the left side
                while at < nodes:
                    length[at] = depth + self.expected(len(part))
                    at *= 2
                continue
            c = rng.choice(spread)
            column[node], value[node] = c, rng.uniform(part[:, c].min(), part[:, c].max())
            left = part[:, c] <= value[node]
            stack += [(2 * node, part[left], depth + 1), (2 * node + 1, part[~left], depth + 1)]
        return column, value, length

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly from 0 to 1; the shorter the paths, the higher."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for column, value, length in self.trees:
            node = np.ones(len(rows), int)
            for _ in range(self.depth):
                node = 2 * node + (rows[every, column[node]] > value[node])
            total += length[node]
        return 2.0 ** (-total / len(self.trees) / max(float(self.expected(self.size)), 1e-9))


def anomaly_scores(stats: DataFrame, sample: int = 25_600) -> DataFrame:
    """``stats`` with ``anomaly``. The forest is grown on about ``sample`` rows, picked by a hash."""
    rates = [F.expr(e).cast("double").alias(name) for name, e in RATES.items()]
    total = stats.count()
    if not total:
        return stats.withColumn("anomaly", F.lit(0.0))
    picked = F.pmod(F.xxhash64(*stats.columns), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample / total)) + 1
    rows = stats.where(picked).select(*rates).toPandas().sort_values(list(RATES)).to_numpy()
    forest = stats.sparkSession.sparkContext.broadcast(IsolationForest(rows if len(rows) else np.zeros((1, len(RATES)))))

    @F.pandas_udf("double")
    def score(*columns):
        import pandas as pd

        return pd.Series(forest.value.score(np.column_stack([c.to_numpy() for c in columns])))

    return stats.withColumn("anomaly", score(*rates))


def calibrated_threshold(labelled: DataFrame, bins: int = 1000) -> float:
    """The anomaly above which rejection best agrees with ``quality`` (1 good, 0 bad).

    Counts per bin of the score decide, so the driver sees ``bins`` rows at most. The share
    of good rows lost weighs three times the share of bad rows missed. Without rows of both
    kinds nothing is rejected.
    """
    counts = (labelled.where("quality IN (0, 1)")
              .groupBy(F.floor(F.col("anomaly") * bins).cast("int").alias("bin"))
              .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")).toPandas())
    table = np.zeros((bins + 2, 2))
    table[counts["bin"].to_numpy(int)] = counts[["good", "bad"]].to_numpy(float)
    if not table.sum(axis=0).all():
        return math.inf
    above = 1 - np.cumsum(table, axis=0) / table.sum(axis=0)  # share of good and of bad beyond each bin
    return float(np.argmax(above[:, 1] - 3 * above[:, 0]) + 1) / bins


def judge_quality(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, the counts, ``base_failed``, ``anomaly`` and ``kept``.

    ``base_failed`` marks documents of fewer than 20 words, or with over 30 in 100 words in
    repeated windows. The others are kept unless their anomaly exceeds the threshold
    calibrated on ``labels`` (``doc_id``, ``quality``; the lowest label of an id counts).
    """
    stats = stored(add_statistics(docs.select("doc_id", F.col(text).alias("text")), keep_text=False), "statistics")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    scored = stored(anomaly_scores(stats).withColumn("base_failed", failed), "anomalies")
    label = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    threshold = calibrated_threshold(scored.where("NOT base_failed").select("doc_id", "anomaly").join(label, "doc_id"))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < F.lit(threshold)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    return judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
