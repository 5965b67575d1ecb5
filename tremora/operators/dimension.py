"""Joining fact rows to small dimension tables without an equality key.

Place attribution asks "which dimension names occur inside this text?". With a
dimension of a few hundred rows, the right plan is a broadcast nested-loop join:
every fact partition tests each name locally and nothing is shuffled. The
dimension is broadcast only after its row count is checked.

With thousands of names, testing each one against each text takes too long. An automaton
(Aho-Corasick) then finds all names that occur in a text in one pass over it, however many
there are, and the condition is applied to those names only.

Beyond the limit for broadcasts, candidate pairs come from an equi-join on the first characters of each name
against the character grams of the text, and the exact condition is then applied
to those candidates only; that plan shuffles but never needs the dimension in
memory, and it never forms all pairs. Names are keyed by as many characters as they
have, up to eight, and grams with which no name starts are dropped before the
shuffle, so common short grams reach it only where they are names themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 100_000
#: Up to this many rows a nested loop is faster than the automaton, whose texts go through Python.
NESTED_LOOP_ROWS = 2_000
#: Lengths of the grams that names are keyed by; each name takes the longest that fits.
GRAMS = (8, 4, 2, 1, 0)
#: Hash values of grams that names start with, at most: a broadcast table of whole numbers.
GRAM_HASHES = 1 << 20


def fits_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows (counts at most ``max_rows + 1``)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def _text_grams(text: Column) -> Column:
    """Distinct substrings of ``text`` of the lengths in ``GRAMS``."""
    def of_length(k: int) -> Column:
        last = F.greatest(F.length(text) - F.lit(k - 1), F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.substr(text, i, F.lit(k)))

    return F.array_distinct(F.concat(*[of_length(k) if k else F.array(F.lit("")) for k in GRAMS]))


def _name_gram(name: Column) -> Column:
    """The first characters of ``name``, as many as the longest gram that fits."""
    size = F.coalesce(*[F.when(F.length(name) >= k, F.lit(k)) for k in GRAMS])
    return F.substr(name, F.lit(1), size)


def names_in(spark: SparkSession, names: Sequence[str]) -> Callable[[Column], Column]:
    """A function of a text column: the distinct ``names`` that occur in the text, found in one pass over it."""
    shared, task = spark.sparkContext.broadcast(list(names)), {}

    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        import ahocorasick

        if not task:
            task["automaton"] = automaton = ahocorasick.Automaton()
            for name in filter(None, shared.value):
                automaton.add_word(name, name)
            automaton.make_automaton()
            task["everywhere"] = {""} & {*shared.value}
        words = task["automaton"].iter if len(task["automaton"]) else lambda text: ()
        return texts.map(lambda text: None if text is None else [*task["everywhere"].union(name for _, name in words(text))])

    return found


def _automaton_candidates(facts: DataFrame, text: str, dim: DataFrame, needles: Sequence[str]) -> DataFrame:
    """The same pairs as ``_gram_candidates``, for a dimension that may be broadcast. Facts are not shuffled."""
    names = reduce(DataFrame.union, [dim.select(n) for n in needles]).distinct().dropna().collect()  # no more than the broadcast holds
    held = facts.withColumn("_found", names_in(facts.sparkSession, [r[0] for r in names])(F.col(text))).where(F.size("_found") > 0)
    occurring = held.withColumn("_name", F.explode("_found")).drop("_found")
    parts = []
    for i, needle in enumerate(needles):
        pairs = occurring.join(F.broadcast(dim), F.col("_name") == F.col(needle)).drop("_name")
        for earlier in needles[:i]:
            pairs = pairs.where(~F.coalesce(F.col(text).contains(F.col(earlier)), F.lit(False)))
        parts.append(pairs)
    return reduce(DataFrame.unionByName, parts)


def _gram_candidates(facts: DataFrame, text: str, dim: DataFrame, needles: Sequence[str]) -> DataFrame:
    """Fact-dimension pairs where some needle column's value occurs in ``text``.

    Each pair appears once: a pair found through one needle is not produced again
    through a later one, a name has one gram, and the grams of a text are distinct.
    """
    bucket = F.pmod(F.xxhash64("_gram"), F.lit(GRAM_HASHES)).alias("_bucket")
    grams = facts.where(F.col(text).isNotNull()).withColumn("_gram", F.explode(_text_grams(F.col(text))))
    parts = []
    for i, needle in enumerate(needles):
        names = dim.where(F.col(needle).isNotNull()).withColumn("_gram", _name_gram(F.col(needle)))
        used = names.select(bucket).distinct()
        pairs = (
            grams.select("*", bucket).join(F.broadcast(used), "_bucket", "left_semi").drop("_bucket")
            .join(names, "_gram").drop("_gram").where(F.col(text).contains(F.col(needle)))
        )
        for earlier in needles[:i]:
            pairs = pairs.where(~F.coalesce(F.col(text).contains(F.col(earlier)), F.lit(False)))
        parts.append(pairs)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def occurrence_join(
    facts: DataFrame, text: str, dim: DataFrame, needles: Sequence[str], condition: Column,
    how: str = "inner", key: str | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, max_loop_rows: int = NESTED_LOOP_ROWS,
) -> DataFrame:
    """Join ``facts`` to ``dim`` on ``condition``, which implies that one of the
    ``needles`` columns of ``dim`` occurs in the fact's ``text``.

    ``how`` is ``inner`` or ``left_anti``; a ``left_anti`` join of a dimension too
    large for a nested loop needs ``key``, a column identifying fact rows.
    """
    if fits_broadcast(dim, min(max_loop_rows, max_broadcast_rows)):
        return facts.join(F.broadcast(dim), condition, how)
    candidates = _automaton_candidates if fits_broadcast(dim, max_broadcast_rows) else _gram_candidates
    pairs = candidates(facts, text, dim, needles).where(condition)
    if how == "inner":
        return pairs
    if how == "left_anti" and key is not None:
        return facts.join(pairs.select(key).distinct(), key, "left_anti")
    raise ValueError(f"unsupported join type: {how}")
