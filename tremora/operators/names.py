"""Matching country names that are spelled differently in different inputs."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Words that some lists put into a country's name and others leave out.
OPTIONAL_WORDS = frozenset(["the", "of", "republic"])


def name_words(name: str) -> list[str]:
    """The distinct words of a name, sorted, without accents, case and optional words."""
    parts = unicodedata.normalize("NFD", name)
    plain = "".join(c for c in parts if not unicodedata.category(c).startswith("M")).lower()
    return sorted(set(re.findall(r"[^\W_]+", plain)) - OPTIONAL_WORDS)


@F.pandas_udf(ArrayType(StringType()))
def words_of(names: pd.Series) -> pd.Series:
    return names.map(name_words)


def _distinct_names(df: DataFrame, name_col: str) -> DataFrame:
    """Each name once, with its words; Python sees every spelling only once."""
    names = df.select(F.col(name_col).alias("country_name")).where(F.col(name_col).isNotNull()).distinct()
    return names.withColumn("words", words_of("country_name"))


def name_crosswalk(countries: DataFrame, sources: dict[str, DataFrame], name_col: str = "country_name") -> DataFrame:
    """Each distinct name of each source with the country list's spelling of it.

    ``match`` is ``exact`` for equal text, ``spelling`` when one listed name has the same set of words,
    ``ambiguous`` when several have, else ``none``. A name without words agrees with nothing.
    """
    listed = _distinct_names(countries, name_col)
    exact = listed.select("country_name", F.lit(True).alias("is_listed"))
    by_words = listed.where(F.size("words") > 0).groupBy("words").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("country_name").alias("candidate"))
    named = None
    for source, df in sources.items():
        part = df.select(F.lit(source).alias("source"), F.col(name_col).alias("country_name"))
        named = part if named is None else named.unionByName(part)
    named = named.where(F.col("country_name").isNotNull()).distinct().withColumn("words", words_of("country_name"))
    match = (F.when(F.col("is_listed"), "exact").when(F.col("candidates") == 1, "spelling")
             .when(F.col("candidates") > 1, "ambiguous").otherwise("none"))
    matched = F.when(F.col("match") == "exact", F.col("country_name")).when(F.col("match") == "spelling", F.col("candidate"))
    return (named.join(exact, "country_name", "left").join(by_words, "words", "left")
            .withColumn("match", match).select("source", "country_name", "match", matched.alias("matched_name")))
