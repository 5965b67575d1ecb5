"""Reading numbers stored as text, such as catalog magnitudes.

A value counts as a number only when, after trimming white space, it is a plain
decimal with optional sign, fraction and exponent. Spark's own cast would also
take ``NaN``, ``Infinity`` or Java suffixes like ``1.5d``; the pattern rules them out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremora.functions.text import trim_whitespace

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_text(c: Column) -> Column:
    """The trimmed text when it is a decimal number, else NULL."""
    t = trim_whitespace(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t)


def parse_double(c: Column) -> Column:
    """Text read as a 64-bit float; NULL when it is not a decimal number."""
    return decimal_text(c).try_cast("double")


def parse_float(c: Column) -> Column:
    """Text rounded straight to the nearest 32-bit float; NULL when not a number."""
    return decimal_text(c).try_cast("float")


def parse_exact(c: Column) -> Column:
    """Text as DECIMAL(20,10), NULL when not a number or too large for it.

    Sums of these are exact, so a mean built on them does not depend on the
    order in which partitions are combined.
    """
    return decimal_text(c).try_cast("decimal(20,10)")


def above_float(c: Column, threshold: float) -> Column:
    """True when the text, read as a 32-bit float, is strictly above ``threshold``."""
    return F.coalesce(parse_float(c) > F.lit(threshold), F.lit(False))


def exact_mean(prefix: str = "") -> Column:
    """Mean from ``_sum_exact`` (exact sum of values fitting DECIMAL(20,10)),
    ``_sum_rest`` (double sum of the others) and ``_n_numeric``; NULL when none is numeric."""
    total = F.coalesce(F.col(prefix + "_sum_exact").cast("double"), F.lit(0.0)) + F.coalesce(
        F.col(prefix + "_sum_rest"), F.lit(0.0)
    )
    n = F.col(prefix + "_n_numeric")
    return F.when(n > 0, total / n)
