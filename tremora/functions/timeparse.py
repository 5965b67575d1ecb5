"""Event times stored as text.

Catalog times are ISO-8601 UTC date-times, with 'T' or a space between date and
time, an optional fraction and an optional 'Z'. Anything else (dates alone,
offsets, junk, impossible dates) is not an instant. Parsing to TIMESTAMP_NTZ keeps
the result independent of the session time zone: the wall-clock year of a UTC
text is its UTC year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?(?![\s\S])"


def iso_instant(c: Column) -> Column:
    """Text as a TIMESTAMP_NTZ holding its UTC wall-clock time; NULL when invalid."""
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp_ntz"))


def utc_instant(c: Column) -> Column:
    """Text as a TIMESTAMP, read as UTC whatever the session time zone; NULL when invalid."""
    return F.when(c.rlike(ISO_INSTANT_PATTERN), F.concat(F.rtrim(c, F.lit("Z")), F.lit("Z")).try_cast("timestamp"))


def event_year(c: Column) -> Column:
    """UTC calendar year of an ISO-8601 date-time text, NULL when it is not an instant."""
    return F.year(iso_instant(c))


def after_cut(c: Column, since: str = "1995") -> Column:
    """Text compared as a string, in code-point order, strictly after ``since``.

    All of 1995 passes ('1995-...' sorts after '1995'), as does junk like
    'unknown'; NULL and the empty string fail.
    """
    return c > F.lit(since)
