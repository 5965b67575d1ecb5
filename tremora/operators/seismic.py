"""Filtering and aggregating attributed catalog records per country and year.

Both yearly tables, all quakes with their mean magnitude and the strong-quake
counts, come from one grouped aggregation with map-side partial aggregation; that
also absorbs the skew towards the United States, which collects every state match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremora.functions.numbers import above_float, exact_mean, parse_double, parse_exact, parse_float
from tremora.functions.timeparse import after_cut, event_year
from tremora.operators import attribution

STRONG_MAGNITUDE = 5.5
SINCE = "1995"


def events_since(catalog: DataFrame, since: str = SINCE) -> DataFrame:
    """Records whose ``time`` text sorts after ``since``; NULL fails, junk may pass."""
    return catalog.where(after_cut(F.col("time"), since))


def with_magnitude(catalog: DataFrame) -> DataFrame:
    """Records whose ``mag`` is not NULL (non-numeric text stays)."""
    return catalog.where(F.col("mag").isNotNull())


def counted_events(
    catalog: DataFrame, since: str = SINCE, keep: Sequence[str] = ("id_num", "time", "mag", "place"),
) -> DataFrame:
    """The records the yearly statistics count: after the cut and with a magnitude."""
    return with_magnitude(events_since(catalog, since)).select(*keep)


MAGNITUDE_PARTS = ["_mag_exact", "_mag_rest", "_mag_numeric", "_mag_strong"]


def with_magnitude_parts(events: DataFrame, threshold: float = STRONG_MAGNITUDE) -> DataFrame:
    """Adds the parsed magnitude once per record, before attribution multiplies rows:
    the exact decimal, a double for values too large for it, whether the text is
    numeric, and whether it is a strong quake."""
    mag = F.col("mag")
    exact = parse_exact(mag)
    dbl = parse_double(mag)
    return events.select(
        "*",
        exact.alias("_mag_exact"),
        F.when(exact.isNull(), dbl).alias("_mag_rest"),
        dbl.isNotNull().alias("_mag_numeric"),
        above_float(mag, threshold).alias("_mag_strong"),
    )


def attributed_events(
    catalog: DataFrame, countries: DataFrame, states: DataFrame, since: str = SINCE,
    whole_word: bool = False, with_parts: bool = False, distinct: bool = False,
) -> DataFrame:
    """Attributions of counted records: ``id_num, country_name, year, mag`` (plus the
    parsed magnitude columns when ``with_parts``). Time and magnitude are parsed
    once per record, before the join. ``distinct`` counts a record at most once
    per country."""
    events = counted_events(catalog, since).select(
        "id_num", "place", "mag", event_year(F.col("time")).alias("year")
    )
    extra = []
    if with_parts:
        events = with_magnitude_parts(events)
        extra = MAGNITUDE_PARTS
    attribute = attribution.attributed_distinct if distinct else attribution.attributed
    rows = attribute(events, countries, states, ["id_num", "year", "mag", *extra], whole_word=whole_word)
    return rows.select("id_num", "country_name", "year", "mag", *extra)


#: What the figures of a group are made of. All of them add up over parts of the records.
MAGNITUDE_SUMS = ["num_quakes", "_sum_exact", "_sum_rest", "_n_rest", "_n_numeric", "num_quakes_high_mag"]


def yearly_sums(rows: DataFrame, keys: list[str], threshold: float = STRONG_MAGNITUDE) -> DataFrame:
    """``MAGNITUDE_SUMS`` per group.

    Rows may carry the columns of ``with_magnitude_parts`` already; otherwise they
    are derived from ``mag`` here.
    """
    if not set(MAGNITUDE_PARTS) <= set(rows.columns):
        rows = with_magnitude_parts(rows, threshold)
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_quakes"),
        F.sum("_mag_exact").alias("_sum_exact"),
        F.sum("_mag_rest").alias("_sum_rest"),
        F.count("_mag_rest").alias("_n_rest"),
        F.count_if(F.col("_mag_numeric")).alias("_n_numeric"),
        F.count_if(F.col("_mag_strong")).alias("num_quakes_high_mag"),
    )


def yearly_figures(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: ``num_quakes`` (all rows), ``avg_mag`` (mean of numeric mags, NULL
    if none) and ``num_quakes_high_mag`` (mags above the threshold as 32-bit floats)."""
    return sums.select(*keys, "num_quakes", exact_mean().alias("avg_mag"), "num_quakes_high_mag")


def yearly_stats(rows: DataFrame, keys: list[str], threshold: float = STRONG_MAGNITUDE) -> DataFrame:
    """The ``yearly_figures`` of attributed records."""
    return yearly_figures(yearly_sums(rows, keys, threshold), keys)


def quake_count_avg_mag(stats: DataFrame) -> DataFrame:
    return stats.select("country_name", "year", "num_quakes", "avg_mag")


def strong_quake_count(stats: DataFrame) -> DataFrame:
    """Groups with at least one strong quake; the others are absent, not zero."""
    return stats.where(F.col("num_quakes_high_mag") > 0).select("country_name", "year", "num_quakes_high_mag")


def combine_stats(all_quakes: DataFrame, strong: DataFrame) -> DataFrame:
    """All groups with their strong count, NULL where a group has none (NULL years match)."""
    a, s = all_quakes.alias("a"), strong.alias("s")
    cond = (F.col("a.country_name") == F.col("s.country_name")) & F.col("a.year").eqNullSafe(F.col("s.year"))
    return a.join(s, cond, "left").select(
        "a.country_name", "a.year", "a.num_quakes", "a.avg_mag", "s.num_quakes_high_mag"
    )


def magnitudes(catalog: DataFrame) -> DataFrame:
    """Records with a magnitude, read as a double and as a 32-bit float."""
    mag = F.col("mag")
    return with_magnitude(catalog).select(
        "id_num", "mag", parse_double(mag).alias("mag_double"), parse_float(mag).alias("mag_float")
    )


def strong_events(catalog: DataFrame, threshold: float = STRONG_MAGNITUDE) -> DataFrame:
    return catalog.where(above_float(F.col("mag"), threshold)).select("id_num", "mag")


def with_event_year(catalog: DataFrame, since: str = SINCE) -> DataFrame:
    return events_since(catalog, since).select("id_num", "time", event_year(F.col("time")).alias("year"))


def top_by_year(stats: DataFrame, n: int = 10) -> DataFrame:
    """For each year, the ``n`` countries with most quakes; ties by name ascending."""
    w = Window.partitionBy("year").orderBy(F.col("num_quakes").desc(), F.col("country_name").asc())
    ranked = stats.where(F.col("year").isNotNull()).select(
        "year", F.row_number().over(w).alias("rank"), "country_name", "num_quakes"
    )
    return ranked.where(F.col("rank") <= n)


def approx_median_mag(rows: DataFrame, keys: list[str], accuracy: int = 1_000) -> DataFrame:
    """Per group with a numeric mag: exact count ``n`` and an approximate median
    whose rank is within ``n / accuracy`` of the middle (0.1% by default).

    ``percentile_approx`` keeps a bounded quantile summary per group and merges
    them map-side, so a hot group never gathers its values in one place; the
    summary's size grows with ``accuracy``.
    """
    value: Column = parse_double(F.col("mag"))
    return (
        rows.select(*keys, value.alias("_m"))
        .where(F.col("_m").isNotNull())
        .groupBy(*keys)
        .agg(F.count("_m").alias("n"), F.percentile_approx("_m", 0.5, accuracy).alias("median_mag"))
    )
