"""How tourism and population indicators move around years with strong earthquakes.

All inputs here are yearly figures per country, so they stay small at any catalog size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremora.operators.panel import FIRST_YEAR, KEYS, LAST_YEAR, year_range

# Figures closer than this are equal; sums of decimal fractions differ by less.
TOLERANCE = 1e-9


def long_indicators(table: DataFrame, names: list[str]) -> DataFrame:
    """``country_name, year, indicator, value`` from one column per indicator."""
    return table.select(*KEYS, *names).unpivot(KEYS, names, "indicator", "value")


def yearly_means(long: DataFrame) -> DataFrame:
    """One value per country, year and indicator: the mean of its known values; without any, no row."""
    return long.where(F.col("value").isNotNull()).groupBy(*KEYS, "indicator").agg(F.avg("value").alias("value"))


def recovery(strong: DataFrame, yearly: DataFrame) -> DataFrame:
    """For each strong-quake year of ``strong``, when ``yearly`` figures were back at the level of the year before.

    ``yearly`` holds one ``value`` per country and year. Years whose previous year has no value give no
    row. ``recovery_year`` is the quake year itself if the value did not fall, and NULL if it never came back.
    """
    series = yearly.groupBy("country_name").agg(
        F.array_sort(F.collect_list(F.struct("year", "value"))).alias("series"))

    def first_value(condition) -> Column:
        return F.get(F.filter("series", condition), F.lit(0))

    quake_year = F.col("year")
    joined = year_range(strong, FIRST_YEAR + 1, LAST_YEAR).join(series, "country_name").select(
        "*", first_value(lambda p: p.year == quake_year - 1).value.alias("before"),
        first_value(lambda p: p.year == quake_year).value.alias("during"))
    back = first_value(lambda p: (p.year >= quake_year) & (p.value >= F.col("before")))
    return joined.where(F.col("before").isNotNull()).select(
        *KEYS, "num_quakes_high_mag", "before", "during", back.year.alias("recovery_year"))


def yearly_changes(yearly: DataFrame) -> DataFrame:
    """``change`` from the previous year, where both years have a value."""
    series = Window.partitionBy("country_name", "indicator").orderBy("year")
    steps = yearly.select(
        *KEYS, "indicator", (F.col("value") - F.lag("value").over(series)).alias("change"),
        F.lag("year").over(series).alias("_previous"))
    return steps.where(F.col("_previous") == F.col("year") - 1).drop("_previous")


def impact(changes: DataFrame, strong: DataFrame) -> DataFrame:
    """Per country and indicator, mean changes of years with and without strong quakes, and the correlation
    of strong-quake count and change. The correlation is NULL if either is the same in all years."""
    quakes = F.coalesce(F.col("num_quakes_high_mag"), F.lit(0)).cast("double")
    years = changes.join(strong, KEYS, "left").withColumn("quakes", quakes)
    shaken, change = F.col("quakes") > 0, F.col("change")
    varies = lambda c: F.max(c) - F.min(c) >= TOLERANCE
    # ``corr`` itself fails on constant columns in ANSI mode.
    correlation = F.try_divide(F.covar_pop("quakes", "change"), F.stddev_pop("quakes") * F.stddev_pop("change"))
    return years.groupBy("country_name", "indicator").agg(
        F.count("change").alias("num_years"),
        F.count_if(shaken).alias("num_strong_years"),
        F.avg(F.when(shaken, change)).alias("mean_change_strong"),
        F.avg(F.when(~shaken, change)).alias("mean_change_calm"),
        F.when(varies("change") & varies("quakes"), correlation).alias("corr_strong"),
    )
