"""How often strong earthquakes return, estimated from the many smaller ones.

Numbers of earthquakes fall with magnitude at a steady rate, the b value (Gutenberg-Richter).
It is estimated from the mean magnitude above the smallest one that the catalog holds
completely (Aki's estimator, corrected for magnitudes in steps of 0.1).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.operators.seismic import STRONG_MAGNITUDE

FIRST_YEAR, LAST_YEAR = 1995, 2019
#: Fewer earthquakes than this give no estimate.
LEAST_QUAKES = 50
#: Half a step of magnitudes.
HALF_STEP = 0.05


def strong_quake_recurrence(rows: DataFrame) -> DataFrame:
    """Per country: the smallest complete magnitude, the quakes at or above it, ``b_value``,
    ``years_between`` strong quakes, and the strong quakes seen.

    ``rows`` are attributed events with ``country_name``, ``year``, ``_mag_exact`` (their
    magnitude as a decimal) and ``_mag_strong``. They are first counted per country and magnitude,
    so that a country with most of all events is no more work for one task than others.
    """
    tenths = F.floor(F.col("_mag_exact") * 10 + F.lit("0.5").cast("decimal(2,1)")).cast("long")
    counts = (rows.where(F.col("year").between(FIRST_YEAR, LAST_YEAR) & F.col("_mag_exact").isNotNull())
              .groupBy("country_name", tenths.alias("tenths")).agg(F.count("*").alias("n"), F.count_if("_mag_strong").alias("strong")))
    modes = counts.groupBy("country_name").agg(F.max_by("tenths", F.struct("n", "tenths")).alias("complete"), F.sum("strong").alias("num_strong"))
    used = F.col("tenths") >= F.col("complete")
    sums = counts.join(modes, "country_name").where(used).groupBy("country_name", "complete", "num_strong").agg(
        F.sum("n").alias("num_used"), (F.sum(F.col("n") * F.col("tenths")) / F.sum("n")).alias("mean"))
    least = F.col("complete") / 10
    b = F.lit(math.log10(math.e)) / ((F.col("mean") - F.col("complete")) / 10 + HALF_STEP)
    enough = F.col("num_used") >= LEAST_QUAKES
    years = F.lit(LAST_YEAR - FIRST_YEAR + 1.0) / (
        F.col("num_used") * F.pow(F.lit(10.0), -F.col("b_value") * (F.lit(STRONG_MAGNITUDE) - least + HALF_STEP)))
    return sums.withColumn("b_value", F.when(enough, b)).select(
        "country_name", least.alias("min_complete_mag"), "num_used", "b_value", years.alias("years_between"), "num_strong")
