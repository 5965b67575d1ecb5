"""The effect of strong earthquakes on yearly figures, net of lasting country differences and global trends.

A least-squares fit with a level per country and a level per year. Country levels drop out by taking
differences from each country's mean. What remains are as many equations as there are years, whose
coefficients Spark sums up over all countries; only these are solved in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Less variation than this, net of country and year levels, gives no estimate.
LEAST_VARIATION = 1e-9


def _solve_levels(sums: pd.DataFrame) -> pd.DataFrame:
    """Year levels of ``x`` and ``value`` from the summed equations of one indicator, a row per pair of years."""
    years = np.sort(sums["year"].unique())
    row, column = np.searchsorted(years, sums["year"]), np.searchsorted(years, sums["other"])
    matrix = np.zeros((len(years), len(years)))
    matrix[row, column] = sums["weight"]
    right = np.zeros((len(years), 2))
    own = row == column
    right[row[own]] = sums.loc[own, ["x", "value"]]
    levels = np.linalg.lstsq(matrix, right, rcond=1e-10)[0]
    return pd.DataFrame({"indicator": sums["indicator"].iloc[0], "year": years, "x_level": levels[:, 0], "value_level": levels[:, 1]})


def year_levels(panel: DataFrame) -> DataFrame:
    """``indicator, year, x_level, value_level`` of the fits of ``x`` and of ``value`` on country and year levels."""
    country = Window.partitionBy("indicator", "country_name")
    centred = panel.select(
        "indicator", "country_name", "year", *[(F.col(c) - F.avg(c).over(country)).alias(c) for c in ("x", "value")],
        F.collect_list("year").over(country).alias("years"))  # one entry per year
    same = F.col("other") == F.col("year")
    sums = centred.withColumn("other", F.explode("years")).groupBy("indicator", "year", "other").agg(
        F.sum(F.when(same, 1.0).otherwise(0.0) - 1.0 / F.size("years")).alias("weight"),
        F.sum("x").alias("x"), F.sum("value").alias("value"))
    return sums.groupBy("indicator").applyInPandas(_solve_levels, "indicator string, year int, x_level double, value_level double")


def quake_effect(panel: DataFrame) -> DataFrame:
    """Per indicator, how much ``value`` shifts where ``x`` is 1, with a standard error that allows for
    errors of one country to hang together over the years.

    ``panel`` holds one row per ``indicator, country_name, year``. ``effect`` and ``std_error`` are NULL where
    country and year levels alone explain ``x``.
    """
    country = Window.partitionBy("indicator", "country_name")
    net = panel.join(F.broadcast(year_levels(panel)), ["indicator", "year"]).select(  # a row per indicator and year
        "indicator", "country_name", "x", (F.col("x") - F.col("x_level")).alias("u"), (F.col("value") - F.col("value_level")).alias("v")
    ).select("indicator", "country_name", "x", *[(F.col(c) - F.avg(c).over(country)).alias(c) for c in "uv"])
    by_country = net.groupBy("indicator", "country_name").agg(
        F.count("*").alias("years"), F.sum("x").alias("hit"), F.sum(F.col("u") * F.col("u")).alias("uu"), F.sum(F.col("u") * F.col("v")).alias("uv"))
    total = by_country.groupBy("indicator").agg(
        F.sum("years").alias("num_country_years"), F.sum("hit").cast("long").alias("num_hit"), F.sum("uu").alias("s"),
        F.sum("uv").alias("uv"))
    effects = total.withColumn("effect", F.when(F.col("s") >= LEAST_VARIATION, F.try_divide("uv", "s")))
    # Of each country, the squared total of u * (v - effect * u).
    errors = by_country.select("indicator", "uu", F.col("uv").alias("own")).join(effects, "indicator").groupBy(
        "indicator", "num_country_years", "num_hit", "effect", "s").agg(
        F.sum(F.pow(F.col("own") - F.col("effect") * F.col("uu"), 2)).alias("squares"))
    return errors.select("indicator", "num_country_years", "num_hit", "effect",
                         F.when(F.col("effect").isNotNull(), F.try_divide(F.sqrt("squares"), F.col("s"))).alias("std_error"))
