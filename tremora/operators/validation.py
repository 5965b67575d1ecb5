"""Checks on the indicator inputs that explain rows lost by the curated join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(panel: DataFrame, keys: list[str] = ["country_name", "year"]) -> DataFrame:
    """Keys occurring more than once: ``num_rows`` and ``num_versions`` (distinct rows,
    NULL equal to NULL).

    Two grouped aggregations, both combined map-side, instead of a distinct count
    that would gather each key's rows.
    """
    versions = panel.groupBy(*panel.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*keys).agg(
        F.sum("_n").alias("num_rows"), F.count(F.lit(1)).alias("num_versions")
    )
    return per_key.where(F.col("num_rows") > 1)


def name_mismatches(countries: DataFrame, sources: dict[str, DataFrame], name_col: str = "country_name") -> DataFrame:
    """For each source, names missing from the country list and country names missing
    from the source, compared exactly; NULL names ignored."""
    known = countries.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    parts = []
    for source, df in sources.items():
        names = df.select(name_col).where(F.col(name_col).isNotNull()).distinct()
        tag = [F.lit(source).alias("source"), F.col(name_col).alias("country_name")]
        parts.append(names.join(known, name_col, "left_anti").select(*tag, F.lit("not_in_countries").alias("direction")))
        parts.append(known.join(names, name_col, "left_anti").select(*tag, F.lit("missing_in_source").alias("direction")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
