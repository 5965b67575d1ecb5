"""Country-year indicator tables: demographic extracts, tourism reshaping and the
curated join of all yearly measures.

All of these tables are bounded by countries times years, so their joins are
broadcast by Spark's own size check (adaptive execution), never shuffled big.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.schemas import CURATED_COLUMNS

FIRST_YEAR, LAST_YEAR = 1995, 2019
KEYS = ["country_name", "year"]


def year_range(df: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Rows with ``year`` from ``first`` to ``last`` inclusive; NULL years drop."""
    return df.where(F.col("year").between(first, last))


def birth_death_rates(panel: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    return year_range(panel, first, last).select(
        "country_name", "year", "crude_birth_rate", "crude_death_rate", "rate_natural_increase"
    )


def net_migration(panel: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    return year_range(panel, first, last).select("country_name", "year", "net_migration")


def year_columns(first: int = FIRST_YEAR, last: int = LAST_YEAR, prefix: str = "y") -> list[str]:
    return [f"{prefix}{y}" for y in range(first, last + 1)]


def cast_columns(df: DataFrame, columns: Sequence[str], type_name: str = "double") -> DataFrame:
    """Cast the named columns, keeping the others, so year columns can be stacked."""
    wanted = set(columns)
    return df.select(*[F.col(c).try_cast(type_name).alias(c) if c in wanted else F.col(c) for c in df.columns])


def align_columns(df: DataFrame, like: Sequence[str]) -> DataFrame:
    """Project ``df`` onto the column list ``like``: extra columns vanish, a missing
    one raises an analysis error."""
    return df.select(*like)


def unpivot_years(
    wide: DataFrame, value_name: str, first: int = FIRST_YEAR, last: int = LAST_YEAR,
    name_col: str = "country_name", prefix: str = "y",
) -> DataFrame:
    """One row per input row and year column, NULL values kept: ``year, value, name``.

    ``unpivot`` plans as an ``Expand`` in the scan's stage, with no shuffle.
    """
    cols = year_columns(first, last, prefix)
    numeric = cast_columns(wide.select(name_col, *cols), cols)
    long = numeric.unpivot([name_col], cols, "_year_col", value_name)
    year = F.substr(F.col("_year_col"), F.lit(len(prefix) + 1)).cast("int")
    return long.select(year.alias("year"), value_name, name_col)


def arrivals_long(arrivals: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    return unpivot_years(arrivals, "arrivals", first, last)


def departures_long(
    departures: DataFrame, arrivals_columns: Sequence[str], first: int = FIRST_YEAR, last: int = LAST_YEAR,
) -> DataFrame:
    """Departures read through the arrivals column list, then reshaped."""
    return unpivot_years(align_columns(departures, arrivals_columns), "departures", first, last)


def curated_join(
    quakes: DataFrame, strong: DataFrame, arrivals: DataFrame, departures: DataFrame,
    migrations: DataFrame, rates: DataFrame,
) -> DataFrame:
    """Inner join of the six yearly tables on exact ``country_name`` and ``year``.

    A country-year survives only with a strong quake and a row in every table;
    repeated rows multiply. ``year`` is published as ``occurrence_y``.
    """
    joined = (
        quakes.join(strong, KEYS).join(arrivals, KEYS).join(departures, KEYS)
        .join(migrations, KEYS).join(rates, KEYS)
    )
    return joined.withColumn("occurrence_y", F.col("year")).select(*CURATED_COLUMNS)


def curated_left_join(
    quakes: DataFrame, strong: DataFrame, arrivals: DataFrame, departures: DataFrame,
    migrations: DataFrame, rates: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR,
) -> DataFrame:
    """Every quake country-year of the range, left-joined to the other tables.

    No strong group means zero strong quakes; missing indicators stay NULL.
    """
    base = year_range(quakes, first, last)
    joined = (
        base.join(strong, KEYS, "left").join(arrivals, KEYS, "left").join(departures, KEYS, "left")
        .join(migrations, KEYS, "left").join(rates, KEYS, "left")
    )
    return (
        joined.withColumn("num_quakes_high_mag", F.coalesce(F.col("num_quakes_high_mag"), F.lit(0).cast("bigint")))
        .withColumn("occurrence_y", F.col("year"))
        .select(*CURATED_COLUMNS)
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """First ``n`` rows under a total ascending order, NULLs first (a top-k, no full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
