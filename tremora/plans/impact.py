"""Jobs that relate strong earthquakes to tourism and population figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.operators import effect, impact, panel
from tremora.plans import indicators, inputs, seismic
from tremora.workspace import stored

POPULATION = ["crude_birth_rate", "crude_death_rate", "rate_natural_increase", "net_migration"]


def tourism_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Per country and year with strong quakes, the first year whose arrivals are back at the level of the year before."""
    arrivals = impact.yearly_means(impact.long_indicators(panel.arrivals_long(inputs.arrivals(spark, root)), ["arrivals"]))
    return impact.recovery(seismic.strong_quake_count(spark, root), arrivals).withColumnsRenamed(
        {"before": "arrivals_before", "during": "arrivals"})


def _yearly_indicators(spark: SparkSession, root: str) -> DataFrame:
    """One value per indicator, year and country of the country list, by exact name."""
    arrivals, departures = inputs.arrivals(spark, root), inputs.departures(spark, root)
    long = (
        impact.long_indicators(panel.arrivals_long(arrivals), ["arrivals"])
        .unionByName(impact.long_indicators(panel.departures_long(departures, arrivals.columns), ["departures"]))
        .unionByName(impact.long_indicators(panel.year_range(inputs.demographics(spark, root)), POPULATION))
    )
    return impact.yearly_means(long.join(inputs.countries(spark, root).select("country_name"), "country_name", "left_semi"))


def quake_impact_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Whether yearly changes of each indicator differ between years with and without strong quakes."""
    changes = impact.yearly_changes(_yearly_indicators(spark, root))
    return impact.impact(changes, seismic.strong_quake_count(spark, root))


def quake_effect_on_indicators(spark: SparkSession, root: str) -> DataFrame:
    """How much a year with a strong quake shifts each indicator worldwide.

    Tourism figures enter as logarithms, so their effects are relative changes."""
    value, tourism = F.col("value"), F.col("indicator").isin("arrivals", "departures")
    yearly = panel.year_range(_yearly_indicators(spark, root)).withColumn(
        "value", F.when(~tourism, value).when(value > 0, F.ln(value))).where(value.isNotNull())
    hit = seismic.strong_quake_count(spark, root).where(F.col("num_quakes_high_mag") > 0).select(*panel.KEYS, F.lit(1.0).alias("x"))
    rows = yearly.join(hit, panel.KEYS, "left").select("indicator", *panel.KEYS, "value", F.coalesce("x", F.lit(0.0)).alias("x"))
    return effect.quake_effect(stored(rows, "panel"))


# --- The same results in DuckDB SQL -------------------------------------------------

TOURISM_RECOVERY_SQL = f"""
WITH a AS (SELECT country_name, year, avg(arrivals) AS v FROM ({indicators.ARRIVALS_LONG_SQL})
           WHERE arrivals IS NOT NULL GROUP BY ALL)
SELECT s.country_name, s.year, s.num_quakes_high_mag, b.v AS arrivals_before, d.v AS arrivals,
       (SELECT min(r.year) FROM a r WHERE r.country_name = s.country_name AND r.year >= s.year AND r.v >= b.v) AS recovery_year
FROM ({seismic.STRONG_QUAKE_COUNT_SQL}) s
JOIN a b ON b.country_name = s.country_name AND b.year = s.year - 1
LEFT JOIN a d ON d.country_name = s.country_name AND d.year = s.year
WHERE s.year BETWEEN 1996 AND 2019
"""

QUAKE_IMPACT_BY_COUNTRY_SQL = f"""
WITH long AS (
  {indicators.TOURISM_BY_COUNTRY_SQL}
  UNION ALL
  SELECT country_name, year, unnest(['crude_birth_rate', 'crude_death_rate', 'rate_natural_increase', 'net_migration']),
         unnest([crude_birth_rate, crude_death_rate, rate_natural_increase, net_migration])
  FROM ({indicators.DEMOGRAPHICS_BY_COUNTRY_SQL})),
v AS (SELECT country_name, year, indicator, avg(value) AS v FROM long
      WHERE value IS NOT NULL AND country_name IN (SELECT country_name FROM country_areas) GROUP BY ALL),
s AS ({seismic.STRONG_QUAKE_COUNT_SQL}),
c AS (SELECT n.country_name, n.indicator, n.v - p.v AS change, coalesce(s.num_quakes_high_mag, 0) AS quakes
      FROM v n JOIN v p ON p.country_name = n.country_name AND p.indicator = n.indicator AND p.year = n.year - 1
      LEFT JOIN s ON s.country_name = n.country_name AND s.year = n.year)
SELECT country_name, indicator, count(*) AS num_years, count(*) FILTER (WHERE quakes > 0) AS num_strong_years,
       avg(change) FILTER (WHERE quakes > 0) AS mean_change_strong,
       avg(change) FILTER (WHERE quakes = 0) AS mean_change_calm,
       CASE WHEN max(change) - min(change) >= 1e-9 AND max(quakes) > min(quakes) THEN corr(quakes, change) END AS corr_strong
FROM c GROUP BY ALL
"""
