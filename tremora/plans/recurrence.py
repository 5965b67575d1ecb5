"""The recurrence job: mean time between strong earthquakes per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremora.operators import recurrence
from tremora.operators.catalog import latest_versions
from tremora.operators.seismic import attributed_events
from tremora.plans import inputs
from tremora.plans.catalog import CATALOG_LATEST_VERSION_SQL
from tremora.plans.seismic import EVENT_ATTRIBUTION_DISTINCT_SQL


def strong_quake_recurrence(spark: SparkSession, root: str) -> DataFrame:
    """Estimated from the latest revision of each event, counted once per country."""
    latest = latest_versions(inputs.catalog(spark, root).select("id_num", "id", "updated", "time", "mag", "place"))
    rows = attributed_events(latest, inputs.countries(spark, root), inputs.states(spark, root), with_parts=True, distinct=True)
    return recurrence.strong_quake_recurrence(rows)


_TRIMMED = "trim(mag, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

STRONG_QUAKE_RECURRENCE_SQL = f"""
WITH quakes AS (
  SELECT country_name, try_cast({_TRIMMED} AS DECIMAL(20, 10)) AS exact, try_cast({_TRIMMED} AS FLOAT) > 5.5 AS strong
  FROM ({EVENT_ATTRIBUTION_DISTINCT_SQL}) WHERE year BETWEEN 1995 AND 2019 AND id_num IN (SELECT id_num FROM ({CATALOG_LATEST_VERSION_SQL}))),
rounded AS (SELECT country_name, CAST(floor(exact * 10 + 0.5) AS BIGINT) AS tenths, strong FROM quakes WHERE exact IS NOT NULL),
modes AS (SELECT country_name, tenths AS complete FROM rounded GROUP BY country_name, tenths
  QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY count(*) DESC, tenths DESC) = 1),
used AS (SELECT country_name, complete / 10 AS c, count(*) FILTER (WHERE tenths >= complete) AS n,
    avg(tenths) FILTER (WHERE tenths >= complete) / 10 AS m, count(*) FILTER (WHERE strong) AS num_strong
  FROM rounded JOIN modes USING (country_name) GROUP BY ALL),
estimated AS (SELECT *, CASE WHEN n >= 50 THEN log10(exp(1)) / (m - c + 0.05) END AS b FROM used)
SELECT country_name, c AS min_complete_mag, n AS num_used, b AS b_value,
       25 / (n * pow(10, -b * (5.5 - c + 0.05))) AS years_between, num_strong
FROM estimated
"""
