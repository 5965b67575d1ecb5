"""Which earthquakes belong together: aftershocks of strong ones, and whole clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremora.operators import aftershocks, clusters
from tremora.plans import inputs
from tremora.plans.catalog import CATALOG_LATEST_VERSION_SQL
from tremora.plans.seismic import EVENTS_SINCE_1995_SQL, MAGNITUDE_PARSE_SQL


def aftershock_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Number, largest magnitude and last time of the aftershocks of every strong quake."""
    return aftershocks.aftershock_sequences(inputs.catalog(spark, root))


def quake_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The main shock and size of each quake's cluster, to count one seismic episode once."""
    return clusters.quake_clusters(inputs.catalog(spark, root))


# --- The same result in DuckDB SQL --------------------------------------------------

AFTERSHOCK_SEQUENCES_SQL = f"""
WITH valid AS (
  SELECT c.id, CAST(replace(replace(c.time, 'T', ' '), 'Z', '') AS TIMESTAMP) AS t, m.mag_double AS mag, m.mag_float > 5.5 AS strong,
         radians(try_cast(c.latitude AS DOUBLE)) AS lat, radians(try_cast(c.longitude AS DOUBLE)) AS lon
  FROM ({CATALOG_LATEST_VERSION_SQL}) c JOIN ({MAGNITUDE_PARSE_SQL}) m USING (id_num)
  JOIN ({EVENTS_SINCE_1995_SQL.replace("WHERE time > '1995'", "")}) y USING (id_num)
  WHERE y.year IS NOT NULL AND m.mag_double IS NOT NULL
    AND abs(try_cast(c.latitude AS DOUBLE)) <= 90 AND abs(try_cast(c.longitude AS DOUBLE)) <= 180)
SELECT q.id, count(f.id) AS num_aftershocks, max(f.mag) AS max_aftershock_mag, max(f.t) AS last_aftershock
FROM valid q LEFT JOIN valid f ON f.t > q.t AND f.t <= q.t + INTERVAL 365 DAY AND f.mag <= q.mag
  AND 2 * 6371 * asin(sqrt(least(1, pow(sin((f.lat - q.lat) / 2), 2) + cos(q.lat) * cos(f.lat) * pow(sin((f.lon - q.lon) / 2), 2)))) <= 100
WHERE q.strong GROUP BY q.id
"""
