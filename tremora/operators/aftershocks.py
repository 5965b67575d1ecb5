"""Aftershocks: records that follow a strong earthquake nearby.

Epicentres are points in space, sorted into cubes, and times into periods. A strong quake looks only
into the cubes and periods that its reach touches, so the join is on equal keys. Working in space
rather than in degrees needs no special cases at the poles or the 180th meridian.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.functions import sphere
from tremora.functions.numbers import above_float, parse_double
from tremora.functions.timeparse import utc_instant
from tremora.operators.catalog import latest_versions
from tremora.operators.seismic import STRONG_MAGNITUDE

DAY = 86_400_000_000  # microseconds
# Periods are shorter than the time searched, so that a busy region's records spread over several keys.
PERIODS_PER_REACH = 5


def located_events(catalog: DataFrame) -> DataFrame:
    """The latest revision of each event with a valid time, magnitude and position:
    ``id, instant, mag, strong, lat, lon`` (in radians)."""
    latest = latest_versions(catalog.select("id_num", "id", "updated", "time", "latitude", "longitude", "mag"))
    return latest.select(
        "id", utc_instant(F.col("time")).alias("instant"), parse_double(F.col("mag")).alias("mag"),
        above_float(F.col("mag"), STRONG_MAGNITUDE).alias("strong"),
        sphere.valid_radians(F.col("latitude"), 90).alias("lat"), sphere.valid_radians(F.col("longitude"), 180).alias("lon"),
    ).dropna(subset=["instant", "mag", "lat", "lon"])


def aftershock_sequences(catalog: DataFrame, days: int = 365, distance_km: float = 100.0) -> DataFrame:
    """One row per strong quake with its aftershocks: later by at most ``days``, at most ``distance_km``
    away and not stronger. A record counts for every strong quake that it follows.
    """
    events = located_events(catalog)
    reach, period = days * DAY, -(-days * DAY // PERIODS_PER_REACH)
    margin = distance_km * 1.0001  # covers rounding; the exact distance decides
    point = sphere.in_space(F.col("lat"), F.col("lon"))
    at = F.unix_micros("instant")
    cube = lambda c: F.floor(c / (2 * margin))
    followers = events.select("*", at.alias("at"), F.floor(at / period).alias("period"),
                              *[cube(c).alias(name) for name, c in point.items()])
    strong = events.where("strong").withColumn("at", at)
    searching = strong.withColumn("period", F.explode(F.sequence(F.floor(at / period), F.floor((at + reach) / period))))
    for name, c in point.items():
        searching = searching.withColumn(name, F.explode(F.sequence(cube(c - margin), cube(c + margin))))
    found = searching.alias("q").join(followers.alias("f"), ["period", "x", "y", "z"]).where(
        (F.col("f.at") > F.col("q.at")) & (F.col("f.at") <= F.col("q.at") + reach)
        & (F.col("f.mag") <= F.col("q.mag")) & (sphere.distance_km("q", "f") <= distance_km)
    ).select("q.id", "f.mag", "f.instant")
    # A row without figures for each strong quake keeps those that nothing followed.
    alone = strong.select("id", F.lit(None).cast("double").alias("mag"), F.lit(None).cast("timestamp").alias("instant"))
    return found.unionByName(alone).groupBy("id").agg(
        F.count("mag").alias("num_aftershocks"), F.max("mag").alias("max_aftershock_mag"),
        F.max("instant").alias("last_aftershock"))
