"""The nearest earthquake with a known country, for those whose place names none.

The known points are sorted into cubes in space, each level's cubes a quarter as long as those of the
level above. A search starts with a known point from its own cube as an upper bound and descends level
by level, keeping only cubes that can hold something nearer. So the work for one search hardly depends
on how many points there are, how dense they lie or how far away the nearest is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremora.functions import sphere
from tremora.operators.attribution import attributed, unattributed
from tremora.workspace import stored

#: Side of the smallest cubes in km, and levels above them. Eight thousand cubes reach from the centre to the surface.
FINEST_KM, LEVELS, CENTRE = 0.78125, 7, 1 << 13
AXIS_BITS = 14
#: Points at most this much farther than the nearest count as equally near.
TIE_KM = 1e-6
#: Covers ties and rounding where straight distances stand in for distances along the surface.
SLACK_KM = 3e-6


def _cube(level: int) -> Column:
    """The number of the cube of ``level`` around ``x, y, z``; level 0 is one cube for the whole Earth."""
    at = [F.shiftright(F.floor(F.col(c) / FINEST_KM) + CENTRE, 2 * (LEVELS - level)) for c in "xyz"]
    return F.shiftleft(at[0], 2 * AXIS_BITS) + F.shiftleft(at[1], AXIS_BITS) + at[2]


def _straight(to: dict[str, Column]) -> Column:
    """Length of the straight line through the Earth from ``x, y, z``, given the differences by axis."""
    return F.sqrt(sum((F.pow(d, 2) for d in to.values()), F.lit(0.0)))


def _cubes(points: DataFrame) -> DataFrame:
    """All occupied cubes of all levels: the space that their points take up, and one of these points."""
    levels = F.array(*[F.struct(F.lit(k).alias("level"), (_cube(k - 1) if k else F.lit(-1).cast("long")).alias("parent"), _cube(k).alias("cube"))
                       for k in range(LEVELS + 1)])
    return points.select(*"xyz", F.inline(levels)).groupBy("level", "parent", "cube").agg(
        *[F.min(c).alias(f"{c}_low") for c in "xyz"], *[F.max(c).alias(f"{c}_high") for c in "xyz"],
        F.min(F.struct(*"xyz")).alias("one"))


def nearest_names(searches: DataFrame, points: DataFrame) -> DataFrame:
    """``lat, lon, name, distance_km`` for each distinct position of ``searches`` (``lat, lon`` in radians).

    ``name`` is the first in code-point order among the nearest ``points`` (``lat, lon, name``). Without
    any points there is no row.
    """
    space = [c.alias(name) for name, c in sphere.in_space(F.col("lat"), F.col("lon")).items()]
    known = stored(points.groupBy("lat", "lon").agg(F.min("name").alias("name")).select("*", *space), "known")
    cubes = stored(_cubes(known), "cubes")
    to_one = _straight({c: F.col(f"one.{c}") - F.col(c) for c in "xyz"})
    to_cube = _straight({c: F.greatest(F.col(f"{c}_low") - F.col(c), F.col(c) - F.col(f"{c}_high"), F.lit(0.0)) for c in "xyz"})
    same = Window.partitionBy("lat", "lon")

    distinct = searches.select("lat", "lon").distinct().select("*", *space)
    own = F.array(*[F.struct(F.lit(k).alias("level"), _cube(k).alias("cube")) for k in range(LEVELS + 1)])
    open_cubes = (distinct.select("*", F.inline(own)).join(cubes.select("level", "cube", "one"), ["level", "cube"])
                  .groupBy("lat", "lon", *"xyz").agg(F.min(to_one).alias("bound"))
                  .withColumn("cube", F.lit(0).cast("long")))
    for level in range(1, LEVELS + 1):
        inner = cubes.where(F.col("level") == level).drop("level")
        near = open_cubes.withColumnRenamed("cube", "parent").join(inner, "parent").withColumn("least", to_cube)
        near = near.where(F.col("least") <= F.col("bound") + SLACK_KM)
        near = near.withColumn("bound", F.least("bound", F.min(to_one).over(same)))
        open_cubes = near.where(F.col("least") <= F.col("bound") + SLACK_KM).select("lat", "lon", *"xyz", "bound", "cube")
    found = open_cubes.alias("q").join(known.select("lat", "lon", "name", _cube(LEVELS).alias("cube")).alias("p"), "cube").select(
        "q.lat", "q.lon", "p.name", sphere.distance_km("q", "p").alias("distance_km"))
    nearest = found.withColumn("nearest", F.min("distance_km").over(same))
    return nearest.where(F.col("distance_km") <= F.col("nearest") + TIE_KM).groupBy("lat", "lon").agg(
        F.min("name").alias("name"), F.min("distance_km").alias("distance_km"))


def nearest_country(catalog: DataFrame, countries: DataFrame, states: DataFrame) -> DataFrame:
    """``id_num, country_name, distance_km`` for each located event that no country or state matches."""
    position = [sphere.valid_radians(F.col("latitude"), 90).alias("lat"), sphere.valid_radians(F.col("longitude"), 180).alias("lon")]
    located = catalog.select("id_num", "place", *position).dropna(subset=["lat", "lon"])
    points = attributed(located, countries, states, ["lat", "lon"]).withColumnRenamed("country_name", "name")
    lost = stored(unattributed(located, countries, states).select("id_num", "lat", "lon"), "unattributed")
    return lost.join(nearest_names(lost, points), ["lat", "lon"], "left").select(
        "id_num", F.col("name").alias("country_name"), "distance_km")
