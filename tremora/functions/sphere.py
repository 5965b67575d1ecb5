"""Positions on the Earth, taken as a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremora.functions.numbers import parse_double

EARTH_RADIUS_KM = 6371.0


def valid_radians(degrees: Column, limit: int) -> Column:
    """Text in degrees as radians; NULL when it is not a number within ``limit`` degrees of zero."""
    number = parse_double(degrees)
    return F.when(F.abs(number) <= limit, F.radians(number))


def in_space(lat: Column, lon: Column) -> dict[str, Column]:
    """``x``, ``y`` and ``z`` in km from the Earth's centre: no seam at the 180th meridian or the poles."""
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between ``lat`` and ``lon`` (in radians) of two table aliases.

    The haversine formula is exact for short distances too.
    """
    lat_a, lat_b = F.col(f"{a}.lat"), F.col(f"{b}.lat")
    h = (F.pow(F.sin((lat_b - lat_a) / 2), 2)
         + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((F.col(f"{b}.lon") - F.col(f"{a}.lon")) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
