"""Geospatial helpers that use 3D Cartesian coordinates to avoid special cases at the poles and the antimeridian."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def cartesian_km(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` coordinates in kilometres."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": F.cos(lat_rad) * F.cos(lon_rad) * EARTH_RADIUS_KM,
        "y": F.cos(lat_rad) * F.sin(lon_rad) * EARTH_RADIUS_KM,
        "z": F.sin(lat_rad) * EARTH_RADIUS_KM,
    }


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a straight-line (chord) distance, both in kilometres."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a straight-line (chord) distance to a great-circle distance, both in kilometres."""
    return F.asin(F.least(chord_km / (2 * EARTH_RADIUS_KM), F.lit(1.0))) * (
        2 * EARTH_RADIUS_KM
    )
