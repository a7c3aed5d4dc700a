"""Positions and distances on a spherical Earth.

Positions are converted to 3D Cartesian coordinates once. Chord (straight-line) distance increases monotonically
with great-circle distance, so searches compare chords. This avoids per-pair trigonometry and special cases at the
poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM
AXES = ("x", "y", "z")


def to_cartesian(latitude: str, longitude: str, prefix: str = "") -> list[Column]:
    """Convert latitude and longitude to Earth-centred x, y and z columns, in km."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return [
        (component * EARTH_RADIUS_KM).alias(prefix + axis)
        for axis, component in zip(AXES, unit_vector)
    ]


def length(vector: list[Column]) -> Column:
    x, y, z = vector
    return sqrt(x * x + y * y + z * z)


def chord_distance_km() -> Column:
    """Return the Euclidean distance between a row's (x, y, z) and (other_x, other_y, other_z)."""
    return length([col(axis) - col(f"other_{axis}") for axis in AXES])


def arc_to_chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length.

    For half the Earth's circumference or more, the result exceeds every possible chord.
    """
    if distance_km >= HALF_CIRCUMFERENCE_KM:
        return HALF_CIRCUMFERENCE_KM
    return 2 * EARTH_RADIUS_KM * math.sin(distance_km / (2 * EARTH_RADIUS_KM))


def great_circle_km(chord_km: Column) -> Column:
    sin_half_angle = chord_km / (2 * EARTH_RADIUS_KM)
    return (
        2
        * EARTH_RADIUS_KM
        * asin(when(sin_half_angle > 1, 1.0).otherwise(sin_half_angle))
    )
