"""Spherical geometry helpers.

Distances are computed between unit vectors, which avoids special cases at the antimeridian and the poles
and stays precise for points that are millimetres apart.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
TIE_TOLERANCE_KM = 1e-6
AXES = ("x", "y", "z")


def is_valid_position() -> Column:
    """Check that ``latitude`` is in [-90, 90] and ``longitude`` is finite."""
    return F.expr("latitude BETWEEN -90 AND 90 AND abs(longitude) < double('inf')")


def normalize_longitude(col_name: str) -> Column:
    """Convert a longitude that may use the 0 to 360 convention to the range [-180, 180)."""
    return F.expr(f"if({col_name} >= 180, {col_name} - 360, {col_name})")


def unit_vector(
    prefix: str = "", lat_col: str = "latitude", lon_col: str = "longitude"
) -> dict[str, Column]:
    """Return a position's unit vector as ``<prefix>x``, ``<prefix>y`` and ``<prefix>z``, for ``withColumns``."""
    return {
        f"{prefix}x": F.expr(f"cos(radians({lat_col})) * cos(radians({lon_col}))"),
        f"{prefix}y": F.expr(f"cos(radians({lat_col})) * sin(radians({lon_col}))"),
        f"{prefix}z": F.expr(f"sin(radians({lat_col}))"),
    }


def squared_chord(left_prefix: str, right_prefix: str) -> Column:
    """Return the squared Euclidean distance between the unit vectors with the given column prefixes."""
    deltas = [f"({left_prefix}{axis} - {right_prefix}{axis})" for axis in AXES]
    return F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas))


def great_circle_km(left_prefix: str, right_prefix: str) -> Column:
    """Return the great-circle distance in km between the unit vectors with the given column prefixes."""
    half_chord = F.sqrt(squared_chord(left_prefix, right_prefix)) / 2
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(half_chord), F.lit(math.pi / 2))


def km_to_chord(distance_km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
