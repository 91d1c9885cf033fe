"""Coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000

# Feeds send (0, 0) or out-of-range values when the location is unknown.
HAS_VALID_COORDINATES = (
    "lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)"
)

AXES = ("x", "y", "z")


def to_cartesian() -> list[Column]:
    """Convert ``lat`` and ``lng`` to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres.

    A grid on these axes has a uniform cell size and no discontinuity at the poles or the antimeridian.
    """
    components = (
        "cos(radians(lat)) * cos(radians(lng))",
        "cos(radians(lat)) * sin(radians(lng))",
        "sin(radians(lat))",
    )
    return [
        F.expr(f"{EARTH_RADIUS_M} * {component} AS {axis}")
        for axis, component in zip(AXES, components)
    ]


def chord_length(distance_m: float) -> float:
    """Return the straight-line distance between two points that are ``distance_m`` metres apart on the surface."""
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))


def within_distance_sql(offset_template: str, max_distance: float) -> str:
    """Return SQL checking that a vector's length is at most ``max_distance``, given a per-axis offset template."""
    squares = (
        f"({offset_template.format(axis)}) * ({offset_template.format(axis)})"
        for axis in AXES
    )
    return f"{' + '.join(squares)} <= {float(max_distance) ** 2!r}D"


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the great-circle distance in kilometres, using the haversine formula."""
    lat_term, lng_term = (
        f"pow(sin(radians({b} - {a}) / 2), 2)"
        for a, b in ((lat_a, lat_b), (lng_a, lng_b))
    )
    haversine = (
        f"{lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lng_term}"
    )
    return F.expr(f"2 * {EARTH_RADIUS_M / 1000}D * asin(sqrt(least({haversine}, 1)))")
