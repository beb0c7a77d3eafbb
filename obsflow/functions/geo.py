"""Distance calculations on a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance in km between two points, given the names of coordinate columns in degrees."""
    return expr(great_circle_sql(lat_a, lon_a, lat_b, lon_b))


def great_circle_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return ``great_circle_km`` as a SQL string, for coordinates that are only in scope inside a SQL lambda."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    # For antipodal points, floating-point error can push the sum just above 1, where asin is undefined.
    return f"2 * {EARTH_RADIUS_KM}D * nanvl(asin(sqrt({haversine})), pi() / 2)"


def cartesian_km(lat: str, lon: str) -> Column:
    """Convert coordinates to a Cartesian struct of ``x``, ``y`` and ``z``, each from 0 to the Earth's diameter in km.

    Euclidean distances between these points have the same ordering as great-circle distances, and a grid
    index over them needs no special handling at the poles or the antimeridian.
    """
    unit_vector = {
        "x": f"cos(radians({lat})) * cos(radians({lon}))",
        "y": f"cos(radians({lat})) * sin(radians({lon}))",
        "z": f"sin(radians({lat}))",
    }
    fields_sql = ", ".join(
        f"{EARTH_RADIUS_KM}D * (1 + {value}) AS {axis}"
        for axis, value in unit_vector.items()
    )
    return expr(f"struct({fields_sql})")


def chord_km(arc_km: float) -> float:
    """Convert a great-circle arc length to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
