"""Geospatial distance functions and the grid index used by spatial joins.

The grid divides 3D space into cubic cells, so the poles and the antimeridian need no special handling.
Level 0 is a single cell enclosing the Earth, and each further level halves the side length. Chord distance
never exceeds great-circle distance, so a search by Euclidean distance has no false negatives.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
ROOT_SIDE_KM = 16384.0
FINEST_LEVEL = 20
AXES = ("x", "y", "z")

# Floating-point tolerance (1 mm) for the grid's inclusion and exclusion checks.
TOLERANCE_KM = 1e-6


def valid_coordinates_sql(
    latitude: str = "latitude", longitude: str = "longitude"
) -> str:
    """Return a SQL predicate for valid coordinates. The source uses (0, 0) for unknown locations."""
    return f"abs({latitude}) <= 90 AND abs({longitude}) <= 180 AND ({latitude} != 0 OR {longitude} != 0)"


def haversine_km(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Compute the great-circle distance between two points from their coordinate columns, in degrees."""
    lat_term = f"pow(sin(radians({other_latitude} - {latitude}) / 2), 2)"
    lon_term = f"pow(sin(radians({other_longitude} - {longitude}) / 2), 2)"
    cos_product = f"cos(radians({latitude})) * cos(radians({other_latitude}))"
    # For antipodal points, rounding can push the asin argument just above 1, which yields NaN.
    return F.expr(
        f"2 * {EARTH_RADIUS_KM}D * nanvl(asin(sqrt({lat_term} + {cos_product} * {lon_term})), pi() / 2)"
    )


def chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(surface_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Return Cartesian ``x``, ``y`` and ``z`` columns, in kilometres from the corner of the level-0 cell."""
    unit_vector = {
        "x": f"cos(radians({latitude})) * cos(radians({longitude}))",
        "y": f"cos(radians({latitude})) * sin(radians({longitude}))",
        "z": f"sin(radians({latitude}))",
    }
    return {
        axis: F.expr(f"{ROOT_SIDE_KM / 2}D + {EARTH_RADIUS_KM}D * {component}")
        for axis, component in unit_vector.items()
    }


def _length(offset_template: str) -> str:
    return (
        "sqrt("
        + " + ".join(f"pow({offset_template.format(axis=axis)}, 2)" for axis in AXES)
        + ")"
    )


def min_box_distance_sql(point: str, box_min: str, box_max: str) -> str:
    """Return SQL for the Euclidean distance from a point to a box. Arguments are SQL templates with ``{axis}``."""
    return _length(f"greatest({box_min} - {point}, {point} - {box_max}, 0D)")


def max_box_distance_sql(point: str, box_min: str, box_max: str) -> str:
    """Return SQL for the distance to a box's farthest corner. Arguments are as in ``min_box_distance_sql``."""
    return _length(f"greatest({point} - {box_min}, {box_max} - {point})")


def level_spanning(distance_km: float) -> int:
    """Return the finest grid level whose cells are at least ``distance_km`` wide."""
    return min(
        max(math.floor(math.log2(ROOT_SIDE_KM / max(distance_km, TOLERANCE_KM))), 0),
        FINEST_LEVEL,
    )


def level_spanning_column(distance_km: str) -> Column:
    """Compute ``level_spanning`` as a column expression, for distances that vary by row."""
    width = f"least(greatest({distance_km}, {TOLERANCE_KM}D), {ROOT_SIDE_KM}D)"
    return F.expr(
        f"least(cast(log2({ROOT_SIDE_KM}D / {width}) AS int), {FINEST_LEVEL})"
    )


def grid_index_sql(coordinate_km: str, level: str) -> str:
    """Return SQL for a coordinate's cell index along one axis."""
    clamped = f"least(greatest({coordinate_km}, 0D), {ROOT_SIDE_KM - 1}D)"
    return f"floor({clamped} / {ROOT_SIDE_KM}D * shiftleft(1, {level}))"


def encode_cell_id(axis_indices: list[str], level: str) -> Column:
    """Pack a cell's three axis indices into a positive ID that is unique across all levels."""
    packed = "1L"
    for index in axis_indices:
        packed = f"(shiftleft({packed}, {level}) | {index})"
    return F.expr(packed)


def cell_at(level: int | str) -> Column:
    """Return the ID of the cell containing a row's ``position``. ``level`` is an integer or a SQL expression."""
    return encode_cell_id(
        [grid_index_sql(axis, str(level)) for axis in AXES], str(level)
    )
