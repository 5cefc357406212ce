"""Great-circle distances and map tiles.

Points are represented as Cartesian positions on the unit sphere. Chord length increases with
great-circle distance, so a join can filter on squared chords with three multiplications and
evaluate trigonometric functions only for the matching rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180
MILLIMETRE_KM = 1e-6
COORDINATES = ("latitude", "longitude")
AXES = ("x", "y", "z")


def position(latitude: Column | str, longitude: Column | str) -> list[Column]:
    """Convert latitude and longitude to x, y and z on the unit sphere."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def position_columns(prefix: str = "") -> dict[str, Column]:
    """Build prefixed x, y and z columns from the latitude and longitude columns."""
    return {prefix + axis: value for axis, value in zip(AXES, position(*COORDINATES))}


def stored_position(prefix: str = "") -> list[Column]:
    """Reference the columns that ``position_columns`` created with the given prefix."""
    return [F.col(prefix + axis) for axis in AXES]


def squared_norm(vector: Sequence[Column]) -> Column:
    """Return the sum of the squares of a vector's components."""
    first, *rest = (component * component for component in vector)
    return sum(rest, first)


def squared_chord(position_a: Sequence[Column], position_b: Sequence[Column]) -> Column:
    """Return the squared Euclidean distance between two positions."""
    return squared_norm([a - b for a, b in zip(position_a, position_b)])


def km_to_squared_chord(km: Column | float) -> Column:
    """Convert a great-circle radius in kilometres to an inclusive squared chord threshold."""
    half_angle = F.lit(km) / (2 * EARTH_RADIUS_KM)
    return F.when(half_angle < math.pi / 2, F.pow(2 * F.sin(half_angle), 2)).otherwise(
        math.inf
    )


def squared_chord_to_km(chord_squared: Column) -> Column:
    """Convert a squared chord length to a great-circle distance in kilometres."""
    half_chord = F.when(chord_squared > 4, 1.0).otherwise(F.sqrt(chord_squared) / 2)
    return 2 * EARTH_RADIUS_KM * F.asin(half_chord)


def distance_km(position_a: Sequence[Column], position_b: Sequence[Column]) -> Column:
    """Return the great-circle distance between two positions."""
    return squared_chord_to_km(squared_chord(position_a, position_b))


def round_to_millimetres(km: Column) -> Column:
    """Convert to whole millimetres so that floating-point error cannot break distance ties."""
    return F.floor(km / MILLIMETRE_KM + 0.5)


def mercator_tile(
    latitude: Column, longitude: Column, zoom: Column
) -> tuple[Column, Column]:
    """Return the x and y indices of the Web Mercator tile containing a point."""
    tiles_per_axis = F.pow(2.0, zoom)
    x = (longitude + 180) / 360
    y = (1 - F.asinh(F.tan(F.radians(latitude))) / math.pi) / 2
    return F.floor(x * tiles_per_axis).cast("int"), F.floor(y * tiles_per_axis).cast(
        "int"
    )
