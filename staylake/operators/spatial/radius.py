"""Distance joins with a fixed or per-row radius."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions import geo
from staylake.operators.checkpoints import materialize_and_measure
from staylake.operators.joins import skew_aware_join
from staylake.operators.spatial.grid import with_cell, with_covering_cells

# Multi-resolution grid for per-row radii: cells at level n are 4 ** n km wide, down to 6 cm.
LEVEL_FACTOR = 4.0
FINEST_LEVEL = -7


def cell_km_at(level: Column) -> Column:
    """Return the cell size in kilometres at a grid level."""
    return F.pow(LEVEL_FACTOR, level)


def join_within_radius(
    points: DataFrame,
    places: DataFrame,
    radius_km: float,
    how: str = "inner",
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each point to the places within ``radius_km`` and add their ``distance_km``.

    ``how`` is "inner" or "left", and the result keeps the point's coordinates. Only the places
    are replicated across cells, so they should be the smaller side. If they can be broadcast,
    the points keep their partitioning and the pairs can be aggregated without a shuffle. ``by``
    lists additional equi-join keys.
    """
    cell_km = radius_km / 2
    circles = _circle_cells(places, radius_km, cell_km)
    return _join_points_to_circles(
        with_cell(points, cell_km), circles, [*by, "cell"], how
    )


def join_within_variable_radius(
    centres: DataFrame, points: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each centre to the points within its ``radius_km`` that match on ``by``.

    The result has their ``distance_km`` and the point's coordinates. Each centre searches the
    grid level whose cells are about as wide as its radius, so large radii elsewhere do not slow
    down small-radius searches in dense areas.
    """
    level = F.greatest(
        F.round(F.log(LEVEL_FACTOR, "radius_km")).cast("int"), F.lit(FINEST_LEVEL)
    )
    centres, levels = materialize_and_measure(
        centres.withColumn("_level", level), F.collect_set("_level")
    )
    cell_km = cell_km_at(F.col("_level"))
    circles = _circle_cells(centres, F.col("radius_km"), cell_km).drop("radius_km")
    points_by_level = points.withColumn(
        "_level", F.explode(F.lit(levels).cast("array<int>"))
    )
    join_keys = [*by, "_level", "cell"]
    return _join_points_to_circles(
        with_cell(points_by_level, cell_km), circles, join_keys, "inner"
    ).drop("_level")


def _circle_cells(
    centres: DataFrame, radius_km: Column | float, cell_km: Column | float
) -> DataFrame:
    circles = centres.withColumns(
        {
            **geo.position_columns("_centre_"),
            "_chord_limit": geo.km_to_squared_chord(radius_km),
        }
    )
    return with_covering_cells(circles, radius_km, cell_km).drop(
        "latitude", "longitude"
    )


def _join_points_to_circles(
    points: DataFrame, circles: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    squared_chord = geo.squared_chord(
        geo.stored_position("_point_"), geo.stored_position("_centre_")
    )
    points_with_position = points.withColumns(geo.position_columns("_point_"))
    pairs = skew_aware_join(
        points_with_position,
        circles,
        join_keys,
        how,
        squared_chord <= F.col("_chord_limit"),
    )
    position_cols = (
        prefix + axis for prefix in ("_point_", "_centre_") for axis in geo.AXES
    )
    return pairs.withColumn("distance_km", geo.squared_chord_to_km(squared_chord)).drop(
        "cell", "_chord_limit", *position_cols
    )
