"""Exact nearest-neighbour joins.

Both joins first compute a cheap upper bound on the neighbour distance, then search only within that
radius. Distances are compared in whole millimetres, and ties are broken by the smaller id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import geo
from staylake.functions.geo import COORDINATES
from staylake.operators.checkpoints import materialize
from staylake.operators.joins import skew_aware_join
from staylake.operators.ranking import first_row_per_group, top_n_per_group
from staylake.operators.spatial.grid import with_cell, z_order
from staylake.operators.spatial.radius import cell_km_at, join_within_variable_radius

# Pads the search radius to include candidates that tie with the result after rounding.
TIE_MARGIN_KM = 2 * geo.MILLIMETRE_KM

# Points in a tile share one set of candidate places. A top-level cell covers the whole globe.
TILE_KM = 0.25
TOP_LEVEL = 8


def with_nearest_place(
    points: DataFrame, point_id: str, places: DataFrame, place_id: str
) -> DataFrame:
    """Add the columns and ``distance_km`` of each point's nearest place, with no distance limit.

    The search runs once per non-empty tile rather than per point. It finds the candidates that
    could be nearest to any point in the tile, so each point is compared with only a few places.
    """
    points = materialize(with_cell(points, TILE_KM).withColumnRenamed("cell", "_tile"))
    places = materialize(first_row_per_group(places, COORDINATES, [place_id]))

    # A point is within _reach_km of its tile's centre, so by the triangle inequality its nearest
    # place is at most 2 * _reach_km farther from the centre than the centre's own nearest place.
    margin_km = 2 * F.col("_reach_km") + TIE_MARGIN_KM
    search_circles = _with_distance_upper_bound(_tile_centres(points), places).select(
        "_tile",
        "_reach_km",
        *COORDINATES,
        (F.col("bound_km") + margin_km).alias("radius_km"),
    )
    tile_candidates = (
        join_within_variable_radius(search_circles, places)
        .withColumn("_least_km", F.min("distance_km").over(Window.partitionBy("_tile")))
        .where(F.col("distance_km") <= F.col("_least_km") + margin_km)
        .withColumns(geo.position_columns("_place_"))
        .drop("_reach_km", "_least_km", "distance_km", *COORDINATES)
    )

    distance = geo.distance_km(
        geo.stored_position("_own_"), geo.stored_position("_place_")
    )
    position_cols = (
        prefix + axis for prefix in ("_own_", "_place_") for axis in geo.AXES
    )
    candidates = (
        skew_aware_join(
            points.withColumns(geo.position_columns("_own_")),
            tile_candidates,
            ["_tile"],
            "left",
        )
        .withColumn("distance_km", distance)
        .drop("_tile", *position_cols)
    )
    distance_order = [geo.round_to_millimetres(F.col("distance_km")), place_id]
    return first_row_per_group(candidates, [point_id], distance_order)


def _tile_centres(points: DataFrame) -> DataFrame:
    """Return the bounding box centre of each tile's points and ``_reach_km`` to its corners."""
    south = F.min("latitude")
    north = F.max("latitude")
    west = F.min("longitude")
    east = F.max("longitude")
    latitude = (south + north) / 2
    longitude = (west + east) / 2
    corner_distances = (
        geo.distance_km(
            geo.position(latitude, longitude), geo.position(corner_latitude, west)
        )
        for corner_latitude in (south, north)
    )
    return points.groupBy("_tile").agg(
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        F.greatest(*corner_distances).alias("_reach_km"),
    )


def _with_distance_upper_bound(points: DataFrame, places: DataFrame) -> DataFrame:
    """Add the upper bound ``bound_km``, sampling one place from the point's cell per grid level."""

    def explode_grid_levels(df: DataFrame) -> DataFrame:
        exploded = df.withColumn(
            "_level", F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL)))
        )
        return with_cell(exploded, cell_km_at(F.col("_level")))

    join_keys = ["_level", "cell"]
    samples = first_row_per_group(
        explode_grid_levels(places.select(*COORDINATES)), join_keys, COORDINATES
    )
    samples = samples.withColumns(geo.position_columns("_place_")).drop(*COORDINATES)
    distance = geo.distance_km(
        geo.position(*COORDINATES), geo.stored_position("_place_")
    )
    return (
        skew_aware_join(explode_grid_levels(points), samples, join_keys)
        .groupBy(*points.columns)
        .agg(F.min(distance).alias("bound_km"))
    )


def with_neighbours(
    points: DataFrame, point_id: str, by: Sequence[str], k: int, max_km: float
) -> DataFrame:
    """Add ``neighbours``: the ``k`` nearest other points within ``max_km`` that match on ``by``.

    The array is sorted by distance, and each struct holds the neighbour's remaining columns.
    Co-located points are deduplicated into one site for the search. Only the first ``k`` + 1 points
    of a site can be neighbours, so the search cost does not grow with the points per site.
    """
    points = materialize(points)
    site_keys = [*by, *COORDINATES]
    payload_cols = [
        point_id,
        *(name for name in points.columns if name not in (point_id, *site_keys)),
    ]
    candidates = top_n_per_group(points, site_keys, [point_id], k + 1).select(
        *site_keys, F.struct(*payload_cols).alias("_neighbour")
    )
    search_circles = _with_search_radius(
        points.select(*site_keys).distinct(), by, k, max_km
    ).withColumns({f"_site_{name}": F.col(name) for name in COORDINATES})

    query_keys = [*by, *(f"_site_{name}" for name in COORDINATES)]
    distance_order = [
        geo.round_to_millimetres(F.col("distance_km")),
        F.col("_neighbour")[point_id],
    ]
    sorted_neighbours = F.sort_array(
        F.collect_list(F.struct("position", "_neighbour"))
    )["_neighbour"]
    site_neighbours = (
        top_n_per_group(
            join_within_variable_radius(search_circles, candidates, by),
            query_keys,
            distance_order,
            k + 1,
        )
        .groupBy(*query_keys)
        .agg(sorted_neighbours)
        .toDF(*site_keys, "neighbours")
    )
    excluding_self = F.filter(
        "neighbours", lambda neighbour: neighbour[point_id] != F.col(point_id)
    )
    return skew_aware_join(points, site_neighbours, site_keys).withColumn(
        "neighbours", F.slice(excluding_self, 1, k)
    )


def _with_search_radius(
    sites: DataFrame, by: Sequence[str], k: int, max_km: float
) -> DataFrame:
    """Add a ``radius_km`` large enough to contain ``k`` other sites, capped at ``max_km``.

    Any ``k`` sites give a valid upper bound, but adjacent sites on the Z-order curve give a tight
    one. The curve is range-partitioned into evenly sized partitions, one per task.
    """
    z_order_window = (
        Window.partitionBy("_range", *by).orderBy("_curve").rowsBetween(-k, k)
    )
    site_position = geo.stored_position()
    squared_chords = F.transform(
        "_nearby",
        lambda other: geo.squared_chord(
            site_position, [other[axis] for axis in geo.AXES]
        ),
    )
    bound_km = (
        geo.squared_chord_to_km(F.get(F.sort_array(squared_chords), k)) + TIE_MARGIN_KM
    )
    partitioned_sites = materialize(
        sites.withColumn("_curve", z_order())
        .repartitionByRange(*by, "_curve")
        .withColumn("_range", F.spark_partition_id())
    )
    return (
        partitioned_sites.withColumns(geo.position_columns())
        .withColumn("_nearby", F.collect_list(F.struct(*geo.AXES)).over(z_order_window))
        .select(*sites.columns, F.least(bound_km, F.lit(max_km)).alias("radius_km"))
    )
