"""Point-in-polygon joins on planar longitude-latitude coordinates."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.operators.joins import skew_aware_join

# Points are tested only against the edges that intersect their latitude strip.
STRIP_DEGREES = 0.002


def with_enclosing_polygon(
    points: DataFrame, polygons: DataFrame, south: float = -90.0, north: float = 90.0
) -> DataFrame:
    """Add the columns of the polygon that contains each point, or nulls if there is none.

    Points must be distinct rows between the latitudes ``south`` and ``north``. A polygon's
    ``boundary`` is an array of (lon, lat) vertex structs; invalid boundaries are ignored.
    Containment is tested by ray casting (even-odd rule). Where polygons overlap, the one whose
    other columns sort first is selected.
    """
    x, y = F.col("longitude"), F.col("latitude")
    x1, y1, x2, y2 = map(F.col, ("_start.lon", "_start.lat", "_end.lon", "_end.lat"))
    crosses_ray = (
        (x >= F.col("_west"))
        & ((y1 > y) != (y2 > y))
        & (x < x1 + (y - y1) * F.col("_slope"))
    )
    strips = F.sequence(
        _strip(F.greatest(F.least(y1, y2), F.lit(south))),
        _strip(F.least(F.greatest(y1, y2), F.lit(north))),
    )
    edges = (
        _extract_edges(polygons)
        .where((y1 != y2) & (F.least(y1, y2) <= north) & (F.greatest(y1, y2) >= south))
        .withColumn("_slope", F.try_divide(x2 - x1, y2 - y1))
        .withColumn("_strip", F.explode(strips))
    )
    return (
        skew_aware_join(
            points.withColumn("_strip", _strip(y)),
            edges,
            ["_strip"],
            "left",
            crosses_ray,
        )
        .groupBy(*points.columns, "_polygon")
        .agg((F.count("_polygon") % 2 == 1).alias("_inside"))
        .groupBy(*points.columns)
        .agg(F.min(F.when(F.col("_inside"), F.col("_polygon"))).alias("_polygon"))
        .select(*points.columns, "_polygon.*")
    )


def _strip(latitude: Column) -> Column:
    return F.floor(latitude / STRIP_DEGREES)


def _extract_edges(polygons: DataFrame) -> DataFrame:
    vertices = F.col("boundary")
    all_finite = F.forall(
        vertices,
        lambda vertex: (F.abs(vertex.lon) < math.inf) & (F.abs(vertex.lat) < math.inf),
    )
    next_vertices = F.concat(
        F.slice(vertices, 2, F.size(vertices)), F.slice(vertices, 1, 1)
    )
    return polygons.where((F.size(vertices) >= 3) & all_finite).select(
        F.struct(*polygons.drop("boundary").columns).alias("_polygon"),
        F.array_min(vertices.lon).alias("_west"),
        F.inline(F.arrays_zip(vertices, next_vertices)).alias("_start", "_end"),
    )
