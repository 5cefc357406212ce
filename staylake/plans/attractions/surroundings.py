"""Helpers for counting attractions within a radius of each listing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.geo import COORDINATES
from staylake.operators.spatial.radius import join_within_radius

NEARBY_KM = 2.0
WALKING_KM = 1.0
NEXT_DOOR_KM = 0.5
TOP_RATE = 3


def top_rated_places(places: DataFrame) -> DataFrame:
    """Return the places with the source service's highest rating."""
    return places.where(F.col("rate") >= TOP_RATE)


def count_places(
    points: DataFrame,
    places: DataFrame,
    radius_km: float,
    keep: Sequence[str],
    **conditions: Column,
) -> DataFrame:
    """Return each point's ``keep`` columns and the number of places within ``radius_km``.

    The ``keep`` columns must uniquely identify a point. Each named condition on places produces
    a count column; if none are given, ``pois`` counts all places. Places are pre-aggregated by
    coordinates before the spatial join.
    """
    conditions = conditions or {"pois": F.lit(True)}
    site_counts = places.groupBy(*COORDINATES).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    points = points.select(*dict.fromkeys([*keep, *COORDINATES]))
    return (
        join_within_radius(points, site_counts, radius_km, "left")
        .groupBy(*keep)
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).cast("int").alias(name)
                for name in conditions
            )
        )
    )
