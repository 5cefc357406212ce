"""Attraction lookups by kind and bounding box, or by distance to a listing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.city import INNER_CITY_BOX, BoundingBox
from staylake.functions.geo import COORDINATES
from staylake.operators.checkpoints import materialize
from staylake.operators.spatial.nearest import with_nearest_place
from staylake.plans.attractions.surroundings import top_rated_places
from staylake.plans.lake import Lake

# Lookup defaults: the place kind, the maximum results returned and how many are flagged as shown.
LOOKUP_KIND = "museums"
LOOKUP_LIMIT = 10
DISPLAY_LIMIT = 5


def search_places(
    places: DataFrame, box: BoundingBox, kind: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` places by id in the bounding box that match ``kind`` exactly."""
    matches = materialize(
        places.where(F.array_contains("kinds", kind) & box.contains()).select(
            "xid", "poi_name", *COORDINATES
        )
    )
    position = F.row_number().over(Window.orderBy("xid"))
    return (
        matches.orderBy("xid")
        .limit(limit)
        .select(
            "xid",
            position.alias("position"),
            "poi_name",
            *COORDINATES,
            (position <= DISPLAY_LIMIT).alias("shown"),
            matches.agg(F.count("*")).scalar().alias("matches"),
        )
    )


def museum_lookup(
    spark: SparkSession,
    data_dir: str,
    box: BoundingBox = INNER_CITY_BOX,
    kind: str = LOOKUP_KIND,
    limit: int = LOOKUP_LIMIT,
) -> DataFrame:
    """Find places of one kind inside a bounding box and return the first ``limit`` by id."""
    return search_places(Lake(spark, data_dir).places(), BoundingBox(*box), kind, limit)


def find_nearest_attractions(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Return each listing's price and nearest top-rated place (nulls if no such place exists)."""
    points = listings.select("listing_id", "price", *COORDINATES)
    candidates = top_rated_places(places).select("xid", "poi_name", *COORDINATES)
    return with_nearest_place(points, "listing_id", candidates, "xid").drop(
        *COORDINATES
    )


def nearest_attraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest top-rated attraction for each listing, with no distance limit."""
    lake = Lake(spark, data_dir)
    return find_nearest_attractions(lake.latest_listings(), lake.located_places())
