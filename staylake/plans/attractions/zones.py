"""Spatial clustering of top-rated listings and of attractions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.geo import COORDINATES
from staylake.operators.checkpoints import materialize
from staylake.operators.joins import skew_aware_join
from staylake.operators.spatial.linkage import with_cluster
from staylake.operators.spatial.radius import join_within_radius
from staylake.plans.attractions.surroundings import (
    NEXT_DOOR_KM,
    WALKING_KM,
    count_places,
    top_rated_places,
)
from staylake.plans.lake import Lake
from staylake.plans.silver.cleaning import is_top_score

LISTING_LINK_KM = 0.2
PLACE_LINK_KM = 0.15
MIN_ZONE_PLACES = 3


def cluster_top_rated(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Cluster top-rated listings within walking distance of a top-rated place by single linkage."""
    top_rated = listings.where(
        is_top_score("rating_score") & is_top_score("location_score")
    )
    keep_cols = ["listing_id", *COORDINATES, "rating_score"]
    place_counts = count_places(
        top_rated, top_rated_places(places), WALKING_KM, keep_cols
    )
    members = with_cluster(place_counts.where(F.col("pois") > 0), LISTING_LINK_KM)
    clusters = members.groupBy("cluster").agg(
        F.min("listing_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.avg("rating_score").alias("cluster_rating"),
    )
    return skew_aware_join(
        members.select("listing_id", "cluster"), clusters, ["cluster"]
    ).drop("cluster")


def top_rated_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of highly rated listings within walking distance of top-rated attractions."""
    lake = Lake(spark, data_dir)
    return cluster_top_rated(lake.latest_listings(), lake.located_places())


def build_zones(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Cluster places into zones and compute each zone's diversity and mean nearby listing price."""
    places = with_cluster(places.select("xid", "kinds", *COORDINATES), PLACE_LINK_KM)
    zones = materialize(
        places.select(
            "cluster", "xid", F.posexplode_outer("kinds").alias("index", "kind")
        )
        .groupBy("cluster")
        .agg(
            F.min("xid").alias("zone_id"),
            F.count_if(F.coalesce("index", F.lit(0)) == 0).cast("int").alias("pois"),
            F.count_distinct("kind").cast("int").alias("distinct_kinds"),
        )
        .where(F.col("pois") >= MIN_ZONE_PLACES)
    )
    sites = (
        places.select("cluster", *COORDINATES).distinct().join(zones, "cluster", "semi")
    )
    zone_prices = (
        join_within_radius(
            listings.select("listing_id", "price", *COORDINATES), sites, NEXT_DOOR_KM
        )
        .select("listing_id", "cluster", "price")
        .distinct()
        .groupBy("cluster")
        .agg(F.count("*").alias("listings"), F.avg("price").alias("avg_price"))
    )
    return (
        zones.join(zone_prices, "cluster", "left").fillna(0, "listings").drop("cluster")
    )


def poi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring attractions into zones and compare their diversity with local prices."""
    lake = Lake(spark, data_dir)
    return build_zones(lake.latest_listings(), lake.located_places())
