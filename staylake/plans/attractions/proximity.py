"""Listing prices and guest scores by proximity to attractions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.geo import COORDINATES
from staylake.functions.text import first_matching_label
from staylake.operators.checkpoints import materialize
from staylake.operators.ranking import with_rank
from staylake.operators.spatial.radius import join_within_radius
from staylake.operators.summaries import summarize
from staylake.plans.attractions.surroundings import (
    NEARBY_KM,
    NEXT_DOOR_KM,
    WALKING_KM,
    count_places,
    top_rated_places,
)
from staylake.plans.lake import Lake

# Maps each density band to its minimum number of nearby places.
DENSITY_BANDS = {"200+": 200, "50-199": 50, "10-49": 10, "1-9": 1, "0": 0}
MIXED_ZONE_KINDS = ("museums", "nightlife", "architecture")


def price_by_density(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Compute the mean and median price per property category and attraction density band."""
    band = first_matching_label(
        {
            label: F.col("pois") >= min_count
            for label, min_count in DENSITY_BANDS.items()
        }
    )
    keep_cols = ["listing_id", "property_category", "price"]
    place_counts = count_places(listings, places, NEARBY_KM, keep_cols)
    group_keys = ["density_band", "property_category"]
    band_stats = summarize(
        place_counts.withColumn("density_band", band),
        group_keys,
        "price",
        count_as="listings",
        means={"avg_pois": "pois"},
    )
    return band_stats.select(
        *group_keys, "listings", "avg_pois", "avg_price", "median_price"
    )


def poi_density_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listing prices by the number of attractions within two kilometres."""
    lake = Lake(spark, data_dir)
    return price_by_density(lake.latest_listings(), lake.located_places())


def score_diversity(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Compute each listing's nearby place count, distinct kind count and kind entropy."""
    kind_counts = (
        places.select(*COORDINATES, F.posexplode_outer("kinds").alias("index", "kind"))
        .groupBy(*COORDINATES, "kind")
        .agg(
            F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("pois"),
            F.count("kind").alias("holders"),
        )
    )
    frequency = F.col("holders")
    total = F.sum("holders")
    entropy = F.log(total) - F.try_divide(F.sum(frequency * F.log(frequency)), total)
    mixed_kind_count = F.count_if(F.col("kind").isin(*MIXED_ZONE_KINDS))
    points = listings.select("listing_id", "price", *COORDINATES)
    return (
        join_within_radius(points, kind_counts, NEARBY_KM, "left")
        .groupBy("listing_id", "price", "kind")
        .agg(F.sum("pois").alias("pois"), F.sum("holders").alias("holders"))
        .groupBy("listing_id", "price")
        .agg(
            F.coalesce(F.sum("pois"), F.lit(0)).cast("int").alias("pois"),
            F.count("kind").cast("int").alias("distinct_kinds"),
            F.when(F.count("kind") > 1, entropy).otherwise(0.0).alias("kind_entropy"),
            (mixed_kind_count == len(MIXED_ZONE_KINDS)).alias("is_mixed_zone"),
        )
    )


def poi_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing's price and the diversity of its nearby attractions."""
    lake = Lake(spark, data_dir)
    return score_diversity(lake.latest_listings(), lake.located_places())


def rank_walkable_areas(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Rank neighbourhoods by location and overall score of listings near a top-rated place."""
    score = (F.col("location_score").cast("double") + F.col("rating_score")) / 2
    scored_listings = listings.where(F.isnotnull("neighbourhood")).withColumn(
        "score", score
    )
    is_walkable = F.col("pois") > 0
    walkable_score = F.when(is_walkable, F.col("score"))
    keep_cols = ["listing_id", "neighbourhood", "score"]
    areas = (
        count_places(scored_listings, top_rated_places(places), WALKING_KM, keep_cols)
        .groupBy("neighbourhood")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(is_walkable).alias("walkable_listings"),
            F.count(walkable_score).alias("scored_listings"),
            F.avg(walkable_score).alias("area_score"),
        )
        .where(F.col("scored_listings") > 0)
        .withColumn("rounded_score", F.round("area_score", 5))
    )
    ranked = with_rank(areas, ["rounded_score"], "area_rank").drop("rounded_score")
    return ranked.withColumn("area_rank", F.col("area_rank").cast("int"))


def walkable_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbourhoods by listing scores within walking distance of a top-rated attraction."""
    lake = Lake(spark, data_dir)
    return rank_walkable_areas(lake.latest_listings(), lake.located_places())


def estimate_premiums(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Compare the mean price per guest within each place's inner radius to its outer ring."""
    places = materialize(places.select("xid", "poi_name", *COORDINATES))
    per_guest_prices = listings.where(F.col("accommodates") > 0).select(
        *COORDINATES, (F.col("price") / F.col("accommodates")).alias("price")
    )
    price = F.col("price")
    is_near = F.col("distance_km") <= NEXT_DOOR_KM
    sites = places.select(*COORDINATES, F.struct(*COORDINATES).alias("site")).distinct()
    site_stats = (
        join_within_radius(per_guest_prices, sites, NEARBY_KM)
        .groupBy("site.latitude", "site.longitude")
        .agg(
            F.count_if(is_near).alias("near_listings"),
            F.count_if(~is_near).alias("ring_listings"),
            F.avg(F.when(is_near, price)).alias("near_price"),
            F.avg(F.when(~is_near, price)).alias("ring_price"),
        )
    )
    return (
        places.join(site_stats, list(COORDINATES), "left")
        .drop(*COORDINATES)
        .fillna(0, ["near_listings", "ring_listings"])
        .withColumn("premium", F.col("near_price") / F.col("ring_price"))
    )


def attraction_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price premium of listings next to each attraction over those farther away."""
    lake = Lake(spark, data_dir)
    return estimate_premiums(lake.latest_listings(), lake.located_places())
