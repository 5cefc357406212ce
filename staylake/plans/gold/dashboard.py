"""Precomputed aggregates for the dashboard's filters, map and district cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.geo import mercator_tile
from staylake.operators.checkpoints import materialize
from staylake.operators.summaries import at_grains, summarize
from staylake.plans.lake import Lake
from staylake.plans.silver.storage import silver_table
from staylake.session import resolve_output_dir
from staylake.sources.versioned import VersionedTable

CUBE_GRAINS = {
    "district_category": ["district", "property_category"],
    "district": ["district"],
    "category": ["property_category"],
    "city": [],
}
ZOOM_LEVELS = [12, 14, 16]


def build_cube(listings: DataFrame) -> DataFrame:
    """Aggregate supply, prices and ratings per snapshot at every district and category grain."""
    dimensions = CUBE_GRAINS["district_category"]
    group_keys = ["snapshot_date", "grain", *dimensions]
    measures = ["host_id", "price", "rating_score", "is_superhost"]
    df = materialize(listings.select("snapshot_date", *dimensions, *measures))
    df = at_grains(df, CUBE_GRAINS)
    means = {
        "avg_rating": "rating_score",
        "superhost_share": F.col("is_superhost").cast("int"),
    }
    host_counts = df.groupBy(*group_keys).agg(
        F.count_distinct("host_id").alias("hosts")
    )
    return (
        summarize(df, group_keys, "price", count_as="listings", means=means)
        .join(host_counts, group_keys)
        .select(*group_keys, "listings", "hosts", "avg_price", "median_price", *means)
    )


def cube_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the gold table that the dashboard reads."""
    return VersionedTable(spark, f"{root}/gold/dashboard_cube", "snapshot_date")


def refresh_cube(silver: VersionedTable, cube: VersionedTable) -> None:
    """Recompute cube partitions whose silver listing snapshots were added, changed or removed."""
    silver_stamps = silver.stamps()
    stale_partitions = cube.behind("silver", silver_stamps) | (
        cube.partitions() - silver_stamps.keys()
    )
    if stale_partitions or not cube.exists():
        cube.replace_partitions(
            build_cube(silver.read(stale_partitions)), stale_partitions
        )
        cube.caught_up("silver", silver_stamps)


def dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write dashboard metrics for every combination of the district and category filters.

    If the silver listings table exists, only changed snapshots are recomputed.
    """
    cube = cube_table(spark, resolve_output_dir(spark, output_dir))
    listings = Lake(spark, data_dir).listings()
    silver = silver_table(spark, data_dir, "listings")
    if silver.exists():
        refresh_cube(silver, cube)
    else:
        cube.overwrite(build_cube(listings))
        cube.caught_up("silver", {})
    return cube.read()


def build_heatmap(listings: DataFrame) -> DataFrame:
    """Compute the median price and mean location score per Web Mercator tile and zoom level."""
    group_keys = ["zoom", "tile_x", "tile_y"]
    tile_x, tile_y = mercator_tile(F.col("latitude"), F.col("longitude"), F.col("zoom"))
    listings_with_zoom = listings.withColumn("zoom", F.explode(F.lit(ZOOM_LEVELS)))
    tiled = listings_with_zoom.withColumns({"tile_x": tile_x, "tile_y": tile_y})
    means = {"avg_location_score": "location_score"}
    return summarize(tiled, group_keys, "price", count_as="listings", means=means).drop(
        "avg_price"
    )


def price_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices and location scores into map tiles at three zoom levels."""
    return build_heatmap(Lake(spark, data_dir).latest_listings())


def summarize_districts(
    listings: DataFrame, calendar: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate supply, prices, availability and reviews per district, counting listings once."""
    listings = materialize(
        listings.select("listing_id", "district", "host_id", "price", "rating_score")
    )
    night_counts = calendar.groupBy("listing_id").agg(
        F.count("is_available").alias("known_nights"),
        F.count_if("is_available").alias("free_nights"),
    )
    review_counts = reviews.groupBy("listing_id").agg(F.count("*").alias("reviews"))
    district_stats = summarize(
        listings.join(night_counts, "listing_id", "left").join(
            review_counts, "listing_id", "left"
        ),
        ["district"],
        "price",
        count_as="listings",
        means={"avg_rating": "rating_score"},
        totals=["known_nights", "free_nights", "reviews"],
    )
    host_counts = listings.groupBy("district").agg(
        F.count_distinct("host_id").alias("hosts")
    )
    return district_stats.join(host_counts, "district").select(
        "district",
        "listings",
        "hosts",
        "avg_price",
        "median_price",
        "avg_rating",
        "known_nights",
        F.try_divide("free_nights", "known_nights").alias("availability_rate"),
        "reviews",
    )
