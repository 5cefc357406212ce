"""Listing price trends and price indices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.operators.checkpoints import materialize
from staylake.operators.summaries import at_grains, summarize
from staylake.plans.ingest.archived import read_archived_rows
from staylake.plans.lake import Lake
from staylake.plans.silver.listings import refine_listings
from staylake.plans.silver.snapshots import with_adjacent_snapshots
from staylake.session import resolve_output_dir


def compute_price_trends(listings: DataFrame) -> DataFrame:
    """Compute mean and median price and the change in mean per snapshot, by category and "All"."""
    listings_by_grain = at_grains(
        listings, {"category": ["property_category"], "city": []}
    )
    category_window = Window.partitionBy("property_category").orderBy("snapshot_date")
    return (
        summarize(
            listings_by_grain,
            ["snapshot_date", "property_category"],
            "price",
            count_as="listings",
        )
        .withColumn("previous_avg_price", F.lag("avg_price").over(category_window))
        .withColumn("price_ratio", F.col("avg_price") / F.col("previous_avg_price"))
    )


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track listing prices over time, citywide and by property category."""
    return compute_price_trends(Lake(spark, data_dir).listings())


def long_price_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track listing prices across both archived and recent snapshots."""
    lake = Lake(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    archived = read_archived_rows(lake.raw("archive_files"), "listings", output_root)
    recent = lake.raw("listings").select(*archived.columns)
    return compute_price_trends(refine_listings(archived.union(recent)))


def compute_chained_price_index(listings: DataFrame) -> DataFrame:
    """Compute a chained price index per district, with a base of 100.

    Each link is the geometric mean of the price ratios of listings that also appear in the
    previous snapshot, so listings that enter or leave the market do not affect the index.
    """
    group_keys = ["district", "snapshot_date"]
    listing_window = Window.partitionBy("listing_id").orderBy("snapshot_date")
    price_changes = materialize(
        listings.select(
            *group_keys,
            F.lag("snapshot_date").over(listing_window).alias("seen_before"),
            F.log(F.col("price") / F.lag("price").over(listing_window)).alias(
                "log_ratio"
            ),
        )
        .groupBy(*group_keys, "seen_before")
        .agg(F.count("*").alias("listings"), F.avg("log_ratio").alias("log_link"))
    )
    is_matched = F.col("seen_before") == F.col("previous_snapshot")
    cumulative_log_link = F.sum("log_link").over(
        Window.partitionBy("district").orderBy("snapshot_date")
    )
    return (
        with_adjacent_snapshots(price_changes, price_changes)
        .groupBy(*group_keys)
        .agg(
            F.sum(F.when(is_matched, F.col("listings")).otherwise(0)).alias(
                "matched_listings"
            ),
            F.max(F.when(is_matched, F.col("log_link"))).alias("log_link"),
        )
        .select(
            *group_keys,
            "matched_listings",
            F.exp("log_link").alias("link_ratio"),
            (100 * F.exp(F.coalesce(cumulative_log_link, F.lit(0)))).alias(
                "price_index"
            ),
        )
    )


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track like-for-like price change in each district with a chained index."""
    return compute_chained_price_index(Lake(spark, data_dir).listings())
