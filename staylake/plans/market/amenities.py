"""Analyze amenity frequency and its association with top ratings and high prices."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.text import amenity_set
from staylake.operators.checkpoints import materialize, materialize_and_count
from staylake.operators.joins import skew_aware_join
from staylake.plans.lake import Lake
from staylake.plans.silver.cleaning import is_top_score

MIN_LISTINGS_WITH_AMENITY = 5
MIN_FREQUENCY_PERCENT = 2
MIN_BUNDLE_SUPPORT = 0.25

# Added to every amenity set to count total listings. No real amenity has an empty name.
ALL_LISTINGS_SENTINEL = ""


def _explode_amenities_with_sentinel() -> Column:
    return F.explode(
        F.array_append(amenity_set(F.col("amenities")), ALL_LISTINGS_SENTINEL)
    )


def compute_amenity_lift(listings: DataFrame) -> DataFrame:
    """Compute lift per amenity: its share of top-rated listings over its share of rated ones."""
    counts = materialize(
        listings.where(F.isnotnull("rating_score"))
        .withColumn("amenity", _explode_amenities_with_sentinel())
        .groupBy("amenity")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(is_top_score("rating_score")).alias("top_listings"),
            F.avg("rating_score").alias("avg_rating"),
        )
        .where(F.col("listings") >= MIN_LISTINGS_WITH_AMENITY)
    )
    is_total = F.col("amenity") == ALL_LISTINGS_SENTINEL
    top_share, overall_share = (
        F.try_divide(column, counts.where(is_total).select(column).scalar())
        for column in ("top_listings", "listings")
    )
    return counts.where(~is_total).withColumns(
        {"top_share": top_share, "lift": top_share / overall_share}
    )


def top_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the amenities that appear more often in top-rated listings than overall."""
    return compute_amenity_lift(Lake(spark, data_dir).latest_listings())


def compute_amenity_premium(listings: DataFrame) -> DataFrame:
    """Compute the price ratio between listings with and without each amenity.

    Mean log prices are compared within peer groups of the same district, category and capacity.
    Each group is weighted by n_with * n_without / n, so a group where all or none have the amenity
    gets zero weight. The premium is null if no group has listings both with and without it.
    """
    group_columns = ["district", "property_category", "accommodates"]
    df = materialize(
        listings.fillna(0, "accommodates").select(
            *group_columns, "amenities", F.log("price").alias("log")
        )
    )
    group_stats = df.groupBy(*group_columns).agg(
        F.count("*").alias("size"), F.avg("log").alias("usual_log")
    )
    amenity_stats = (
        df.withColumn("amenity", F.explode(amenity_set(F.col("amenities"))))
        .groupBy(*group_columns, "amenity")
        .agg(F.count("*").alias("holders"), F.avg("log").alias("log"))
    )
    # n_with * (mean_with - group_mean) equals weight * (mean_with - mean_without).
    weighted_diff = F.col("holders") * (F.col("log") - F.col("usual_log"))
    weight = F.col("holders") * (1 - F.col("holders") / F.col("size"))
    return (
        skew_aware_join(amenity_stats, group_stats, group_columns)
        .groupBy("amenity")
        .agg(
            F.sum("holders").alias("listings"),
            F.exp(F.try_divide(F.sum(weighted_diff), F.sum(weight))).alias("premium"),
        )
    )


def amenity_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each amenity's price premium over comparable listings without it."""
    return compute_amenity_premium(Lake(spark, data_dir).latest_listings())


def find_frequent_amenities(listings: DataFrame) -> DataFrame:
    """Return the amenities present in at least two percent of each snapshot's listings.

    Counts are exact. Common amenities are combined map-side and the long tail is filtered out
    after a single shuffle of partial counts, so a sketch would add error for little gain.
    """
    counts = materialize(
        listings.withColumn("amenity", _explode_amenities_with_sentinel())
        .groupBy("snapshot_date", "amenity")
        .agg(F.count("*").alias("estimated_listings"))
    )
    is_total = F.col("amenity") == ALL_LISTINGS_SENTINEL
    listing_count = F.col("estimated_listings")
    totals = counts.where(is_total).select(
        "snapshot_date", listing_count.alias("listings")
    )
    return (
        skew_aware_join(counts.where(~is_total), totals, ["snapshot_date"])
        .where(100 * listing_count >= MIN_FREQUENCY_PERCENT * F.col("listings"))
        .select("snapshot_date", "amenity", "listings", listing_count)
    )


def approx_frequent_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each snapshot's frequent amenities, excluding the long tail of free-text entries."""
    return find_frequent_amenities(Lake(spark, data_dir).listings())


def mine_frequent_itemsets(
    listings: DataFrame, min_support: float = MIN_BUNDLE_SUPPORT
) -> DataFrame:
    """Find sets of two or more amenities that meet ``min_support`` among top-rated listings."""
    top_rated = listings.where(is_top_score("rating_score"))
    items = amenity_set(F.col("amenities")).alias("items")
    transactions, transaction_count = materialize_and_count(top_rated.select(items))
    frequent_itemsets = FPGrowth(minSupport=min_support).fit(transactions).freqItemsets
    return frequent_itemsets.where(F.size("items") > 1).select(
        F.sort_array("items").alias("bundle"),
        F.size("items").alias("bundle_size"),
        F.col("freq").alias("listings"),
        F.try_divide("freq", F.lit(transaction_count)).alias("support"),
    )


def amenity_bundles(
    spark: SparkSession, data_dir: str, min_support: float = MIN_BUNDLE_SUPPORT
) -> DataFrame:
    """Find combinations of amenities that frequently co-occur in top-rated listings."""
    return mine_frequent_itemsets(Lake(spark, data_dir).latest_listings(), min_support)
