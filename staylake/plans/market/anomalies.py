"""Detect price outliers relative to peer groups and nearby listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators.checkpoints import materialize
from staylake.operators.joins import skew_aware_join
from staylake.operators.spatial.nearest import with_neighbours
from staylake.operators.summaries import summarize
from staylake.plans.lake import Lake

MAX_Z_SCORE = 3.0

# Scale factor and conventional threshold for the Iglewicz-Hoaglin modified z-score.
ROBUST_SCALE = 0.6745
MAX_ROBUST_SCORE = 3.5
MIN_PEERS = 10

NUM_COMPARABLES = 5
COMPARABLE_RADIUS_KM = 1.0


def flag_by_z_score(listings: DataFrame, threshold: float = MAX_Z_SCORE) -> DataFrame:
    """Return rows whose absolute price z-score, per subtype and snapshot, exceeds ``threshold``."""
    group_columns = ["snapshot_date", "property_subtype"]
    prices = materialize(
        listings.select("snapshot_date", "listing_id", "property_subtype", "price")
    )
    group_stats = (
        prices.groupBy(*group_columns)
        .agg(
            F.avg("price").alias("group_mean"),
            F.stddev_samp("price").alias("group_stddev"),
        )
        .where(F.col("group_stddev") > 0)
    )
    z_score = F.try_divide(F.col("price") - F.col("group_mean"), "group_stddev")
    scored = skew_aware_join(prices, group_stats, group_columns).withColumn(
        "z_score", z_score
    )
    return scored.where(F.abs("z_score") > threshold)


def price_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = MAX_Z_SCORE
) -> DataFrame:
    """Flag listings priced far from the mean of their property subtype in the same snapshot."""
    return flag_by_z_score(Lake(spark, data_dir).listings(), threshold)


def flag_by_robust_score(listings: DataFrame) -> DataFrame:
    """Return log-price outliers by modified z-score within each snapshot, district and category.

    The score uses the median absolute deviation (MAD), which is robust to extreme prices.
    """
    group_columns = ["snapshot_date", "district", "property_category"]
    prices = materialize(listings.select(*group_columns, "listing_id", "price"))
    prices = prices.withColumn("log_price", F.log("price"))
    medians = (
        summarize(prices, group_columns, "log_price", count_as="peers")
        .where(F.col("peers") >= MIN_PEERS)
        .select(*group_columns, F.col("median_log_price").alias("centre"))
    )
    residual = F.col("log_price") - F.col("centre")
    deviations = skew_aware_join(prices, medians, group_columns).withColumn(
        "deviation", F.abs(residual)
    )
    deviation_stats = summarize(
        deviations, group_columns, "deviation", count_as="peers"
    )
    robust_score = F.try_divide(ROBUST_SCALE * residual, "median_deviation")
    return (
        skew_aware_join(deviations, deviation_stats, group_columns)
        .where(F.abs(robust_score) > MAX_ROBUST_SCORE)
        .select(
            "snapshot_date",
            "listing_id",
            "price",
            "peers",
            F.exp("centre").alias("typical_price"),
            robust_score.alias("robust_score"),
            F.when(residual > 0, "high").otherwise("low").alias("direction"),
        )
    )


def robust_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag overpriced and underpriced listings among their local peers."""
    return flag_by_robust_score(Lake(spark, data_dir).listings())


def compare_with_neighbours(listings: DataFrame) -> DataFrame:
    """Compare each listing's price with the mean of its nearest neighbours in the same category."""
    points = listings.select(
        "listing_id", "price", "property_category", "latitude", "longitude"
    )
    price_sum = F.aggregate(
        "neighbours.price", F.lit(0.0), lambda acc, price: acc + price
    )
    return (
        with_neighbours(
            points,
            "listing_id",
            ["property_category"],
            NUM_COMPARABLES,
            COMPARABLE_RADIUS_KM,
        )
        .select(
            "listing_id",
            "price",
            F.col("neighbours.listing_id").alias("comparable_ids"),
            F.try_divide(price_sum, F.size("neighbours")).alias("comparable_price"),
        )
        .withColumn("price_ratio", F.col("price") / F.col("comparable_price"))
    )


def neighbour_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price with that of its five nearest comparable listings."""
    return compare_with_neighbours(Lake(spark, data_dir).latest_listings())
