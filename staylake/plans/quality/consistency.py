"""Check listings for consistency with reviews, neighbourhood boundaries and earlier snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.city import CITY_BOX
from staylake.functions.text import first_matching_label
from staylake.operators.checkpoints import materialize
from staylake.operators.joins import skew_aware_join
from staylake.operators.ranking import with_running_totals
from staylake.operators.spatial.polygons import with_enclosing_polygon
from staylake.plans.lake import Lake

RECENT_DAYS = 365


def reconcile_review_counts(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reconcile each listing's stated review count with the reviews dated before each snapshot.

    Daily review counts and snapshots are unioned into one timeline per listing. This avoids
    joining snapshots to individual reviews, which would fan out for heavily reviewed listings.
    """
    daily_counts = reviews.groupBy(
        "listing_id", F.unix_date("review_date").alias("day")
    ).agg(F.count("*").alias("reviews"), F.max("review_date").alias("review_date"))
    stated_counts = listings.select(
        "listing_id",
        F.unix_date("snapshot_date").alias("day"),
        "snapshot_date",
        F.col("number_of_reviews").alias("stated_reviews"),
    )
    date_window = Window.partitionBy("listing_id").orderBy("day")
    history_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
    pre_cutoff_window = date_window.rangeBetween(
        Window.unboundedPreceding, -RECENT_DAYS - 1
    )
    total_count = F.coalesce(F.sum("reviews").over(history_window), F.lit(0))
    pre_cutoff_count = F.coalesce(F.sum("reviews").over(pre_cutoff_window), F.lit(0))
    return (
        stated_counts.unionByName(daily_counts, allowMissingColumns=True)
        .select(
            "snapshot_date",
            "listing_id",
            "stated_reviews",
            total_count.alias("counted_reviews"),
            (total_count - pre_cutoff_count).alias("recent_reviews"),
            F.max("review_date").over(history_window).alias("last_review"),
            (F.col("stated_reviews") - total_count).alias("difference"),
        )
        .where(F.isnotnull("snapshot_date"))
    )


def review_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's stated review count with the reviews on record at each snapshot."""
    lake = Lake(spark, data_dir)
    return reconcile_review_counts(lake.listings(), lake.reviews())


def check_neighbourhoods(listings: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Validate each listing's stated neighbourhood with a point-in-polygon lookup."""
    stated = F.col("stated_neighbourhood")
    located = F.col("located_neighbourhood")
    points = listings.select(
        "listing_id",
        F.col("neighbourhood").alias("stated_neighbourhood"),
        "latitude",
        "longitude",
    )
    polygons = neighbourhoods.select(
        F.col("neighbourhood").alias("located_neighbourhood"),
        F.col("neighbourhood_group").alias("located_district"),
        "boundary",
    )
    match_status = first_matching_label(
        {
            "outside": located.isNull(),
            "unstated": stated.isNull(),
            "match": stated == located,
        },
        "mismatch",
    )
    located_points = with_enclosing_polygon(
        points, polygons, CITY_BOX.south, CITY_BOX.north
    )
    return located_points.drop("latitude", "longitude").withColumn(
        "verdict", match_status
    )


def neighbourhood_location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each listing by its coordinates and flag wrong or missing stated neighbourhoods."""
    lake = Lake(spark, data_dir)
    return check_neighbourhoods(lake.latest_listings(), lake.raw("neighbourhoods"))


def compute_price_drift(listings: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between consecutive snapshots' prices by category."""
    group_keys = ["property_category", "snapshot_date"]
    comparison_keys = [*group_keys, "previous_date"]
    histogram = materialize(listings.groupBy(*group_keys, "price").count())
    snapshot_window = Window.partitionBy("property_category").orderBy("snapshot_date")
    snapshot_pairs = (
        histogram.select(*group_keys)
        .distinct()
        .withColumn("previous_date", F.lag("snapshot_date").over(snapshot_window))
        .where(F.isnotnull("previous_date"))
        .withColumn("side", F.explode(F.array("snapshot_date", "previous_date")))
    )
    is_later = F.col("side") == F.col("snapshot_date")
    paired_counts = (
        skew_aware_join(
            histogram.withColumnRenamed("snapshot_date", "side"),
            snapshot_pairs,
            [group_keys[0], "side"],
        )
        .groupBy(*comparison_keys, "price")
        .agg(
            F.sum(F.when(is_later, F.col("count")).otherwise(0)).alias("later"),
            F.sum(F.when(~is_later, F.col("count")).otherwise(0)).alias("earlier"),
        )
    )
    later_cdf, earlier_cdf = (
        F.col(f"{side}_before") / F.col(f"{side}_total")
        for side in ("later", "earlier")
    )
    return (
        with_running_totals(
            paired_counts, comparison_keys, ["price"], ["later", "earlier"]
        )
        .groupBy(*comparison_keys)
        .agg(
            F.sum("later").alias("listings"),
            F.sum("earlier").alias("previous_listings"),
            F.max(F.abs(later_cdf - earlier_cdf)).alias("ks_distance"),
        )
    )


def snapshot_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price drift between snapshots to detect bad source data and market shifts."""
    return compute_price_drift(Lake(spark, data_dir).listings())
