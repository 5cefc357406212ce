"""Supply metrics: cohort retention, length-of-stay classes and listing type preference."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.functions.text import first_matching_label, fill_unknown
from staylake.operators.checkpoints import materialize
from staylake.operators.summaries import at_grains, summarize
from staylake.plans.lake import Lake

LONG_TERM_NIGHTS = 28
MEDIUM_TERM_NIGHTS = 4
UNRESTRICTED_NIGHTS = 7

TYPE_GRAINS = {
    "total": [],
    "room": ["room_type"],
    "category": ["room_type", "property_category"],
    "subtype": ["room_type", "property_category", "property_subtype"],
}


def compute_cohort_retention(listings: DataFrame) -> DataFrame:
    """Compute retention per snapshot for cohorts defined by first snapshot and initial category."""
    cohort_keys = ["cohort_date", "property_category"]
    listing_window = Window.partitionBy("listing_id").orderBy("snapshot_date")
    active_counts = materialize(
        listings.select(
            F.first("snapshot_date").over(listing_window).alias("cohort_date"),
            F.first("property_category")
            .over(listing_window)
            .alias("property_category"),
            "snapshot_date",
        )
        .groupBy(*cohort_keys, "snapshot_date")
        .agg(F.count("*").alias("listed"))
    )
    all_dates = active_counts.agg(F.sort_array(F.collect_set("snapshot_date"))).scalar()
    retention_dates = F.filter("all_dates", lambda date: date >= F.col("cohort_date"))
    return (
        active_counts.where(F.col("snapshot_date") == F.col("cohort_date"))
        .select(
            *cohort_keys,
            F.col("listed").alias("cohort_size"),
            all_dates.alias("all_dates")
        )
        .select(
            *cohort_keys,
            "cohort_size",
            F.posexplode(retention_dates).alias("age", "snapshot_date")
        )
        .join(active_counts, [*cohort_keys, "snapshot_date"], "left")
        .fillna(0, "listed")
        .select(*cohort_keys, "snapshot_date", "age", "cohort_size", "listed")
        .withColumn("retention", F.col("listed") / F.col("cohort_size"))
    )


def listing_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long listings stay on the market, by first snapshot and category."""
    return compute_cohort_retention(Lake(spark, data_dir).listings())


def stay_class() -> Column:
    """Classify a listing's allowed length of stay from its minimum and maximum nights."""
    min_nights = F.col("minimum_nights")
    max_nights = F.col("maximum_nights")
    conditions = {
        "invalid": min_nights.isNull()
        | max_nights.isNull()
        | ~min_nights.between(1, max_nights),
        "long_term": min_nights >= LONG_TERM_NIGHTS,
        "medium_term": min_nights >= MEDIUM_TERM_NIGHTS,
        "restricted": max_nights < UNRESTRICTED_NIGHTS,
    }
    return first_matching_label(conditions, "short_stay")


def summarize_by_stay_class(listings: DataFrame) -> DataFrame:
    """Compute supply share, median price and monthly review rate per district and stay class."""
    summary = summarize(
        listings.withColumn("stay_class", stay_class()),
        ["district", "stay_class"],
        "price",
        count_as="listings",
        means={"avg_reviews_per_month": "reviews_per_month"},
    )
    district_total = F.sum("listings").over(Window.partitionBy("district"))
    return summary.select(
        "district",
        "stay_class",
        "listings",
        (F.col("listings") / district_total).alias("district_share"),
        "median_price",
        "avg_reviews_per_month",
    )


def short_stay_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each district's supply by allowed length of stay."""
    return summarize_by_stay_class(Lake(spark, data_dir).latest_listings())


def compute_type_preference(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute reviews per listing by type relative to the overall mean; above 1 means preferred."""
    review_counts = reviews.groupBy("listing_id").agg(F.count("*").alias("reviews"))
    enriched_listings = (
        listings.join(review_counts, "listing_id", "left")
        .withColumn("room_type", fill_unknown("room_type"))
        .fillna(0, "reviews")
    )
    type_stats = materialize(
        at_grains(enriched_listings, TYPE_GRAINS)
        .groupBy("grain", *TYPE_GRAINS["subtype"])
        .agg(
            F.count("*").alias("listings"),
            F.sum("reviews").alias("reviews"),
            F.avg("reviews_per_month").alias("avg_reviews_per_month"),
        )
    )
    reviews_per_listing = F.col("reviews") / F.col("listings")
    overall_mean = (
        type_stats.where(F.col("grain") == "total").select(reviews_per_listing).scalar()
    )
    return type_stats.withColumn(
        "preference", F.try_divide(reviews_per_listing, overall_mean)
    )


def type_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report guest demand for each room and property type relative to its supply."""
    lake = Lake(spark, data_dir)
    return compute_type_preference(lake.latest_listings(), lake.reviews())
