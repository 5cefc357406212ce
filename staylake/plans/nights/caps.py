"""Estimate yearly booked nights for entire homes and check them against a legal cap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.operators.checkpoints import materialize
from staylake.operators.joins import skew_aware_join
from staylake.plans.lake import Lake
from staylake.plans.nights.stays import MAX_STAY_NIGHTS
from staylake.plans.silver.cleaning import is_entire_property

STAYS_PER_REVIEW = 2
NIGHTS_PER_STAY = 3
NIGHT_CAP = 90


def estimate_yearly_nights(
    latest_listings: DataFrame,
    calendar: DataFrame,
    reviews: DataFrame,
    stays_per_review: int = STAYS_PER_REVIEW,
    nights_per_stay: int = NIGHTS_PER_STAY,
) -> DataFrame:
    """Estimate booked nights per entire home and year from its calendar and its reviews.

    Calendars miss periods that no snapshot covers and not every guest writes a review, so the
    larger figure is used. Unavailable runs longer than ``MAX_STAY_NIGHTS`` do not count as stays.
    """
    # Gaps and islands: date minus row number is constant within a run of equal availability.
    status_window = Window.partitionBy("listing_id", "is_available")
    run_id = F.unix_date("stay_date") - F.row_number().over(
        status_window.orderBy("stay_date")
    )
    run_length = F.count("*").over(
        Window.partitionBy("listing_id", "is_available", "run")
    )
    is_booked = ~F.col("is_available") & (run_length <= MAX_STAY_NIGHTS)
    booked_nights = (
        calendar.withColumn("run", run_id)
        .withColumn("is_let", is_booked)
        .groupBy("listing_id", F.year("stay_date").alias("let_year"))
        .agg(F.count_if("is_let").alias("nights"))
    )
    review_counts = reviews.groupBy(
        "listing_id", F.year("review_date").alias("let_year")
    ).count()

    calendar_nights = F.zeroifnull("nights")
    stay_length = F.greatest("minimum_nights", F.lit(nights_per_stay))
    review_nights = F.zeroifnull("count") * stays_per_review * stay_length
    days_in_year = F.dayofyear(F.make_date("let_year", F.lit(12), F.lit(31)))
    estimated_nights = F.least(F.greatest(calendar_nights, review_nights), days_in_year)
    return (
        booked_nights.join(review_counts, ["listing_id", "let_year"], "full")
        .join(latest_listings.where(is_entire_property()), "listing_id")
        .select(
            "listing_id",
            "let_year",
            "host_id",
            calendar_nights.cast("int").alias("calendar_nights"),
            review_nights.alias("review_nights"),
            estimated_nights.cast("int").alias("estimated_nights"),
        )
    )


def flag_hosts_over_cap(estimates: DataFrame, cap: int = NIGHT_CAP) -> DataFrame:
    """Flag homes that exceed the cap and count them per non-null host and year."""
    keys = ["host_id", "let_year"]
    estimates = materialize(
        estimates.withColumn("over_cap", F.col("estimated_nights") > cap)
    )
    hosts = estimates.groupBy(*keys).agg(
        F.count_if("over_cap").alias("host_homes_over_cap")
    )
    is_flagged = F.col("host_homes_over_cap") > 0
    return skew_aware_join(estimates, hosts, keys, "left").withColumn(
        "host_flagged", is_flagged
    )


def yearly_night_caps(
    spark: SparkSession,
    data_dir: str,
    stays_per_review: int = STAYS_PER_REVIEW,
    nights_per_stay: int = NIGHTS_PER_STAY,
    cap: int = NIGHT_CAP,
) -> DataFrame:
    """Estimate yearly booked nights for each entire home and flag hosts above the cap."""
    lake = Lake(spark, data_dir)
    tables = lake.latest_listings(), lake.nights("is_available"), lake.reviews()
    return flag_hosts_over_cap(
        estimate_yearly_nights(*tables, stays_per_review, nights_per_stay), cap
    )
