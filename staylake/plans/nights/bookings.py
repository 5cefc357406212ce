"""Infer bookings from availability changes between calendar snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.operators.ranking import latest_row_per_group
from staylake.plans.lake import Lake, with_district
from staylake.plans.silver.calendar import KEY, repartition_by_listing, typed_nights
from staylake.plans.silver.storage import read_source


def with_previous_observation(raw_calendar: DataFrame) -> DataFrame:
    """Add each night's previously observed availability (``was_available``) and price (``asked``).

    Observations with null availability are ignored. The first observation of each night is
    dropped because it has no predecessor.
    """
    observation_cols = ["snapshot_date", "is_available", "price"]
    nights = repartition_by_listing(typed_nights(raw_calendar), observation_cols)
    observations = latest_row_per_group(
        nights, [*KEY, "snapshot_date"], ["source_file"]
    )
    night_window = Window.partitionBy(*KEY).orderBy("snapshot_date")
    lag_cols = {
        "was_available": F.lag("is_available").over(night_window),
        "asked": F.lag("price").over(night_window),
    }
    valid_observations = observations.where(F.isnotnull("is_available"))
    return valid_observations.withColumns(lag_cols).where(F.isnotnull("was_available"))


def infer_bookings(raw_calendar: DataFrame) -> DataFrame:
    """Count nights booked or released since their last observation, per listing and snapshot."""
    was_available = F.col("was_available")
    is_available = F.col("is_available")
    is_booked = was_available & ~is_available
    return (
        with_previous_observation(raw_calendar)
        .groupBy("listing_id", "snapshot_date")
        .agg(
            F.count("*").cast("int").alias("nights_compared"),
            F.count_if(is_booked).cast("int").alias("booked_nights"),
            F.count_if(~was_available & is_available)
            .cast("int")
            .alias("released_nights"),
            F.coalesce(F.sum(F.when(is_booked, F.col("asked"))), F.lit(0)).alias(
                "booked_value"
            ),
        )
    )


def inferred_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer bookings and cancellations from availability changes between calendar snapshots."""
    return infer_bookings(read_source(spark, data_dir, "calendar"))


def compute_lead_times(
    raw_calendar: DataFrame, latest_listings: DataFrame
) -> DataFrame:
    """Compute the booking rate of previously available nights by district and lead time in days."""
    is_booked = ~F.col("is_available")
    listing_counts = (
        with_previous_observation(raw_calendar)
        .where("was_available")
        .groupBy(
            "listing_id", F.datediff("stay_date", "snapshot_date").alias("lead_days")
        )
        .agg(
            F.count("*").alias("free_nights"),
            F.count_if(is_booked).alias("booked_nights"),
        )
    )
    return (
        with_district(listing_counts, latest_listings)
        .groupBy("district", "lead_days")
        .agg(*(F.sum(name).alias(name) for name in ("free_nights", "booked_nights")))
        .withColumn("booking_rate", F.col("booked_nights") / F.col("free_nights"))
    )


def booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the booking rate varies with lead time in each district."""
    calendar = read_source(spark, data_dir, "calendar")
    return compute_lead_times(calendar, Lake(spark, data_dir).latest_listings())
