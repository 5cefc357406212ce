"""Monthly availability by district and occupancy by host."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.functions.dates import month_index
from staylake.functions.numbers import true_fraction
from staylake.plans.lake import Lake, with_district


def compute_monthly_availability(
    calendar: DataFrame, latest_listings: DataFrame
) -> DataFrame:
    """Compute available nights' share and mean price per district and month, ignoring nulls."""
    is_available = F.col("is_available")
    available_price = F.when(is_available, F.col("price"))
    listing_months = (
        calendar.where(is_available.isNotNull())
        .groupBy("listing_id", "stay_month")
        .agg(
            F.count("*").alias("nights"),
            F.count_if(is_available).alias("available_nights"),
            F.sum(available_price).alias("price_sum"),
            F.count(available_price).alias("priced_nights"),
        )
    )
    previous_month_window = (
        Window.partitionBy("district")
        .orderBy(month_index("stay_month"))
        .rangeBetween(-1, -1)
    )
    return (
        with_district(listing_months, latest_listings)
        .groupBy("district", "stay_month")
        .agg(
            F.count("*").alias("listings"),
            F.sum("nights").alias("nights"),
            F.sum("available_nights").alias("available_nights"),
            (F.sum("available_nights") / F.sum("nights")).alias("availability_rate"),
            F.try_divide(F.sum("price_sum"), F.sum("priced_nights")).alias(
                "avg_available_price"
            ),
        )
        .withColumn(
            "previous_rate", F.max("availability_rate").over(previous_month_window)
        )
    )


def availability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly availability and asking prices in each district."""
    lake = Lake(spark, data_dir)
    return compute_monthly_availability(lake.calendar(), lake.latest_listings())


def estimate_occupancy(calendar: DataFrame) -> DataFrame:
    """Estimate occupancy and revenue at asking prices per host and month, ignoring nulls."""
    is_occupied = ~F.col("is_available")
    revenue = F.coalesce(F.sum(F.when(is_occupied, F.col("price"))), F.lit(0))
    cumulative_window = Window.partitionBy("host_id").orderBy("stay_month")
    return (
        calendar.dropna(subset=["host_id", "is_available"])
        .groupBy("host_id", "stay_month")
        .agg(
            F.count_distinct("listing_id").alias("listings"),
            F.count("*").alias("nights"),
            F.count_if(is_occupied).alias("occupied_nights"),
            true_fraction(is_occupied).alias("occupancy"),
            revenue.alias("estimated_revenue"),
        )
        .withColumn(
            "running_revenue", F.sum("estimated_revenue").over(cumulative_window)
        )
    )


def host_monthly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's monthly occupancy and revenue from the calendar."""
    return estimate_occupancy(Lake(spark, data_dir).calendar())
