"""Analysis of consecutive nights: booked stays, bookable stays and unbookable gaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.plans.lake import Lake, with_district

MAX_STAY_NIGHTS = 30
SHORT_STAY_NIGHTS = 3


def with_run_id(nights: DataFrame) -> DataFrame:
    """Add a ``run`` column identifying each run of consecutive nights within a listing."""
    # Gaps and islands: date minus row number is constant within a run.
    row_number = F.row_number().over(
        Window.partitionBy("listing_id").orderBy("stay_date")
    )
    return nights.withColumn("run", F.unix_date("stay_date") - row_number)


def find_unavailable_runs(calendar: DataFrame) -> DataFrame:
    """Return the maximal runs of consecutive unavailable nights for each listing."""
    return (
        with_run_id(calendar.where(~F.col("is_available")))
        .groupBy("listing_id", "run")
        .agg(
            F.min("stay_date").alias("first_night"),
            F.max("stay_date").alias("last_night"),
            F.count("*").cast("int").alias("nights"),
            F.sum("price").alias("spell_value"),
            (F.count("*") > MAX_STAY_NIGHTS).alias("is_long_block"),
        )
        .drop("run")
    )


def unavailable_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unavailable nights into runs and flag those too long to be likely stays."""
    return find_unavailable_runs(Lake(spark, data_dir).nights("is_available", "price"))


def find_bookable_stays(
    calendar: DataFrame, latest_listings: DataFrame, nights: int
) -> DataFrame:
    """Summarize available, priced listings allowing this stay length, by check-in and district."""
    date_window = Window.partitionBy("listing_id").orderBy("stay_date")
    last_night = F.lead("stay_date", nights - 1).over(date_window)
    allows_length = F.lit(nights).between(
        F.coalesce("minimum_nights", F.lit(nights)),
        F.coalesce("maximum_nights", F.lit(nights)),
    )
    stays = (
        calendar.where(F.col("is_available") & F.isnotnull("price"))
        .withColumns(
            {
                "is_unbroken": F.datediff(last_night, "stay_date") == nights - 1,
                "total": F.sum("price").over(date_window.rowsBetween(0, nights - 1)),
            }
        )
        .where(F.col("is_unbroken") & allows_length)
        .withColumn("total", F.round("total", 2))
    )
    return (
        with_district(stays, latest_listings)
        .groupBy(F.col("stay_date").alias("check_in"), "district")
        .agg(
            F.count("*").alias("bookable_listings"),
            F.avg("total").alias("avg_total"),
            F.min("total").alias("cheapest_total"),
            F.min_by("listing_id", F.struct("total", "listing_id")).alias(
                "cheapest_listing_id"
            ),
        )
    )


def bookable_short_stays(
    spark: SparkSession, data_dir: str, nights: int = SHORT_STAY_NIGHTS
) -> DataFrame:
    """Count the listings bookable for a short stay on each date and find the cheapest."""
    lake = Lake(spark, data_dir)
    calendar = lake.nights("is_available", "price", "minimum_nights", "maximum_nights")
    return find_bookable_stays(calendar, lake.latest_listings(), nights)


def find_unbookable_gaps(calendar: DataFrame, latest_listings: DataFrame) -> DataFrame:
    """Count total and unbookable gaps between unavailable nights, per district and month.

    A gap is unbookable (``is_stranded``) if the minimum stay from every night in it extends past
    its end. Each gap is attributed to the month in which it starts.
    """
    date_window = Window.partitionBy("listing_id").orderBy("stay_date")
    epoch_day = F.unix_date("stay_date").cast("bigint")
    unavailable_day = F.when(~F.col("is_available"), epoch_day)
    earliest_end = epoch_day + F.coalesce("minimum_nights", F.lit(1)) - 1
    available_nights = calendar.withColumns(
        {
            "follows_taken": F.lag(unavailable_day).over(date_window) == epoch_day - 1,
            "precedes_taken": F.lead(unavailable_day).over(date_window)
            == epoch_day + 1,
        }
    ).where("is_available")
    gaps = (
        with_run_id(available_nights)
        .groupBy("listing_id", "run")
        .agg(
            F.min("stay_month").alias("stay_month"),
            F.count("*").alias("nights"),
            F.sum("price").alias("value"),
            (F.min(earliest_end) > F.max(epoch_day)).alias("is_stranded"),
            (F.bool_or("follows_taken") & F.bool_or("precedes_taken")).alias(
                "is_enclosed"
            ),
        )
        .where("is_enclosed")
    )

    def sum_unbookable(col_name: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("is_stranded"), F.col(col_name))), F.lit(0)
        )

    return (
        with_district(gaps, latest_listings)
        .groupBy("district", "stay_month")
        .agg(
            F.count("*").alias("gaps"),
            F.count_if("is_stranded").alias("stranded_gaps"),
            sum_unbookable("nights").alias("stranded_nights"),
            sum_unbookable("value").alias("stranded_value"),
        )
    )


def stranded_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report available nights between stays that minimum-stay rules make unbookable."""
    lake = Lake(spark, data_dir)
    calendar = lake.nights("is_available", "price", "minimum_nights", "stay_month")
    return find_unbookable_gaps(calendar, lake.latest_listings())
