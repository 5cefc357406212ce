"""Completeness checks for calendars that are truncated or have missing dates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.operators.checkpoints import materialize
from staylake.operators.joins import skew_aware_join
from staylake.sources.tables import read_raw

NIGHTS_PER_MASK = 64
CALENDAR_KEY = ["source_file", "listing_id"]


def find_calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Return listings with missing nights within the date range of their source file.

    Nights are packed into bitmasks before the shuffle, which deduplicates them and leaves about
    one row per listing and file. Only incomplete calendars are exploded back into rows.
    """
    day = F.unix_date("stay_date")
    bit_index = F.pmod(day, NIGHTS_PER_MASK)
    masks = materialize(
        calendar.groupBy(*CALENDAR_KEY, (day - bit_index).alias("origin")).agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
            ).alias("mask"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    file_ranges = masks.groupBy("source_file").agg(
        F.min("first_day").alias("start"), (F.max("last_day") + 1).alias("end")
    )
    nights_present = (
        F.sum(F.bit_count("mask")).over(Window.partitionBy(*CALENDAR_KEY)).cast("int")
    )
    nights = (
        skew_aware_join(masks, file_ranges, ["source_file"])
        .withColumn("nights_present", nights_present)
        .withColumn(
            "nights_missing", F.col("end") - F.col("start") - F.col("nights_present")
        )
        .where(F.col("nights_missing") > 0)
        .withColumn("day", F.explode(F.sequence("first_day", "last_day")))
        .where(F.getbit("mask", F.col("day") - F.col("origin")) == 1)
    )

    date_window = Window.partitionBy(*CALENDAR_KEY).orderBy("day")
    day, start = F.col("day"), F.col("start")
    gap_after = F.coalesce(F.lead("day").over(date_window), "end") - day - 1
    leading_gap = F.min(day - start)
    first_missing = F.when(leading_gap > 0, F.min(start)).otherwise(
        F.min(F.when(F.col("gap_after") > 0, day + 1))
    )
    return (
        nights.withColumn("gap_after", gap_after)
        .groupBy(*CALENDAR_KEY, "nights_present", "nights_missing")
        .agg(
            F.date_from_unix_date(first_missing).alias("first_missing"),
            F.greatest(leading_gap, F.max("gap_after")).alias("longest_gap"),
        )
    )


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose calendar in a snapshot file is truncated or has missing dates."""
    return find_calendar_gaps(read_raw(spark, data_dir, "listing_calendar"))
