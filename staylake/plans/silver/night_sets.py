"""Night sets: a compact bitmask encoding of the calendar for shuffles, sorts and joins.

Nights with the same listing, month and values in all other columns are grouped into one row, with
one bit per night in ``days``. Rates and rules usually stay constant over many nights, so this
typically reduces the row count severalfold and never increases it.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.dates import day_bitmask, month_start

# This many exploded nights use about 150 MB in the sort before a partitioned write.
NIGHTS_PER_WRITER = 1_000_000


def fold_nights(nights: DataFrame) -> DataFrame:
    """Encode ``stay_date`` as ``stay_month`` and a ``days`` bitmask, collapsing duplicate rows."""
    group_columns = nights.drop("stay_date", "stay_month").columns
    return nights.groupBy(
        *group_columns, month_start("stay_date").alias("stay_month")
    ).agg(F.bit_or(day_bitmask("stay_date")).alias("days"))


def explode_night_sets(night_sets: DataFrame) -> DataFrame:
    """Explode night sets into one row per night, with ``stay_date`` after ``listing_id``."""
    stay_date = F.date_add("stay_month", F.col("_day") - 1).alias("stay_date")
    return (
        night_sets.withColumn("_day", F.explode(F.lit(list(range(32)))))
        .where(F.getbit("days", "_day") == 1)
        .select("listing_id", stay_date, *night_sets.drop("listing_id", "days").columns)
    )


def deduplicate_night_sets(night_sets: DataFrame) -> DataFrame:
    """Keep each night of a listing only in the set from the latest file that contains it."""
    newer_files_window = (
        Window.partitionBy("listing_id", "stay_month")
        .orderBy(F.desc("source_file"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_days = F.coalesce(F.bit_or("days").over(newer_files_window), F.lit(0))
    remaining_days = F.col("days").bitwiseAND(F.bitwise_not(superseded_days))
    return night_sets.withColumn("days", remaining_days).where(F.col("days") != 0)


def repartition_for_write(night_sets: DataFrame, night_count: int) -> DataFrame:
    """Range-partition night sets by month and listing, sized for up to ``night_count`` nights.

    Spark would size tasks by the encoded bytes, and the exploded rows would not fit in memory.
    """
    parallelism = night_sets.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(night_count / NIGHTS_PER_WRITER), parallelism)
    return night_sets.repartitionByRange(num_partitions, "stay_month", "listing_id")
