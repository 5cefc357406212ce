"""Citywide nightly availability, updated as new calendar snapshots supersede older ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylake.functions.dates import month_start
from staylake.plans.silver.calendar import merge_calendar
from staylake.session import resolve_output_dir
from staylake.sources.versioned import VersionedTable
from staylake.streaming.runtime import replay_table, start_query

STATE_COLUMNS = ("source_file", "is_available", "price")


def availability_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the nightly availability table, partitioned by stay month."""
    return VersionedTable(spark, f"{root}/live/nightly_availability", "stay_month")


def nightly_availability(calendar: DataFrame) -> DataFrame:
    """Aggregate listing counts by availability and the average available price for each night."""
    is_available = F.col("is_available")
    return calendar.groupBy("stay_month", "stay_date").agg(
        F.count("*").alias("listings"),
        F.count_if(is_available).alias("available_listings"),
        F.count_if(~is_available).alias("unavailable_listings"),
        F.avg(F.when(is_available, F.col("price"))).alias("avg_available_price"),
    )


def start_availability(
    calendar: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start the query that maintains the nightly availability metrics.

    Each micro-batch is merged into the stored calendar, then metrics are recomputed for only the
    months it covers. Both steps are idempotent, so a batch can be safely retried.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table = VersionedTable(
            batch_df.sparkSession, f"{root}/live/calendar", "stay_month"
        )
        months = state_table.partitions_of(
            batch_df.withColumn("stay_month", month_start("stay_date"))
        )
        merge_calendar(state_table, batch_df, STATE_COLUMNS, months)
        metrics = nightly_availability(state_table.read(months))
        availability_table(batch_df.sparkSession, root).replace_partitions(
            metrics, months
        )

    writer = calendar.writeStream.foreachBatch(process_batch)
    return [
        start_query(
            calendar.sparkSession, writer, f"{root}/progress/availability", interval
        )
    ]


def stream_calendar_availability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream calendar snapshots and return citywide availability per night."""
    root = resolve_output_dir(spark, output_dir)
    replay_table(spark, data_dir, "listing_calendar", root, start_availability)
    return availability_table(spark, root).read().drop("stay_month")
