"""Silver calendar table: one typed row per listing and night, taken from the latest snapshot."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.dates import month_start
from staylake.functions.numbers import parse_flag, parse_money
from staylake.operators.ranking import latest_row_per_group
from staylake.plans.silver.cleaning import MIN_PRICE
from staylake.plans.silver.night_sets import (
    repartition_for_write,
    fold_nights,
    deduplicate_night_sets,
    explode_night_sets,
)
from staylake.plans.silver.snapshots import (
    filter_dated_rows,
    undated,
    with_snapshot_date,
)
from staylake.plans.silver.storage import publish_source, set_aside, silver_table
from staylake.session import resolve_output_dir, run_concurrently
from staylake.sources.versioned import Partitions, VersionedTable

KEY = ["listing_id", "stay_date"]
VALUE_COLUMNS = (
    "snapshot_date",
    "host_id",
    "is_available",
    "price",
    "minimum_nights",
    "maximum_nights",
    "source_file",
)


def with_nightly_price(calendar: DataFrame) -> DataFrame:
    """Parse the raw ``price`` as a number; unparseable and placeholder values become null."""
    price = F.col("price")
    parsed = calendar.withColumn("price", parse_money(price, "double"))
    return parsed.withColumn("price", F.when(price > MIN_PRICE, price))


def typed_nights(calendar: DataFrame) -> DataFrame:
    """Parse raw calendar rows and add their snapshot date, dropping rows without one."""
    stay_month = month_start("stay_date").alias("stay_month")
    return _parse_price_and_availability(filter_dated_rows(calendar)).select(
        *KEY, *VALUE_COLUMNS, stay_month
    )


def typed_night_sets(
    calendar: DataFrame, value_columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Return selected ``typed_nights`` columns as night sets, parsing strings once per set."""
    required_columns = {*KEY, *VALUE_COLUMNS, "available"}
    raw = calendar.select(
        *(name for name in calendar.columns if name.lower() in required_columns)
    )
    # Spark would push a plain date filter below the aggregation and evaluate it for every night.
    dated_days = F.when(F.isnotnull("snapshot_date"), F.col("days"))
    return (
        _parse_price_and_availability(with_snapshot_date(fold_nights(raw)))
        .select("listing_id", *value_columns, "stay_month", dated_days.alias("days"))
        .where(F.isnotnull("days"))
    )


def _parse_price_and_availability(df: DataFrame) -> DataFrame:
    return with_nightly_price(df).withColumn(
        "is_available", parse_flag(F.col("available"))
    )


def get_latest_nights(nights: DataFrame) -> DataFrame:
    """Return the latest file's full row for each listing and night. File names sort by date."""
    return latest_row_per_group(nights, KEY, ["source_file"])


def repartition_by_listing(nights: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns from typed nights and partition them by listing in a single shuffle.

    Downstream per-listing operations, including ``get_latest_nights``, need no further shuffle.
    Rows are deduplicated map-side, so each task sends at most one per listing, night and file.
    """
    night = F.struct("stay_date", "source_file", *columns)
    grouped = nights.groupBy("listing_id").agg(F.collect_set(night).alias("nights"))
    return grouped.select("listing_id", F.inline("nights"))


def refine_calendar(calendar: DataFrame) -> DataFrame:
    """Merge overlapping raw snapshots into the silver calendar."""
    return explode_night_sets(deduplicate_night_sets(typed_night_sets(calendar)))


def merge_calendar(
    table: VersionedTable,
    calendar: DataFrame,
    value_columns: Sequence[str] = VALUE_COLUMNS,
    months: Partitions | None = None,
) -> None:
    """Upsert raw rows into a month-partitioned calendar table. Pass their ``months`` if known.

    Nights are shuffled as night sets and exploded only in the write tasks.
    """
    updates, night_count = typed_night_sets(calendar, value_columns), calendar.count()
    if table.exists():
        months = (
            table.partitions_of(typed_nights(calendar)) if months is None else months
        )
        night_count += table.read(months).count()

    def deduplicate_and_explode(night_sets: DataFrame) -> DataFrame:
        return explode_night_sets(
            deduplicate_night_sets(repartition_for_write(night_sets, night_count))
        )

    replace(table, rebalance=False).upsert(
        updates, deduplicate_and_explode, months, reshape=fold_nights
    )


def publish_calendar(calendar: DataFrame, root: str) -> VersionedTable:
    """Upsert raw snapshots and quarantine undated rows. Idempotent and order-independent."""
    table = silver_table(calendar.sparkSession, root, "calendar")
    run_concurrently(
        calendar.sparkSession,
        lambda: merge_calendar(table, calendar),
        lambda: set_aside(undated(calendar), root, "calendar"),
    )
    return table


def silver_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge calendar snapshots into the silver table, with one row per listing and night."""
    root = resolve_output_dir(spark, output_dir)
    table = publish_source(spark, data_dir, "calendar", root, publish_calendar)
    return table.read().drop("source_file", "stay_month")
