"""Incremental medallion pipeline from raw data through bronze, silver and gold."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staylake.operators.profiling import require_primary_key
from staylake.plans.gold.dashboard import summarize_districts
from staylake.plans.lake import Lake
from staylake.plans.silver import calendar, listings, reviews
from staylake.plans.silver.layer import PUBLISHERS
from staylake.plans.silver.snapshots import load_changed_snapshots, with_snapshot_date
from staylake.plans.silver.storage import SOURCES, raw_stamps, silver_table
from staylake.session import resolve_output_dir, run_concurrently, temporary_defaults
from staylake.sources.tables import read_raw, write_table
from staylake.sources.versioned import Partitions, VersionedTable

LAYERS = ("bronze", "silver", "gold")
SUMMARY_KEYS = {
    "listings": listings.KEY,
    "calendar": calendar.KEY,
    "reviews": reviews.KEY,
}

WRITE_DEFAULTS = {
    # Each task keeps one writer open per snapshot to avoid an on-disk sort of its input split.
    # Small row groups bound writer memory. Above the writer limit, Spark falls back to sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "parquet.block.size": str(16 * 2**20),
    # Every row is stored in two layers, so a higher compression ratio saves space in both.
    "spark.sql.parquet.compression.codec": "zstd",
}


def bronze_table(spark: SparkSession, root: str, name: str) -> VersionedTable:
    """Return the bronze table holding a silver table's raw rows, partitioned by snapshot date.

    Raw rows are already grouped by snapshot, so they are written without a shuffle.
    """
    return VersionedTable(
        spark, f"{root}/bronze/{name}", "snapshot_date", rebalance=False
    )


def gold_area_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: str = "bronze",
) -> DataFrame:
    """Build the layers from raw through bronze and silver to the gold district summary.

    Each layer reads the persisted upstream layer, so ``start`` can resume from any of them.
    Bronze and silver load only new or changed snapshots. Gold is published only if the silver
    partitions written since the last check pass primary key validation.
    """
    if start not in LAYERS:
        raise ValueError(f"start must be one of {', '.join(LAYERS)}")
    root = resolve_output_dir(spark, output_dir)
    silver = {name: silver_table(spark, root, name) for name in SUMMARY_KEYS}

    def build_up_to_silver(name: str) -> None:
        bronze = bronze_table(spark, root, name)
        source_stamps = raw_stamps(spark, data_dir, name)
        if start == "bronze":
            _load_bronze(bronze, read_raw(spark, data_dir, SOURCES[name]))
        bronze_stamps = bronze.stamps()
        if (
            stale_partitions := silver[name].behind("bronze", bronze_stamps)
        ) or not silver[name].exists():
            PUBLISHERS[name](bronze.read(stale_partitions), root).caught_up(
                "bronze", bronze_stamps
            )
        if start == "bronze":
            silver[name].caught_up("raw", source_stamps)

    if start != "gold":
        with temporary_defaults(spark, WRITE_DEFAULTS):
            run_concurrently(
                spark, *(partial(build_up_to_silver, name) for name in SUMMARY_KEYS)
            )

    lake = Lake(spark, root)
    summary, *_ = run_concurrently(
        spark,
        lambda: summarize_districts(
            lake.latest_listings(), lake.calendar(), lake.reviews()
        ),
        *(
            partial(_validate_new_partition_keys, silver[name], key)
            for name, key in SUMMARY_KEYS.items()
        ),
    )
    return write_table(summary, f"{root}/gold/area_summary")


def _load_bronze(bronze: VersionedTable, raw_df: DataFrame) -> None:
    def write_snapshots(df: DataFrame, snapshots: Partitions) -> None:
        bronze.replace_partitions(with_snapshot_date(df), snapshots)

    load_changed_snapshots(bronze, raw_df, write_snapshots)


def _validate_new_partition_keys(table: VersionedTable, key: list[str]) -> None:
    stamps = table.stamps()
    if unvalidated_partitions := table.behind("key check", stamps):
        require_primary_key(table.read(unvalidated_partitions), key)
        table.caught_up("key check", stamps)
