"""Silver listings table: one clean row per listing and snapshot."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.numbers import null_if_not_finite, parse_flag, parse_percent
from staylake.functions.text import fill_unknown
from staylake.operators.ranking import latest_row_per_group
from staylake.plans.silver import cleaning
from staylake.plans.silver.snapshots import (
    filter_dated_rows,
    filter_by_snapshots,
    undated,
    with_snapshot_date,
)
from staylake.plans.silver.storage import (
    publish_source,
    rejected_rows_table,
    silver_table,
)
from staylake.session import resolve_output_dir, run_concurrently
from staylake.sources.tables import read_raw
from staylake.sources.versioned import VersionedTable

KEY = ["snapshot_date", "listing_id"]

# Lineage column identifying the download a row came from; null for rows from the raw table.
DOWNLOAD_ID_COLUMN = "file_id"


def refine_listings(listings: DataFrame) -> DataFrame:
    """Clean the latest record per listing and snapshot, and parse its host fields.

    Deduplication runs before cleaning: if the latest record is invalid, the listing is omitted from
    that snapshot, because earlier records are known to be stale. Undated rows are dropped.
    """
    deduplicated = latest_row_per_group(
        filter_dated_rows(listings),
        ["id", "snapshot_date"],
        ["last_scraped", "source_file"],
    )
    return to_silver_rows(
        deduplicated.withColumn(DOWNLOAD_ID_COLUMN, F.lit(None).cast("bigint"))
    )


def to_silver_rows(deduplicated: DataFrame) -> DataFrame:
    """Clean records that are already deduplicated by listing and snapshot."""
    extra_columns = {
        "district": fill_unknown("neighbourhood_group_cleansed"),
        "neighbourhood": F.col("neighbourhood"),
        "room_type": F.col("room_type"),
        "availability_365": F.col("availability_365"),
        "is_superhost": parse_flag(F.col("host_is_superhost")),
        "response_rate": parse_percent(F.col("host_response_rate")),
        "acceptance_rate": parse_percent(F.col("host_acceptance_rate")),
        DOWNLOAD_ID_COLUMN: F.col(DOWNLOAD_ID_COLUMN),
    }
    cleaned = cleaning.clean(
        deduplicated.withColumns(extra_columns), keep=["snapshot_date", *extra_columns]
    )
    base_columns = [name for name in cleaned.columns if name not in extra_columns]
    return cleaned.withColumn(
        "reviews_per_month", null_if_not_finite(F.col("reviews_per_month"))
    ).select(*base_columns, *extra_columns)


def latest_listings(listings: DataFrame) -> DataFrame:
    """Return each listing's row from the latest snapshot that contains it."""
    return latest_row_per_group(listings, ["listing_id"], ["snapshot_date"])


def publish_listings(listings: DataFrame, root: str) -> VersionedTable:
    """Overwrite the snapshot partitions present in the raw rows and quarantine invalid rows.

    A single range repartition serves both the deduplication and the write.
    """
    spark = listings.sparkSession
    table = silver_table(spark, root, "listings")
    quarantine_table = rejected_rows_table(spark, root, "listings")
    snapshots = table.partitions_of(with_snapshot_date(listings))
    rejected_rows = (
        cleaning.rejected(filter_dated_rows(listings))
        .unionByName(undated(listings))
        .distinct()
    )
    refined = refine_listings(
        filter_dated_rows(listings).repartitionByRange("snapshot_date", "id")
    )
    run_concurrently(
        spark,
        lambda: replace(table, rebalance=False).replace_partitions(refined, snapshots),
        lambda: quarantine_table.replace_partitions(rejected_rows, snapshots),
    )
    return table


def silver_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot: date | None = None,
) -> DataFrame:
    """Build the silver listings table, or rebuild only the given snapshot."""
    root = resolve_output_dir(spark, output_dir)
    if snapshot:
        listings = filter_by_snapshots(
            read_raw(spark, data_dir, "listings"), [str(snapshot)]
        )
        table = publish_listings(listings, root)
    else:
        table = publish_source(spark, data_dir, "listings", root, publish_listings)
    return table.read().drop(DOWNLOAD_ID_COLUMN)
