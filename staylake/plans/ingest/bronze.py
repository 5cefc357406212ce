"""Build the bronze listings table from the source columns of each listing file, kept as strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staylake.plans.ingest.downloads import (
    select_best_downloads,
    filter_downloads_by_table,
    listing_outcome,
    missing_columns,
)
from staylake.plans.silver.cleaning import SOURCE_TYPES
from staylake.session import resolve_output_dir, run_concurrently
from staylake.sources.archives import land_files, read_columns
from staylake.sources.reports import write_report
from staylake.sources.tables import read_raw, write_table


def listing_records(
    files: DataFrame, folder: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Read records from the landed listing files that have all required source columns."""
    loadable_files = files.where(listing_outcome() == "loaded")
    return read_columns(
        loadable_files, folder, [*SOURCE_TYPES, *optional], "url", "snapshot_date"
    )


def load_listing_files(downloads: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Land the usable listing files, report the skipped ones and return the loaded records."""
    landing_dir = f"{root}/landing/listings"
    is_loaded = listing_outcome() == "loaded"
    skipped_files = files.where(~is_loaded).select(
        "url", "file_id", "status", missing_columns().alias("missing_columns")
    )
    run_concurrently(
        files.sparkSession,
        lambda: land_files(downloads, files.where(is_loaded), landing_dir),
        lambda: write_report(skipped_files, root, "skipped_listing_files"),
    )
    return listing_records(files, landing_dir).drop("file_id", "record_order")


def read_archive_listings(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Read records from all usable listing files in the downloads table."""
    downloads = filter_downloads_by_table(
        read_raw(spark, data_dir, "archive_files"), "listings"
    )
    return load_listing_files(downloads, select_best_downloads(downloads), root)


def bronze_archive_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the compressed listing files into one bronze table, partitioned by snapshot date."""
    root = resolve_output_dir(spark, output_dir)
    records = read_archive_listings(spark, data_dir, root)
    return write_table(records, f"{root}/bronze/archive_listings", "snapshot_date")
