"""Validate and deduplicate downloads, and decompress them into the raw layer."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions import file_names
from staylake.functions.text import first_matching_label
from staylake.operators.checkpoints import materialize_and_measure
from staylake.plans.silver.cleaning import SOURCE_TYPES
from staylake.session import resolve_output_dir
from staylake.sources.archives import (
    deduplicate_downloads,
    inspect_downloads,
    land_files,
)
from staylake.sources.tables import read_raw

log = logging.getLogger(__name__)


def filter_downloads_by_table(downloads: DataFrame, *table_names: str) -> DataFrame:
    """Filter downloads or selected files to those belonging to the given snapshot tables."""
    return downloads.where(file_names.table_name(F.col("url")).isin(*table_names))


def select_best_downloads(downloads: DataFrame) -> DataFrame:
    """Inspect each download once and return metadata for the best one per URL.

    Logs a warning if any URL has no valid download.
    """
    files, invalid_count = materialize_and_measure(
        deduplicate_downloads(inspect_downloads(downloads)),
        F.count_if(~is_valid_download()),
    )
    if invalid_count:
        log.warning("Skipping %d files that have no good download", invalid_count)
    return files


def is_valid_download() -> Column:
    """Return whether a file was downloaded successfully and can be decompressed."""
    return F.col("status") == "ok"


def missing_columns() -> Column:
    """Return the required listing columns that are missing from a file's header."""
    return F.array_except(F.lit(list(SOURCE_TYPES)), "header")


def listing_outcome() -> Column:
    """Classify a listing file as "unusable", "rejected" (missing columns) or "loaded"."""
    has_missing_columns = F.size(missing_columns()) > 0
    return first_matching_label(
        {"unusable": ~is_valid_download(), "rejected": has_missing_columns}, "loaded"
    )


def unpack_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompress each URL's latest valid download into the raw layer and report status per URL."""
    downloads = read_raw(spark, data_dir, "archive_files")
    files = select_best_downloads(downloads)
    csv_dir = f"{resolve_output_dir(spark, output_dir)}/raw/csv"
    land_files(downloads, files.where(is_valid_download()), csv_dir, unpack=True)
    return files.select(
        "url",
        "file_id",
        "status",
        "attempts",
        file_names.unpacked_name(F.col("url")).alias("csv_name"),
        "snapshot_date",
        "csv_bytes",
    )
