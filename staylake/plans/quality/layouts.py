"""Detect schema drift in the downloaded listing files across snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.functions.text import first_matching_label
from staylake.plans.ingest.downloads import (
    select_best_downloads,
    filter_downloads_by_table,
    is_valid_download,
)
from staylake.plans.silver.cleaning import SOURCE_TYPES
from staylake.sources.tables import read_raw


def schema_drift(files: DataFrame) -> DataFrame:
    """Count the files containing each column per snapshot, for every column seen in any snapshot.

    The collected lists stay small, with at most one entry per snapshot date.
    """
    snapshots = files.groupBy("snapshot_date").agg(F.count("*").alias("files"))
    all_snapshots = snapshots.agg(
        F.collect_list(F.struct("snapshot_date", "files"))
    ).scalar()
    counts_by_date = F.map_from_entries(
        F.collect_list(F.struct("snapshot_date", "count"))
    )
    column_file_counts = (
        files.withColumn(
            "column_name", F.explode(F.array_distinct(F.array_compact("header")))
        )
        .groupBy("column_name", "snapshot_date")
        .count()
        .groupBy("column_name")
        .agg(counts_by_date.alias("by_date"))
    )
    files_with_column = F.coalesce(
        F.try_element_at("by_date", "snapshot_date"), F.lit(0)
    )
    is_present = files_with_column > 0
    was_present = F.lag(is_present).over(
        Window.partitionBy("column_name").orderBy("snapshot_date")
    )
    change_conditions = {
        "same": is_present == was_present,
        "added": is_present > was_present,
        "dropped": is_present < was_present,
    }
    return column_file_counts.select("*", F.inline(all_snapshots)).select(
        "snapshot_date",
        "column_name",
        "files",
        files_with_column.alias("files_with_column"),
        F.col("column_name").isin(*SOURCE_TYPES).alias("required"),
        first_matching_label(change_conditions).alias("change"),
    )


def archive_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in listing files between snapshots and flag the required columns."""
    files = select_best_downloads(
        filter_downloads_by_table(
            read_raw(spark, data_dir, "archive_files"), "listings"
        )
    )
    return schema_drift(files.where(is_valid_download() & F.isnotnull("snapshot_date")))
