"""Raw sources and storage locations for the silver tables and their rejected rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staylake.sources.filesystem import Folder
from staylake.sources.tables import read_raw, repartition_single_split
from staylake.sources.versioned import Stamps, VersionedTable

# Maps each silver table to its raw source table.
SOURCES = {
    "listings": "listings",
    "calendar": "listing_calendar",
    "reviews": "listing_reviews",
    "places": "poi_responses",
    "weather": "weather_responses",
}

# Repartition keys for sources that are expensive to parse relative to their size on disk.
REPARTITION_KEYS = {
    "calendar": "listing_id",
    "places": "response_id",
    "weather": "response_id",
}

# Partitioning matches how data arrives, so an incremental load rewrites only a few partitions.
PARTITION_COLUMNS = {
    "listings": "snapshot_date",
    "listing_history": "valid_to",
    "calendar": "stay_month",
    "reviews": "last_snapshot",
    "weather": "observed_month",
}


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw source of the named silver table."""
    return repartition_source(read_raw(spark, data_dir, SOURCES[name]), name)


def repartition_source(df: DataFrame, name: str) -> DataFrame:
    """Repartition an expensive-to-parse source across all cores if it has a single input split."""
    return (
        repartition_single_split(df, REPARTITION_KEYS[name])
        if name in REPARTITION_KEYS
        else df
    )


def raw_stamps(spark: SparkSession, data_dir: str, name: str) -> Stamps:
    """Return the raw source's fingerprint by file name, or ``{}`` if it is not in ``data_dir``."""
    folder = Folder(spark, data_dir)
    file_name = f"{SOURCES[name]}.parquet"
    return {file_name: folder.stamp(file_name)} if folder.has(file_name) else {}


def publish_source(
    spark: SparkSession,
    data_dir: str,
    name: str,
    root: str,
    publish: Callable[[DataFrame, str], VersionedTable],
) -> VersionedTable:
    """Publish a full raw table and record its fingerprint so readers can detect new data."""
    fingerprints = raw_stamps(spark, data_dir, name)
    table = publish(read_source(spark, data_dir, name), root)
    table.caught_up("raw", fingerprints)
    return table


def silver_table(spark: SparkSession, root: str, name: str) -> VersionedTable:
    """Return the named silver table under the lake root."""
    return VersionedTable(spark, f"{root}/silver/{name}", PARTITION_COLUMNS.get(name))


def rejected_rows_table(spark: SparkSession, root: str, name: str) -> VersionedTable:
    """Return the table of raw rows rejected from a silver table, each with its ``reason``."""
    partition_by = "snapshot_date" if name == "listings" else None
    return VersionedTable(spark, f"{root}/set_aside/{name}", partition_by)


def set_aside(rejected_df: DataFrame, root: str, name: str) -> None:
    """Upsert rows into the rejected rows table, dropping exact duplicates."""
    rejected_rows_table(rejected_df.sparkSession, root, name).upsert(
        rejected_df, lambda df: df.distinct()
    )
