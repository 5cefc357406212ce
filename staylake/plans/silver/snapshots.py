"""Snapshot date parsing, ordering and change detection."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.file_names import date_of_file
from staylake.sources.versioned import NULL_PARTITION, Partitions, VersionedTable


def with_snapshot_date(df: DataFrame) -> DataFrame:
    """Add ``snapshot_date``, parsed from the ``source_file`` prefix, if the column is missing."""
    if "snapshot_date" in df.columns:
        return df
    return df.withColumn("snapshot_date", date_of_file("source_file"))


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``snapshot_date``."""
    return with_snapshot_date(df).where(F.isnotnull("snapshot_date"))


def undated(df: DataFrame) -> DataFrame:
    """Return the rows with a null ``snapshot_date``, tagged with a rejection ``reason``."""
    undated_df = with_snapshot_date(df).where(F.isnull("snapshot_date"))
    return undated_df.withColumn("reason", F.lit("undated"))


def filter_by_snapshots(raw_df: DataFrame, snapshots: Partitions) -> DataFrame:
    """Filter raw rows by snapshot, using predicate pushdown unless undated rows are requested."""
    dates = sorted(set(snapshots) - {NULL_PARTITION})
    source_file = F.col("source_file")
    is_requested = F.substring("source_file", 1, 10).isin(dates)
    if NULL_PARTITION in snapshots:
        return raw_df.where(is_requested | date_of_file(source_file).isNull())
    return raw_df.where(is_requested & (source_file >= min(dates, default="")))


def load_changed_snapshots(
    table: VersionedTable,
    raw_df: DataFrame,
    load: Callable[[DataFrame, Partitions], object],
) -> None:
    """Incrementally load the snapshots whose files have changed since the last load.

    ``raw_df`` must be a file scan. Change detection reads only ``source_file`` and file metadata.
    Snapshots deleted from the raw table are retained in the target.
    """
    metadata_cols = (
        f"_metadata.{name}"
        for name in ("file_path", "file_size", "file_modification_time")
    )
    files_df = raw_df.select("source_file", *metadata_cols).distinct()
    snapshot = F.coalesce(F.col("snapshot_date").cast("string"), F.lit(NULL_PARTITION))
    fingerprint = F.hex(F.bit_xor(F.xxhash64(*files_df.columns)))
    fingerprints = dict(
        with_snapshot_date(files_df).groupBy(snapshot).agg(fingerprint).collect()
    )

    changed = table.behind("raw snapshots", fingerprints) & fingerprints.keys()
    if changed or not table.exists():
        load(
            (
                raw_df
                if changed == fingerprints.keys()
                else filter_by_snapshots(raw_df, changed)
            ),
            changed,
        )
        table.caught_up("raw snapshots", fingerprints)


def with_adjacent_snapshots(df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Add ``previous_snapshot`` and ``next_snapshot`` based on the dates in ``snapshots_df``.

    There is at most one snapshot date per calendar day, which bounds the sort and the broadcast.
    """
    date_window = Window.orderBy("snapshot_date")
    dates_df = snapshots_df.select("snapshot_date").distinct()
    adjacent_dates_df = dates_df.select(
        "snapshot_date",
        F.lag("snapshot_date").over(date_window).alias("previous_snapshot"),
        F.lead("snapshot_date").over(date_window).alias("next_snapshot"),
    )
    return df.join(F.broadcast(adjacent_dates_df), "snapshot_date", "left")
