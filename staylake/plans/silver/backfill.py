"""Backfill published snapshots with late-arriving records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.dates import utc_date
from staylake.plans.silver.listings import KEY, refine_listings
from staylake.plans.silver.snapshots import filter_dated_rows
from staylake.plans.silver.storage import silver_table
from staylake.session import resolve_output_dir
from staylake.sources.tables import read_raw
from staylake.sources.versioned import VersionedTable

# A snapshot is published this many days after 00:00 UTC on its snapshot date.
PUBLICATION_DELAY_DAYS = 3


def is_late() -> Column:
    """Return whether a dated raw record was scraped after its snapshot was published."""
    return (
        F.datediff(utc_date("last_scraped"), "snapshot_date") >= PUBLICATION_DELAY_DAYS
    )


def merge_late_readings(table: VersionedTable, late_records: DataFrame) -> None:
    """Upsert late raw records, deleting published rows whose replacement fails cleaning.

    A late record is newer than any on-time record, so it always takes precedence. Pass all late
    records received so far for the affected listings. Snapshot partitions without late records
    are not rewritten.
    """
    late_records = filter_dated_rows(late_records)
    if partitions := table.partitions_of(late_records):
        late_keys = late_records.select("snapshot_date", "id").toDF(*KEY).distinct()
        unchanged = table.read(partitions).join(late_keys, KEY, "anti")
        table.replace_partitions(
            unchanged.unionByName(refine_listings(late_records)), partitions
        )


def backfill_report(
    before: DataFrame, after: DataFrame, raw_records: DataFrame
) -> DataFrame:
    """Count row changes between two table versions for each snapshot in the dated raw records."""
    was_present = F.isnotnull("before")
    is_present = F.isnotnull("after")
    return (
        raw_records.groupBy("snapshot_date", F.col("id").alias("listing_id"))
        .agg(F.bool_or(is_late()).alias("has_late_reading"))
        .join(before.select(*KEY, F.lit(True).alias("before")), KEY, "left")
        .join(after.select(*KEY, F.lit(True).alias("after")), KEY, "left")
        .groupBy("snapshot_date")
        .agg(
            F.count_if(was_present).alias("rows_before"),
            F.count_if(~was_present & is_present).alias("inserted"),
            F.count_if(was_present & is_present & F.col("has_late_reading")).alias(
                "replaced"
            ),
            F.count_if(was_present & ~is_present).alias("deleted"),
            F.count_if(is_present).alias("rows_after"),
        )
    )


def backfill_late_scrapes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving records into the silver listings table and report changes per snapshot.

    If the table does not exist yet, it is first created from the on-time records.
    """
    table = silver_table(spark, resolve_output_dir(spark, output_dir), "listings")
    raw_records = filter_dated_rows(read_raw(spark, data_dir, "listings"))
    if not table.exists():
        table.overwrite(refine_listings(raw_records.where(~is_late())))
    before = table.read()
    merge_late_readings(table, raw_records.where(is_late()))
    return backfill_report(before, table.read(), raw_records)
