"""Merge downloaded listing records from bronze into the silver listings table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.numbers import parse_number
from staylake.functions.text import first_matching_label
from staylake.operators.checkpoints import materialize
from staylake.operators.ranking import first_row_per_group
from staylake.plans.ingest.scheduled import listing_loader
from staylake.plans.silver import cleaning
from staylake.plans.silver.listings import DOWNLOAD_ID_COLUMN, KEY, to_silver_rows
from staylake.plans.silver.storage import silver_table
from staylake.sources.tables import raw_schema
from staylake.sources.versioned import Stamps, VersionedTable

RECORD_KEY = ["snapshot_date", "id"]


def count_non_null(columns: Iterable[str]) -> Column:
    """Count the non-null columns in a row, to rank duplicate records by completeness."""
    return F.size(F.array_remove(F.array(*map(F.isnull, columns)), True))


def unused_records_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of downloaded records excluded from silver, each with a ``reason``."""
    return VersionedTable(
        spark, f"{root}/set_aside/downloaded_listings", "snapshot_date"
    )


def snapshots_to_merge(spark: SparkSession, root: str) -> set[str]:
    """Return the snapshots whose loaded downloads are not yet reflected in the silver table."""
    return silver_table(spark, root, "listings").behind(
        "downloads", _input_stamps(spark, root)
    )


def merge_downloads(spark: SparkSession, root: str) -> None:
    """Rebuild stale snapshot partitions, leaving all others untouched.

    Records are deduplicated per listing and snapshot before cleaning, preferring the most complete
    record, then the highest file ID, then the earliest position in the file. Rows from the raw
    table take precedence over downloads. No other job may write to the table concurrently.
    """
    silver = silver_table(spark, root, "listings")
    snapshots = snapshots_to_merge(spark, root)
    if not snapshots and silver.exists():
        return
    records = cleaning.enforce_types(
        listing_loader(spark, root).table("listings").read(snapshots)
    )
    order_by = [
        F.desc(count_non_null(cleaning.SOURCE_TYPES)),
        F.desc(DOWNLOAD_ID_COLUMN),
        "record_order",
    ]
    deduplicated = materialize(
        first_row_per_group(records.dropna(subset=RECORD_KEY), RECORD_KEY, order_by)
    )

    missing_fields = (
        field
        for field in raw_schema("listings")
        if field.name not in deduplicated.columns
    )
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    availability = parse_number(F.col("availability_365"), "int")
    cleaned = to_silver_rows(
        deduplicated.withColumns({**null_columns, "availability_365": availability})
    )
    existing = silver.read(snapshots) if silver.exists() else cleaned.limit(0)
    existing_from_raw = existing.where(F.isnull(DOWNLOAD_ID_COLUMN))

    unused_records_table(spark, root).replace_partitions(
        _find_unused_records(records, deduplicated, existing_from_raw), snapshots
    )
    new_rows = cleaned.join(existing_from_raw, KEY, "anti")
    silver.replace_partitions(existing_from_raw.unionByName(new_rows), snapshots)
    silver.caught_up("downloads", _input_stamps(spark, root))


def _find_unused_records(
    records: DataFrame, deduplicated: DataFrame, existing_from_raw: DataFrame
) -> DataFrame:
    rejection_rules = {"undated": F.isnull("snapshot_date"), "no_id": F.isnull("id")}
    reason = first_matching_label(rejection_rules, "superseded")
    discarded = records.join(
        deduplicated, [DOWNLOAD_ID_COLUMN, "record_order"], "anti"
    ).withColumn("reason", reason)
    raw_keys = existing_from_raw.select(*KEY).toDF(*RECORD_KEY)
    superseded_by_raw = deduplicated.join(raw_keys, RECORD_KEY, "semi").withColumn(
        "reason", F.lit("in_raw_table")
    )
    rejected_rows = cleaning.rejected(deduplicated).join(raw_keys, RECORD_KEY, "anti")
    return discarded.unionByName(superseded_by_raw).unionByName(rejected_rows)


def _input_stamps(spark: SparkSession, root: str) -> Stamps:
    """Return snapshot fingerprints that change when bronze does or silver is rebuilt from raw."""
    silver_stamps = silver_table(spark, root, "listings").stamps()
    bronze_stamps = listing_loader(spark, root).table("listings").stamps()
    return {
        snapshot: stamp + silver_stamps.get(snapshot, "")
        for snapshot, stamp in bronze_stamps.items()
    }
