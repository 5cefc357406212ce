"""Track listings across snapshots: current state, SCD Type 2 history and change feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.operators.checkpoints import materialize, materialize_and_measure
from staylake.plans.lake import Lake
from staylake.plans.silver.snapshots import with_adjacent_snapshots
from staylake.plans.silver.storage import silver_table
from staylake.session import resolve_output_dir
from staylake.sources.versioned import NULL_PARTITION, VersionedTable

CURRENT_COLUMNS = (
    "host_id",
    "district",
    "property_subtype",
    "price",
    "minimum_nights",
    "rating_score",
)
VERSIONED_COLUMNS = ("host_id", "price", "minimum_nights", "property_type")
CHANGE_TRACKING_COLUMNS = (
    "amenities",
    "host_id",
    "minimum_nights",
    "price",
    "rating_score",
)


def merge_into_current(table: VersionedTable, listings: DataFrame) -> None:
    """Upsert silver snapshots into the current listings table.

    The table stores the snapshot dates of each listing, so a late-arriving snapshot increases the
    count without overwriting values, and replaying a snapshot is a no-op. If the latest snapshot
    is redelivered with corrections, they replace the stored values.
    """
    observations = listings.select(
        "listing_id",
        F.array("snapshot_date").alias("seen_on"),
        F.col("snapshot_date").alias("last_seen"),
        F.lit(True).alias("is_incoming"),
        *CURRENT_COLUMNS,
    )
    table.upsert(observations, _merge_observations)


def _merge_observations(sightings: DataFrame) -> DataFrame:
    recency = F.struct("last_seen", "is_incoming")
    return sightings.groupBy("listing_id").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("seen_on")))).alias(
            "seen_on"
        ),
        F.max("last_seen").alias("last_seen"),
        *(F.max_by(name, recency).alias(name) for name in CURRENT_COLUMNS),
    )


def current_listings(table: VersionedTable) -> DataFrame:
    """Return every listing ever seen, flagged as active if it is in the latest snapshot."""
    listings = table.read()
    return listings.select(
        "listing_id",
        F.array_min("seen_on").alias("first_seen"),
        "last_seen",
        F.size("seen_on").alias("snapshots"),
        *CURRENT_COLUMNS,
        (F.col("last_seen") == listings.agg(F.max("last_seen")).scalar()).alias(
            "is_active"
        ),
    )


def upsert_current_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the table that holds the current state of every listing.

    The latest snapshot is merged first so that readers get current values early. All snapshots,
    including the latest, are then backfilled.
    """
    table = silver_table(
        spark, resolve_output_dir(spark, output_dir), "current_listings"
    )
    listings, is_latest = _with_latest_snapshot_predicate(
        Lake(spark, data_dir).listings(), CURRENT_COLUMNS
    )
    merge_into_current(table, listings.where(is_latest))
    merge_into_current(table, listings)
    return current_listings(table)


def build_history(listings: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one row per listing version, with its validity dates."""
    return _assign_versions(_to_version_candidates(listings))


def update_history(table: VersionedTable, listings: DataFrame) -> None:
    """Sync the history with all silver snapshots, including new, late-arriving and corrected ones.

    History is recomputed from the earliest snapshot that changed since the last run. The table is
    partitioned by ``valid_to``, so versions closed before that are neither read nor rewritten.
    """
    candidates = _to_version_candidates(listings)
    checksum = F.hex(
        F.bit_xor(F.xxhash64(F.to_json(F.struct("listing_id", *VERSIONED_COLUMNS))))
    )
    checksums = dict(
        candidates.groupBy(F.col("valid_from").cast("string")).agg(checksum).collect()
    )
    changed_snapshots = table.behind("silver", checksums)
    if not changed_snapshots and table.exists():
        return

    start_date = min(changed_snapshots, default=None)
    needs_recompute = F.col("valid_from") >= F.lit(start_date).cast("date")
    candidates = candidates.where(needs_recompute)
    affected_partitions = [
        valid_to
        for valid_to in table.partitions()
        if valid_to == NULL_PARTITION or valid_to >= start_date
    ]
    if affected_partitions:
        candidates = candidates.unionByName(
            table.read(affected_partitions)
            .where(~needs_recompute)
            .select(*candidates.columns)
        )
    table.replace_partitions(_assign_versions(candidates), affected_partitions)
    table.caught_up("silver", checksums)


def _to_version_candidates(listings: DataFrame) -> DataFrame:
    return listings.select(
        "listing_id",
        F.lit(None).cast("int").alias("version"),
        F.col("snapshot_date").alias("valid_from"),
        *VERSIONED_COLUMNS,
    )


def _assign_versions(candidates: DataFrame) -> DataFrame:
    """Start a version at each value change, numbering from the listing's open version, if any."""
    listing_window = Window.partitionBy("listing_id").orderBy("valid_from")
    values = F.struct(*VERSIONED_COLUMNS)
    valid_to = F.lead("valid_from").over(listing_window)
    version_offset = F.coalesce(F.first("version").over(listing_window) - 1, F.lit(0))
    return (
        candidates.withColumn(
            "unchanged", values.eqNullSafe(F.lag(values).over(listing_window))
        )
        .where(~F.col("unchanged"))
        .select(
            "listing_id",
            (version_offset + F.row_number().over(listing_window)).alias("version"),
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            *VERSIONED_COLUMNS,
        )
    )


def listing_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each listing's host, price, minimum stay and type.

    A new table is first loaded with the earlier snapshots. The latest is then merged in, closing
    the versions it supersedes.
    """
    table = silver_table(
        spark, resolve_output_dir(spark, output_dir), "listing_history"
    )
    listings, is_latest = _with_latest_snapshot_predicate(
        Lake(spark, data_dir).listings(), VERSIONED_COLUMNS
    )
    if not table.exists():
        update_history(table, listings.where(~is_latest))
    update_history(table, listings)
    return table.read()


def _with_latest_snapshot_predicate(
    listings: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a materialized projection of the listings and a predicate for the latest snapshot."""
    projected = listings.select("snapshot_date", "listing_id", *columns)
    projected, latest_date = materialize_and_measure(
        projected, F.max("snapshot_date").cast("string")
    )
    return projected, F.col("snapshot_date") == F.lit(latest_date).cast("date")


def diff_consecutive_snapshots(listings: DataFrame) -> DataFrame:
    """Return the listings added, removed and changed between consecutive snapshots.

    A single window per listing avoids a self-join: ``lag`` detects new and changed rows, and
    ``lead`` detects rows missing from the next snapshot.
    """
    listing_window = Window.partitionBy("listing_id").orderBy("snapshot_date")
    windowed = listings.select(
        "snapshot_date",
        "listing_id",
        *CHANGE_TRACKING_COLUMNS,
        F.lag(F.struct("snapshot_date", *CHANGE_TRACKING_COLUMNS))
        .over(listing_window)
        .alias("old"),
        F.lead("snapshot_date").over(listing_window).alias("next_seen"),
    )
    changed_columns = F.array_compact(
        F.array(
            *(
                F.when(~F.col(name).eqNullSafe(F.col(f"old.{name}")), name)
                for name in CHANGE_TRACKING_COLUMNS
            )
        )
    )

    def build_change(
        date_column: str,
        change_type: str,
        columns: Column,
        old_price: Column,
        new_price: Column,
    ) -> Column:
        return F.struct(
            F.col(date_column).alias("snapshot_date"),
            "listing_id",
            F.lit(change_type).alias("change_type"),
            columns.alias("changed_columns"),
            old_price.alias("old_price"),
            new_price.alias("new_price"),
        )

    price = F.col("price")
    null_price = F.lit(None).cast("float")
    empty_array = F.array().cast("array<string>")
    added_or_changed = F.when(
        ~F.col("old.snapshot_date").eqNullSafe(F.col("previous_snapshot")),
        build_change("snapshot_date", "added", empty_array, null_price, price),
    ).when(
        F.isnotnull("old") & (F.size("differing") > 0),
        build_change(
            "snapshot_date", "changed", F.col("differing"), F.col("old.price"), price
        ),
    )
    removed = F.when(
        ~F.col("next_seen").eqNullSafe(F.col("next_snapshot")),
        build_change("next_snapshot", "removed", empty_array, price, null_price),
    )
    compared = materialize(
        windowed.select(
            "snapshot_date",
            "listing_id",
            "price",
            "next_seen",
            changed_columns.alias("differing"),
            F.col("old").dropFields("amenities").alias("old"),
        )
    )
    return (
        with_adjacent_snapshots(compared, compared)
        .select(F.inline(F.array(added_or_changed, removed)))
        .where(F.isnotnull("change_type"))
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the change feed between consecutive snapshots."""
    return diff_consecutive_snapshots(Lake(spark, data_dir).listings())
