"""Silver reviews table: the latest version of each review."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.text import first_matching_label
from staylake.operators.joins import skew_aware_join
from staylake.plans.silver.snapshots import filter_dated_rows, with_snapshot_date
from staylake.plans.silver.storage import publish_source, set_aside, silver_table
from staylake.session import resolve_output_dir, run_concurrently
from staylake.sources.versioned import VersionedTable

KEY = ["review_id"]
CONTENT_COLUMNS = ("listing_id", "review_date", "reviewer_id", "review_text")


def to_review_versions(reviews: DataFrame) -> DataFrame:
    """Convert each dated raw row to a review version that spans only its own snapshot."""
    return filter_dated_rows(reviews).select(
        *KEY,
        *CONTENT_COLUMNS,
        F.col("snapshot_date").alias("first_snapshot"),
        F.col("snapshot_date").alias("last_snapshot"),
        "source_file",
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return each review's content from the latest file, with its first and last snapshot dates.

    A file holds one version of a review, so all content comes from the same row. Aggregating each
    column separately lets Spark prune the text column for queries that do not need it.
    """
    return versions.groupBy(*KEY).agg(
        *(F.max_by(name, "source_file").alias(name) for name in CONTENT_COLUMNS),
        F.min("first_snapshot").alias("first_snapshot"),
        F.max("last_snapshot").alias("last_snapshot"),
        F.max("source_file").alias("source_file"),
    )


def refine_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest version of each review.

    Incomplete reviews are kept so that a late-arriving older file cannot restore a stale version.
    """
    return newest_versions(to_review_versions(reviews))


def is_complete() -> Column:
    """Check whether a review has both a listing ID and a review date."""
    return F.isnotnull("listing_id") & F.isnotnull("review_date")


def filter_complete_reviews(versions: DataFrame) -> DataFrame:
    """Return the reviews whose latest version is complete."""
    return versions.where(is_complete()).drop("source_file")


def publish_reviews(reviews: DataFrame, root: str) -> VersionedTable:
    """Upsert raw files and quarantine invalid rows. Idempotent and order-independent.

    New reviews are appended. Only partitions that contain a redelivered review are rewritten, and
    finding them scans only the IDs. Deduplication and the write run in the same tasks, so the
    review text is shuffled once.
    """
    table = silver_table(reviews.sparkSession, root, "reviews")
    versions, affected_partitions = to_review_versions(reviews), set()
    if table.exists():
        affected_partitions = table.partitions_of(
            skew_aware_join(table.read(), versions.select(*KEY).distinct(), KEY, "semi")
        )
    reason = first_matching_label(
        {"undated": F.isnull("snapshot_date"), "incomplete": ~is_complete()}
    )
    rejected_rows = (
        with_snapshot_date(reviews).withColumn("reason", reason).dropna(subset="reason")
    )
    run_concurrently(
        reviews.sparkSession,
        lambda: replace(table, rebalance=False).upsert(
            versions, newest_versions, affected_partitions
        ),
        lambda: set_aside(rejected_rows, root, "reviews"),
    )
    return table


def silver_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge review files into the silver table, with one row per review."""
    root = resolve_output_dir(spark, output_dir)
    return filter_complete_reviews(
        publish_source(spark, data_dir, "reviews", root, publish_reviews).read()
    )
