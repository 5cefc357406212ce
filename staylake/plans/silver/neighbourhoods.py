"""Silver neighbourhoods table: downloaded neighbourhoods with their districts and boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.text import first_matching_label, fill_unknown
from staylake.operators.checkpoints import materialize
from staylake.operators.ranking import latest_row_per_group
from staylake.plans.ingest.downloads import (
    select_best_downloads,
    filter_downloads_by_table,
    is_valid_download,
)
from staylake.plans.silver.storage import set_aside, silver_table
from staylake.session import resolve_output_dir, run_concurrently
from staylake.sources.archives import land_files, read_columns
from staylake.sources.reports import write_report
from staylake.sources.tables import raw_path, read_raw, write_table

KEY = ["snapshot_date", "neighbourhood"]
SOURCE_COLUMNS = ["neighbourhood", "neighbourhood_group"]


def deduplicate_neighbourhoods(records: DataFrame, current: DataFrame) -> DataFrame:
    """Aggregate distinct source records into one row per snapshot and neighbourhood.

    The district is the most frequent value across files, with ties going to the first in code point
    order. The files have no boundaries, so these are joined from ``current`` by neighbourhood name.
    """
    district = F.col("neighbourhood_group")
    boundaries = current.select(
        "neighbourhood", district.alias("current_district"), "boundary"
    )
    deduplicated = (
        records.dropna(subset=KEY)
        .groupBy(*KEY)
        .agg(
            fill_unknown(F.mode(district, deterministic=True)).alias("district"),
            (~F.min(district).eqNullSafe(F.max(district))).alias("is_disputed"),
            F.count_distinct("url").alias("files"),
        )
    )
    return deduplicated.join(boundaries, "neighbourhood", "left").select(
        *deduplicated.columns, "current_district", "boundary"
    )


def silver_neighbourhoods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the downloaded neighbourhood files as one row per snapshot and neighbourhood.

    The latest row per neighbourhood is also written to the raw table under ``archived``. Invalid
    files are reported, and records without a snapshot date or name are quarantined.
    """
    root = resolve_output_dir(spark, output_dir)
    downloads = filter_downloads_by_table(
        read_raw(spark, data_dir, "archive_files"), "neighbourhoods"
    )
    files = select_best_downloads(downloads)
    landing_dir = f"{root}/landing/neighbourhoods"
    land_files(downloads, files.where(is_valid_download()), landing_dir)
    records = read_columns(
        files.where(is_valid_download()),
        landing_dir,
        SOURCE_COLUMNS,
        "url",
        "snapshot_date",
    )
    distinct_records = materialize(records.drop("record_order").distinct())

    table = silver_table(spark, root, "neighbourhoods")
    skipped_files = files.where(~is_valid_download()).select("url", "file_id", "status")
    rejection_rules = {
        "undated": F.isnull("snapshot_date"),
        "nameless": F.isnull("neighbourhood"),
    }
    rejected_rows = distinct_records.withColumn(
        "reason", first_matching_label(rejection_rules)
    ).dropna(subset="reason")
    current = read_raw(spark, data_dir, "neighbourhoods", optional=True)
    run_concurrently(
        spark,
        lambda: table.overwrite(deduplicate_neighbourhoods(distinct_records, current)),
        lambda: write_report(skipped_files, root, "skipped_neighbourhood_files"),
        lambda: set_aside(rejected_rows, root, "neighbourhoods"),
    )

    latest = latest_row_per_group(table.read(), ["neighbourhood"], ["snapshot_date"])
    raw_rows = latest.select(
        "neighbourhood", F.col("district").alias("neighbourhood_group"), "boundary"
    )
    write_table(raw_rows, raw_path(f"{root}/archived", "neighbourhoods"))
    return table.read()
