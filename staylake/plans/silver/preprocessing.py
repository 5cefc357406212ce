"""Jobs that apply the cleaning rules to the raw listings table and account for every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators.profiling import require_columns, stage_counts
from staylake.plans.silver import cleaning
from staylake.session import resolve_output_dir, run_concurrently
from staylake.sources.export import EXPORT_FILES, export_evenly
from staylake.sources.reports import write_report
from staylake.sources.tables import read_raw, write_table


def clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast, filter and categorise raw listings into the 24-column clean table.

    Also writes a report of the row count after each stage.
    """
    listings = require_columns(
        read_raw(spark, data_dir, "listings"), cleaning.SOURCE_TYPES
    )
    counts = stage_counts(listings, [], cleaning.cleaning_stages())
    write_report(counts, resolve_output_dir(spark, output_dir), "cleaning_stages")
    return cleaning.clean(listings)


def export_clean_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_files: int = EXPORT_FILES,
    num_runs: int = 2,
) -> DataFrame:
    """Export the clean table as evenly sized Parquet files and return statistics on the output.

    By default the export runs twice, so the statistics also show that a rerun overwrites the
    earlier files instead of appending. Pass ``num_runs=1`` once the storage is verified.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/export/clean_listings"
    listings = cleaning.clean(read_raw(spark, data_dir, "listings"))
    for _ in range(num_runs):
        exported = export_evenly(listings, path, num_files)
    return exported.agg(
        F.count("*").alias("total_records"),
        F.count_distinct("listing_id").alias("listings"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("price_total"),
        F.floor(F.count("*") / num_files).alias("records_per_partition"),
        F.count_distinct("_metadata.file_name").cast("int").alias("data_files"),
    )


def quarantine_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw rows into clean and quarantine tables, and return rejected rows with reasons."""
    root = resolve_output_dir(spark, output_dir)
    listings = read_raw(spark, data_dir, "listings")
    rejected_rows, _ = run_concurrently(
        spark,
        lambda: write_table(cleaning.rejected(listings), f"{root}/quarantine/listings"),
        lambda: write_table(cleaning.clean(listings), f"{root}/clean/listings"),
    )
    return rejected_rows.select(
        "id",
        "source_file",
        "last_scraped",
        "price",
        "neighbourhood_group_cleansed",
        "reason",
    )


def listing_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass each cleaning stage, per snapshot file."""
    listings = read_raw(spark, data_dir, "listings")
    return stage_counts(listings, ["source_file"], cleaning.cleaning_stages())


def categorize_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw property type with its three labels and row count."""
    listings = read_raw(spark, data_dir, "listings")
    type_counts = listings.groupBy("property_type").agg(
        F.count("*").alias("listing_rows")
    )
    labelled = cleaning.with_property_labels(type_counts)
    return labelled.select("property_type", *cleaning.PROPERTY_LABELS, "listing_rows")
