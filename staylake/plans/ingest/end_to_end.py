"""End-to-end pipeline from snapshot files to the cleaned listings export."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staylake.city import LINK_PREFIX
from staylake.operators.checkpoints import materialize_and_measure
from staylake.plans.ingest.bronze import load_listing_files
from staylake.plans.ingest.downloads import filter_downloads_by_table, listing_outcome
from staylake.plans.ingest.links import extract_archive_links
from staylake.plans.quality.casts import require_castable
from staylake.plans.silver import cleaning
from staylake.session import resolve_output_dir
from staylake.sources.archives import deduplicate_downloads, inspect_downloads
from staylake.sources.csv_files import read_csv, with_source_file
from staylake.sources.reports import write_report
from staylake.sources.tables import read_raw, write_table

log = logging.getLogger(__name__)


def ingest_listing_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    prefix: str = LINK_PREFIX,
) -> DataFrame:
    """Load the listing files linked from the index pages, clean them and export the table.

    Failed or corrupt downloads and files missing a source column are skipped and reported. If no
    file is usable, the previous export is left unchanged and the result is empty. In strict mode,
    a value that cannot be cast fails the job; otherwise it becomes null.
    """
    root = resolve_output_dir(spark, output_dir)
    downloads = filter_downloads_by_table(
        read_raw(spark, data_dir, "archive_files"), "listings"
    )
    links = extract_archive_links(
        read_raw(spark, data_dir, "index_pages"), prefix
    ).toDF("url")
    linked_files, usable_count = materialize_and_measure(
        deduplicate_downloads(inspect_downloads(downloads)).join(links, "url", "semi"),
        F.count_if(listing_outcome() == "loaded"),
    )
    records = load_listing_files(downloads, linked_files, root)
    if not usable_count:
        log.warning("No usable listing file is linked; the export stays as it is")
        return cleaning.clean(records.limit(0), keep=["url", "snapshot_date"])
    return _clean_and_export(records, "url", root, "archive_listings", strict)


def ingest_listing_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    pattern: str = "*listings*.csv*",
) -> DataFrame:
    """Clean and export a directory of plain or gzipped listing CSVs that share one schema."""
    records = with_source_file(read_csv(spark, f"{data_dir}/{pattern}"))
    root = resolve_output_dir(spark, output_dir)
    return _clean_and_export(records, "source_file", root, "csv_listings", strict)


def _clean_and_export(
    records: DataFrame, lineage_column: str, root: str, table_name: str, strict: bool
) -> DataFrame:
    """Clean and write records partitioned by snapshot, scaling write parallelism to data size."""
    metadata_columns = [lineage_column, "snapshot_date"]
    observation = Observation()
    records = cleaning.select_source_columns(records, metadata_columns)
    if strict:
        require_castable(records)
    typed = cleaning.enforce_types(records).observe(
        observation, F.count(F.lit(1)).alias("rows")
    )
    exported = write_table(
        cleaning.clean(typed, metadata_columns),
        f"{root}/export/{table_name}",
        "snapshot_date",
    )
    # Spark discards observed metrics when a stage outputs no rows, so fall back to a count.
    rows_loaded = records.count() if exported.isEmpty() else observation.get["rows"]
    counts = exported.agg(
        F.lit(rows_loaded).cast("bigint").alias("rows_loaded"),
        F.count("*").alias("rows_exported"),
    )
    write_report(counts, root, f"{table_name}_counts")
    return exported
