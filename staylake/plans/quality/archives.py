"""Profile the four downloaded CSV tables: row counts, inferred column types and previews."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.functions import file_names
from staylake.functions.dates import parse_date
from staylake.functions.numbers import is_plain_decimal, is_plain_integer
from staylake.functions.text import first_matching_label
from staylake.operators.checkpoints import materialize
from staylake.operators.ranking import top_n_per_group
from staylake.plans.ingest.downloads import (
    select_best_downloads,
    filter_downloads_by_table,
    is_valid_download,
)
from staylake.session import resolve_output_dir, run_concurrently
from staylake.sources.archives import (
    cells_by_name,
    land_files,
    filter_downloads_by_id,
    read_records,
)
from staylake.sources.reports import write_report
from staylake.sources.tables import read_raw

PREVIEW_ROWS = 3

# Bit flags for the types a value parses as; a column's mask is the bitwise AND over its values.
FITS_INTEGER, FITS_DECIMAL, FITS_DATE = 1, 2, 4


def select_table_files(downloads: DataFrame) -> DataFrame:
    """Return the valid files of the four tables, with a ``table_name`` column added."""
    files = select_best_downloads(
        filter_downloads_by_table(downloads, *file_names.SNAPSHOT_TABLES)
    ).where(is_valid_download())
    return files.withColumn("table_name", file_names.table_name(F.col("url")))


def select_first_files(downloads: DataFrame, count: int) -> DataFrame:
    """Return a subset of valid files that includes each table's first ``count`` non-empty files.

    Only the URLs of each table's first few downloads are unpacked by ``select_table_files``.
    The limit is increased if they yield too few files.
    """
    file_index = filter_downloads_by_table(
        downloads, *file_names.SNAPSHOT_TABLES
    ).select("file_id", "url", file_names.table_name(F.col("url")).alias("table_name"))
    limit = 4 * count + 1
    while True:
        candidates = materialize(
            top_n_per_group(file_index, ["table_name"], ["file_id"], limit)
        )
        attempts = filter_downloads_by_id(
            downloads, file_index.join(candidates, "url", "semi")
        )
        files = select_table_files(attempts).join(candidates, "file_id", "semi")
        satisfied_tables = (
            files.where("has_records")
            .groupBy("table_name")
            .count()
            .where(f"count >= {count}")
        )
        if (
            candidates.where(F.col("position") == limit)
            .join(satisfied_tables, "table_name", "anti")
            .isEmpty()
        ):
            return files
        limit *= 8


def infer_column_types(downloads: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Infer each column's narrowest compatible type and add its table's file and row counts.

    Values are pre-aggregated to one row per file and position before the join to column names.
    """
    landing_dir = f"{root}/landing/tables"
    land_files(downloads, files, landing_dir)
    cell = F.col("cell")
    type_mask = (
        F.when(is_plain_integer(cell), FITS_INTEGER | FITS_DECIMAL)
        .when(is_plain_decimal(cell), FITS_DECIMAL)
        .when(parse_date(cell).isNotNull(), FITS_DATE)
        .when(cell.isNotNull(), 0)
    )
    position_stats = materialize(
        read_records(files, landing_dir)
        .select("file_id", F.posexplode("cells").alias("position", "cell"))
        .groupBy("file_id", "position")
        .agg(F.bit_and(type_mask).alias("fits"), F.count("*").alias("records"))
    )
    table_sizes = (
        files.join(position_stats.where(F.col("position") == 0), "file_id", "left")
        .groupBy("table_name")
        .agg(
            F.count("*").alias("files"),
            F.coalesce(F.sum("records"), F.lit(0)).alias("row_count"),
        )
    )
    type_flags = {"integer": FITS_INTEGER, "decimal": FITS_DECIMAL, "date": FITS_DATE}
    type_checks = {
        name: F.bit_and("fits").bitwiseAND(bit) > 0 for name, bit in type_flags.items()
    }
    return (
        files.select("*", F.posexplode("header").alias("position", "column_name"))
        .where(
            F.array_position("header", F.col("column_name")) == F.col("position") + 1
        )
        .join(position_stats, ["file_id", "position"], "left")
        .groupBy("table_name", "column_name")
        .agg(first_matching_label(type_checks, "string").alias("inferred_type"))
        .join(table_sizes, "table_name")
    )


def count_columns_by_type(column_types: DataFrame) -> DataFrame:
    """Count columns per table and inferred type, alongside file, row and column totals."""
    column_count = F.sum("count").over(Window.partitionBy("table_name"))
    return (
        column_types.groupBy("table_name", "inferred_type", "files", "row_count")
        .count()
        .select(
            "table_name",
            "inferred_type",
            F.col("count").cast("int").alias("columns_of_type"),
            "files",
            "row_count",
            column_count.cast("int").alias("column_count"),
        )
    )


def preview_tables(
    downloads: DataFrame, files: DataFrame, root: str, rows: int
) -> DataFrame:
    """Return the cells of each table's first ``rows`` records, ranked by file ID, then content.

    These records must be in the table's first ``rows`` non-empty files, so only those are read.
    """
    landing_dir = f"{root}/landing/preview"
    first_files = materialize(
        top_n_per_group(files.where("has_records"), ["table_name"], ["file_id"], rows)
    )
    land_files(filter_downloads_by_id(downloads, first_files), first_files, landing_dir)
    records = read_records(first_files, landing_dir, "table_name", "header")
    return top_n_per_group(records, ["table_name"], ["file_id", "cells"], rows).select(
        "table_name",
        "position",
        F.explode(cells_by_name()).alias("column_name", "cell"),
    )


def profile_archive_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Load the four CSV tables, infer their schemas and count each table's columns by type.

    Also writes the inferred column types and a preview of each table as reports.
    """
    root = resolve_output_dir(spark, output_dir)
    downloads = read_raw(spark, data_dir, "archive_files")
    files = select_table_files(downloads)
    column_types, _ = run_concurrently(
        spark,
        lambda: write_report(
            infer_column_types(downloads, files, root), root, "archive_columns"
        ),
        lambda: write_report(
            preview_tables(downloads, files, root, rows), root, "archive_preview"
        ),
    )
    return count_columns_by_type(column_types)


def archive_column_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every column of the four CSV tables with its narrowest compatible type."""
    downloads = read_raw(spark, data_dir, "archive_files")
    column_types = infer_column_types(
        downloads, select_table_files(downloads), resolve_output_dir(spark, output_dir)
    )
    return column_types.select("table_name", "column_name", "inferred_type")


def preview_archive_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Preview the first raw records of each of the four CSV tables, one row per cell."""
    root = resolve_output_dir(spark, output_dir)
    downloads = read_raw(spark, data_dir, "archive_files")
    return preview_tables(downloads, select_first_files(downloads, rows), root, rows)
