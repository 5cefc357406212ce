"""Convert downloaded snapshots into typed raw tables that the reports can run on."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions import file_names
from staylake.functions.dates import parse_date, parse_instant, utc_midnight
from staylake.functions.numbers import parse_number
from staylake.operators.checkpoints import materialize
from staylake.operators.ranking import first_row_per_group
from staylake.plans.ingest.downloads import (
    select_best_downloads,
    filter_downloads_by_table,
    is_valid_download,
    listing_outcome,
)
from staylake.plans.silver.downloaded import count_non_null
from staylake.plans.silver.neighbourhoods import silver_neighbourhoods
from staylake.plans.silver.storage import SOURCES, set_aside
from staylake.session import resolve_output_dir, run_concurrently
from staylake.sources.archives import land_files, read_columns
from staylake.sources.tables import (
    inherit_tables,
    raw_path,
    raw_schema,
    read_raw,
    write_table,
)

# Key columns of each raw table. The silver jobs assume that rows with the same key are identical.
RAW_KEYS = {
    "listings": ["id", "source_file", "last_scraped"],
    "calendar": ["listing_id", "source_file", "stay_date"],
    "reviews": ["review_id", "source_file"],
}


def read_archived_rows(downloads: DataFrame, table_name: str, root: str) -> DataFrame:
    """Read one snapshot table's usable files, cast them to its raw schema and deduplicate.

    Values that cannot be cast become null. For each key, the record with the most non-null values
    is kept, with ties broken by sorting on all columns. Superseded records and records with a
    null key are quarantined.
    """
    downloads = filter_downloads_by_table(downloads, table_name)
    key_columns = RAW_KEYS[table_name]
    is_usable = (
        listing_outcome() == "loaded"
        if table_name == "listings"
        else is_valid_download()
    )
    files = select_best_downloads(downloads).where(is_usable)
    landing_dir = f"{root}/landing/{table_name}"
    land_files(downloads, files, landing_dir)

    schema = raw_schema(SOURCES[table_name])
    records = read_columns(files, landing_dir, schema.names, "url", "fetched_at")
    typed = materialize(
        records.withColumn(
            "source_file", file_names.unpacked_name(F.col("url"))
        ).select(
            *(
                _cast_column(field.name, field.dataType.simpleString()).alias(
                    field.name
                )
                for field in schema
            )
        )
    )
    has_null_key = F.greatest(*map(F.isnull, key_columns))
    order_by = [F.desc(count_non_null(schema.names)), *schema.names]
    deduplicated = materialize(
        first_row_per_group(typed.where(~has_null_key), key_columns, order_by)
    )
    reason = F.when(has_null_key, "no_key").otherwise("superseded")
    set_aside(
        typed.subtract(deduplicated).withColumn("reason", reason),
        root,
        f"archived_{table_name}",
    )
    return deduplicated


def load_archived_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the downloaded snapshots as typed raw tables and return row counts per snapshot.

    The tables are written to the ``archived`` directory, which other jobs can use as their data
    directory. Its neighbourhoods come from the snapshots; places and weather are inherited from
    ``data_dir``.
    """
    root = resolve_output_dir(spark, output_dir)
    downloads = read_raw(spark, data_dir, "archive_files")

    def load_table(table_name: str) -> DataFrame:
        path = raw_path(f"{root}/archived", SOURCES[table_name])
        return write_table(
            read_archived_rows(downloads, table_name, root), path
        ).select(
            F.lit(table_name).alias("table_name"),
            file_names.date_of_file("source_file").alias("snapshot_date"),
        )

    _, *tables = run_concurrently(
        spark,
        partial(silver_neighbourhoods, spark, data_dir, root),
        *(partial(load_table, table_name) for table_name in RAW_KEYS),
    )
    inherit_tables(spark, f"{root}/archived", data_dir)
    return (
        reduce(DataFrame.union, tables)
        .groupBy("table_name", "snapshot_date")
        .agg(F.count("*").alias("row_count"))
    )


def _cast_column(name: str, data_type: str) -> Column:
    """Cast a string column. Timestamps accept date-only values and fall back to ``fetched_at``."""
    column = F.col(name)
    if data_type == "string":
        return column
    if data_type == "date":
        return parse_date(column)
    if data_type == "timestamp":
        return F.coalesce(
            parse_instant(column), utc_midnight(parse_date(column)), "fetched_at"
        )
    return parse_number(column, data_type)
