"""Extract records from downloads whose binary payloads are gzipped CSV files.

Payloads are read twice: once to validate them and collect file metadata, and once to land the
selected files on shared storage for Spark's native CSV reader. They are never shuffled as long as
the file list is small enough to broadcast.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from staylake.functions import file_names
from staylake.functions.text import first_matching_label
from staylake.operators.checkpoints import materialize_and_measure
from staylake.operators.joins import skew_aware_join
from staylake.sources.csv_files import read_cells
from staylake.sources.filesystem import Folder
from staylake.sources.payloads import CONTENT_TYPE, inspect_batches, save_batches

# File systems limit file name length; the file ID suffix keeps truncated names unique.
MAX_NAME_LENGTH = 180
FOLDERS_PER_SNAPSHOT = 8

# A deliberately low estimate, used to derive record counts from file sizes for skew handling.
BYTES_PER_RECORD = 32


def inspect_downloads(downloads_df: DataFrame) -> DataFrame:
    """Validate each download and return its ``status``, plus its size and header if "ok".

    The status is "failed" unless the download has HTTP status 200 and a payload, and "corrupt"
    unless the entire payload is valid gzip.
    """
    is_delivered = F.col("http_status").eqNullSafe(200) & F.col("payload").isNotNull()
    inspected_df = downloads_df.select(
        "url",
        "file_id",
        "fetched_at",
        is_delivered.alias("delivered"),
        F.when(is_delivered, F.col("payload")).alias("payload"),
    ).mapInArrow(
        inspect_batches,
        "url string, file_id bigint, fetched_at timestamp, delivered boolean, "
        f"content {from_arrow_type(CONTENT_TYPE).simpleString()}",
    )
    status = first_matching_label(
        {"failed": ~F.col("delivered"), "corrupt": F.isnull("content")}, "ok"
    )
    return inspected_df.select(
        "url", "file_id", "fetched_at", status.alias("status"), "content.*"
    )


def deduplicate_downloads(inspected_df: DataFrame) -> DataFrame:
    """Keep the latest valid download per URL, or the latest attempt if none is valid.

    Adds the ``attempts`` count and the file's ``snapshot_date``.
    """
    metadata_cols = (
        "fetched_at",
        "file_id",
        "status",
        "csv_bytes",
        "header",
        "has_records",
    )
    return (
        inspected_df.groupBy("url")
        .agg(
            F.max(F.struct(F.col("status") == "ok", *metadata_cols)).alias("chosen"),
            F.count("*").alias("attempts"),
        )
        .select(
            "url",
            *(f"chosen.{name}" for name in metadata_cols),
            "attempts",
            file_names.parse_snapshot_date(F.col("url")).alias("snapshot_date"),
        )
    )


def filter_downloads_by_id(
    downloads_df: DataFrame, file_ids_df: DataFrame
) -> DataFrame:
    """Filter downloads to the given file IDs, reading as few payloads as possible.

    The ID range is pushed down to the scan. If there are no IDs, the scan is skipped.
    """
    file_ids_df, (min_id, max_id) = materialize_and_measure(
        file_ids_df.select("file_id"), F.array(F.min("file_id"), F.max("file_id"))
    )
    if min_id is None:
        return downloads_df.limit(0)
    in_range_df = downloads_df.where(F.col("file_id").between(min_id, max_id))
    return skew_aware_join(in_range_df, file_ids_df, ["file_id"], "semi")


def land_files(
    downloads_df: DataFrame, files: DataFrame, landing_dir: str, unpack: bool = False
) -> None:
    """Write the downloads whose IDs are in ``files`` to ``landing_dir``, with date-prefixed names.

    Names end with the file ID because different URLs can map to the same name. Each snapshot has
    its own subdirectories, and landing a file again overwrites the previous copy.
    """
    target = Folder(downloads_df.sparkSession, landing_dir)
    target.create()
    selected_df = skew_aware_join(
        downloads_df, files.select("file_id"), ["file_id"], "semi"
    )
    snapshot = F.coalesce(
        file_names.parse_snapshot_date(F.col("url")).cast("string"), F.lit("undated")
    )
    shard = F.pmod(F.xxhash64("file_id"), F.lit(FOLDERS_PER_SNAPSHOT))
    relative_path = F.concat_ws("/", snapshot, shard, _landing_file_name(unpack))
    payloads_df = selected_df.select(relative_path.alias("source_file"), "payload")
    save = partial(save_batches, folder_uri=target.uri(), unpack=unpack)
    payloads_df.mapInArrow(save, "source_file string").write.format("noop").mode(
        "append"
    ).save()


def read_records(
    files: DataFrame, landing_dir: str, *file_columns: Column | str
) -> DataFrame:
    """Read the landed ``files`` as one row per record, with string ``cells`` and ``file_columns``.

    Cells follow each file's header order and are null-padded to the widest header.
    ``record_order`` increases monotonically within a file. Other files in the directory, such as
    superseded downloads, are excluded. Each file is parsed once.
    """
    max_columns = files.agg(F.max(F.size("header"))).first()[0] or 1
    file_id = F.regexp_extract("source_file", r"\.(-?\d+)\.csv(?:\.gz)?$", 1).try_cast(
        "bigint"
    )
    cells_df = read_cells(files.sparkSession, landing_dir, max_columns).select(
        file_id.alias("file_id"),
        "cells",
        F.monotonically_increasing_id().alias("record_order"),
    )
    key_sizes_df = files.select(
        "file_id", (F.col("csv_bytes") / BYTES_PER_RECORD).alias("count")
    )
    return skew_aware_join(
        cells_df,
        files.select("file_id", *file_columns),
        ["file_id"],
        key_sizes=key_sizes_df,
    )


def read_columns(
    files: DataFrame, landing_dir: str, column_names: Sequence[str], *file_columns: str
) -> DataFrame:
    """Read the named CSV columns, along with ``file_id``, ``record_order`` and ``file_columns``.

    Columns and their order vary between files, so positions are resolved from each file's header.
    Columns missing from a file are null.
    """
    positions = F.transform(
        F.lit(list(column_names)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    records_df = read_records(
        files, landing_dir, *file_columns, positions.alias("positions")
    )
    cells = (
        F.get("cells", F.get("positions", i)).alias(name)
        for i, name in enumerate(column_names)
    )
    return records_df.select("file_id", "record_order", *file_columns, *cells)


def cells_by_name() -> Column:
    """Map ``header`` names to cell values, using the first occurrence of a duplicate name."""

    def build_entry(name: Column) -> Column:
        return F.struct(
            name, F.element_at("cells", F.array_position("header", name).cast("int"))
        )

    return F.map_from_entries(
        F.transform(F.array_distinct(F.array_compact("header")), build_entry)
    )


def _landing_file_name(unpack: bool) -> Column:
    """Build a sanitized file name with no path or glob metacharacters or hidden-file prefix."""
    stem = F.regexp_replace(file_names.unpacked_name(F.col("url")), r"\.csv$", "")
    safe_stem = F.regexp_replace(stem, r"^_|[^A-Za-z0-9_-]", "-").substr(
        1, MAX_NAME_LENGTH
    )
    return F.concat_ws(".", safe_stem, "file_id", F.lit("csv" if unpack else "csv.gz"))
