"""Streaming ingestion of downloaded snapshot files into the four bronze tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylake.functions.file_names import SNAPSHOT_TABLES, table_name
from staylake.plans.ingest.downloads import is_valid_download
from staylake.plans.ingest.loader import BronzeLoader
from staylake.session import resolve_output_dir
from staylake.sources.archives import cells_by_name, read_records
from staylake.streaming.runtime import replay_table, start_query


def streaming_loader(spark: SparkSession, root: str) -> BronzeLoader:
    """Return the stream's bronze loader. Schemas vary, so records are column-to-value maps."""
    return BronzeLoader(
        spark, f"{root}/bronze/live", SNAPSHOT_TABLES, _read_records_as_maps
    )


def start_archive_ingest(
    downloads: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start ingesting downloads. A newer valid download replaces the records for its URL."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        loader = streaming_loader(batch_df.sparkSession, root)
        loader.load(loader.unfinished(batch_df))

    writer = downloads.writeStream.foreachBatch(process_batch)
    return [
        start_query(
            downloads.sparkSession, writer, f"{root}/progress/archives", interval
        )
    ]


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream downloads into the four bronze tables and report the file loaded for each URL."""
    root = resolve_output_dir(spark, output_dir)
    replay_table(spark, data_dir, "archive_files", root, start_archive_ingest)
    loaded_files = streaming_loader(spark, root).files().where(is_valid_download())
    table_name_col = table_name(F.col("url")).alias("table_name")
    return loaded_files.select(
        "url", table_name_col, "snapshot_date", "file_id", "records"
    )


def _read_records_as_maps(files: DataFrame, folder: str) -> DataFrame:
    records = read_records(files, folder, "url", "snapshot_date", "header")
    return records.select(
        "url", "snapshot_date", "file_id", cells_by_name().alias("record")
    )
