"""Import a directory of compressed snapshot files into the downloads table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions import file_names
from staylake.operators.joins import skew_aware_join
from staylake.session import resolve_output_dir
from staylake.sources.filesystem import Folder
from staylake.sources.tables import raw_path


def read_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files named like ``2024-07-06_listings.csv.gz`` as downloads; a changed file is a new one."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{file_names.ARCHIVE_SUFFIX}"
    )
    file_name = file_names.file_name(F.col("path"))
    return files.select(
        F.xxhash64(file_name, "modificationTime").alias("file_id"),
        F.regexp_replace(file_name, r"^(\d{4}-\d\d-\d\d)_", "$1/data/").alias("url"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("content").alias("payload"),
    )


def import_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a directory's new archives to the downloads table and list all downloads."""
    path = raw_path(resolve_output_dir(spark, output_dir), "archive_files")
    downloads = read_download_folder(spark, data_dir)
    if Folder(spark, path).names():
        existing_ids = spark.read.parquet(path).select("file_id")
        downloads = skew_aware_join(downloads, existing_ids, ["file_id"], "anti")
    downloads.write.parquet(path, "append")
    return spark.read.parquet(path).select("file_id", "url", "fetched_at")
