"""Discover available snapshot files and track their download status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.city import LINK_PREFIX
from staylake.functions import file_names
from staylake.functions.text import first_matching_label
from staylake.session import resolve_output_dir
from staylake.sources.tables import read_raw, write_table

TRIAL_FILE_COUNT = 2


def extract_distinct_links(pages: DataFrame, prefix: str = LINK_PREFIX) -> DataFrame:
    """Return each link under the prefix verbatim, with its page count and first/last seen times."""
    links = F.array_distinct(file_names.extract_links(F.col("html"), prefix))
    return (
        pages.select(F.explode(links).alias("link"), "fetched_at")
        .groupBy("link")
        .agg(
            F.count("*").alias("pages"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def extract_archive_links(pages: DataFrame, prefix: str = LINK_PREFIX) -> DataFrame:
    """Return the distinct links to compressed CSV files."""
    return (
        extract_distinct_links(pages, prefix)
        .where(file_names.is_archive(F.col("link")))
        .select("link")
    )


def extract_snapshot_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = LINK_PREFIX,
) -> DataFrame:
    """Extract the distinct links to the city's data files and write them in ascending order."""
    links = extract_distinct_links(read_raw(spark, data_dir, "index_pages"), prefix)
    return write_table(
        links.orderBy("link"), f"{resolve_output_dir(spark, output_dir)}/raw/links"
    )


def download_manifest(
    spark: SparkSession, data_dir: str, prefix: str = LINK_PREFIX
) -> DataFrame:
    """List the available archives with their download state: pending, downloaded or failed."""
    link = F.col("link")
    attempts = (
        read_raw(spark, data_dir, "archive_files")
        .groupBy(F.col("url").alias("link"))
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(F.col("http_status") == 200).alias("served"),
        )
    )
    state = first_matching_label(
        {"pending": F.isnull("attempts"), "downloaded": F.col("served")}, "failed"
    )
    return (
        extract_archive_links(read_raw(spark, data_dir, "index_pages"), prefix)
        .join(attempts, "link", "left")
        .select(
            link,
            file_names.file_name(link).alias("file_name"),
            file_names.local_name(link).alias("local_name"),
            file_names.parse_snapshot_date(link).alias("snapshot_date"),
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            state.alias("state"),
        )
    )


def first_downloads(
    spark: SparkSession,
    data_dir: str,
    max_files: int = TRIAL_FILE_COUNT,
    prefix: str = LINK_PREFIX,
) -> DataFrame:
    """Select each page's first archives for a trial run and flag their first listing file."""
    archive_links = F.filter(
        file_names.extract_links(F.col("html"), prefix), file_names.is_archive
    )
    is_listing_file = F.transform(
        "taken", lambda link: file_names.local_name(link).contains("listings")
    )
    position = F.col("index") + 1
    return (
        read_raw(spark, data_dir, "index_pages")
        .withColumn("taken", F.slice(F.array_distinct(archive_links), 1, max_files))
        .withColumn("pick", F.array_position(is_listing_file, True))
        .select("page_id", "pick", F.posexplode_outer("taken").alias("index", "link"))
        .where(F.isnotnull("link"))
        .select(
            "page_id",
            position.alias("position"),
            "link",
            file_names.local_name(F.col("link")).alias("local_name"),
            (position == F.col("pick")).alias("is_listing_pick"),
        )
    )
