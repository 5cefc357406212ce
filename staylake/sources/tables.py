"""Raw table schemas and readers, and a writer for plain Parquet tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staylake.sources.filesystem import Folder

# Holds the path of a parent data directory, used as a fallback for missing raw tables.
PARENT_FILE = "parent.txt"

RAW_SCHEMAS = {
    "listings": """
        id bigint, source_file string, last_scraped timestamp, listing_name string,
        description string, host_id bigint, host_is_superhost string, host_response_rate string,
        host_acceptance_rate string, neighbourhood string, neighbourhood_group_cleansed string,
        latitude double, longitude double, property_type string, room_type string,
        accommodates int, beds int, amenities string, price string, minimum_nights int,
        maximum_nights int, availability_30 int, availability_60 int, availability_90 int,
        availability_365 int, number_of_reviews int, reviews_per_month double,
        review_scores_rating double, review_scores_accuracy double,
        review_scores_cleanliness double, review_scores_checkin double,
        review_scores_communication double, review_scores_location double,
        review_scores_value double
    """,
    "listing_calendar": """
        listing_id bigint, host_id bigint, source_file string, stay_date date, available string,
        price string, minimum_nights int, maximum_nights int
    """,
    "listing_reviews": """
        review_id bigint, listing_id bigint, source_file string, review_date date,
        reviewer_id bigint, review_text string
    """,
    "neighbourhoods": """
        neighbourhood string, neighbourhood_group string,
        boundary array<struct<lon: double, lat: double>>
    """,
    "poi_responses": """
        response_id bigint, fetched_at timestamp, lon_min double, lat_min double, lon_max double,
        lat_max double, kinds string, http_status int, payload string
    """,
    "weather_responses": """
        response_id bigint, fetched_at timestamp, site_id bigint, lat double, lon double,
        request_date date, http_status int, payload string
    """,
    "index_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "archive_files": """
        file_id bigint, url string, fetched_at timestamp, http_status int, payload binary
    """,
}

# A secondary feed of additional listings and their reviews.
RAW_SCHEMAS["extra_listings"] = RAW_SCHEMAS["listings"]
RAW_SCHEMAS["extra_reviews"] = RAW_SCHEMAS["listing_reviews"]


def raw_schema(name: str) -> StructType:
    """Return the declared schema of a raw table."""
    return StructType.fromDDL(RAW_SCHEMAS[name])


def raw_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read a raw table, falling back to the parent data directory if one is configured.

    Uses the stored schema, because applying the declared one would fill missing columns with nulls.
    A missing ``optional`` table is returned as an empty DataFrame.
    """
    folder = Folder(spark, data_dir)
    if not folder.has(f"{name}.parquet"):
        if folder.has(PARENT_FILE):
            return read_raw(spark, folder.read(PARENT_FILE), name, optional)
        if optional:
            return spark.read.schema(raw_schema(name)).parquet()
    return spark.read.parquet(raw_path(data_dir, name))


def inherit_tables(spark: SparkSession, data_dir: str, parent_dir: str) -> None:
    """Set ``parent_dir`` as the fallback for missing raw tables, unless one is already set."""
    folder = Folder(spark, data_dir)
    if not folder.has(PARENT_FILE):
        folder.publish(PARENT_FILE, Folder(spark, parent_dir).address())


def repartition_single_split(df: DataFrame, key: str) -> DataFrame:
    """Repartition a single-split scan across all cores before expensive per-row processing.

    Calendars and JSON compress so well that a single split can hold millions of records. Tables
    with multiple splits, including all large tables, are returned unchanged.
    """
    if df.rdd.getNumPartitions() > 1:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = True
) -> DataFrame:
    """Overwrite a Parquet table and read it back.

    Data is written to a staging directory and renamed on success, so a failed write leaves the
    existing table intact. The previous table is kept in a hidden ``.<name>.replaced-<id>``
    directory and must be cleaned up separately. Disable ``rebalance`` if the rows are already
    grouped by partition.
    """
    spark = df.sparkSession
    write_id = uuid.uuid4().hex
    parent_dir, _, name = Folder(spark, path).address().rpartition("/")
    staging_name = f"{name}.draft-{write_id}"
    folder = Folder(spark, f"{parent_dir}/")
    output_df = rebalance_for_write(df, partition_by) if rebalance else df
    output_df.write.parquet(f"{parent_dir}/{staging_name}", "error", partition_by)
    if folder.has(name):
        folder.rename(name, f".{name}.replaced-{write_id}")
    folder.rename(staging_name, name)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def rebalance_for_write(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance for a partitioned write, splitting large partitions and coalescing small ones."""
    return df.hint("rebalance", partition_by) if partition_by else df
