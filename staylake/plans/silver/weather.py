"""The silver weather table, deduplicated to the latest revision per site and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.dates import month_start, parse_instant, utc_date
from staylake.functions.text import fill_unknown
from staylake.operators.ranking import latest_row_per_group
from staylake.plans.silver.storage import publish_source, set_aside, silver_table
from staylake.session import resolve_output_dir, run_concurrently
from staylake.sources.responses import (
    failed_responses,
    json_number,
    read_weather_responses,
)
from staylake.sources.versioned import VersionedTable

KEY = ["site_id", "observed_at"]


def extract_weather_records(responses: DataFrame) -> DataFrame:
    """Extract records with valid timestamps from successful responses, keeping all revisions."""
    record = F.col("record")
    return (
        read_weather_responses(responses)
        .select("*", F.posexplode_outer("records").alias("record_number", "record"))
        .select(
            "site_id",
            parse_instant(record.timestamp).alias("observed_at"),
            json_number(record.temperature).alias("temperature"),
            json_number(record.precipitation).alias("precipitation"),
            fill_unknown(record.condition).alias("weather_condition"),
            "response_id",
            "fetched_at",
            "record_number",
        )
        .where(F.isnotnull("observed_at"))
        .withColumn("observed_month", month_start(utc_date("observed_at")))
    )


def latest_revisions(records: DataFrame) -> DataFrame:
    """Return the most recently fetched row for each site and observation time."""
    return latest_row_per_group(
        records, KEY, ["fetched_at", "response_id", "record_number"]
    )


def refine_weather(responses: DataFrame) -> DataFrame:
    """Parse raw responses into the silver weather table."""
    return latest_revisions(extract_weather_records(responses))


def publish_weather(responses: DataFrame, root: str) -> VersionedTable:
    """Upsert responses into the hourly table and store failed or unparseable ones as rejected."""
    table = silver_table(responses.sparkSession, root, "weather")
    rejected_df = failed_responses(read_weather_responses(responses))
    run_concurrently(
        responses.sparkSession,
        lambda: table.upsert(extract_weather_records(responses), latest_revisions),
        lambda: set_aside(rejected_df, root, "weather"),
    )
    return table


def silver_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, publish and return the silver weather table, with one row per site and hour."""
    root = resolve_output_dir(spark, output_dir)
    table = publish_source(spark, data_dir, "weather", root, publish_weather)
    return table.read().drop("fetched_at", "record_number", "observed_month")
