"""Lookup of previous-day weather from weather API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.dates import utc_date
from staylake.functions.text import fill_unknown
from staylake.sources.responses import json_number, read_weather_responses
from staylake.sources.tables import read_raw

NO_TEMPERATURE = "N/A"
OUTCOME_NAMES = {
    "timeout": "request_failed",
    "http_error": "request_failed",
    "empty": "no_data",
}


def filter_previous_day_requests(responses: DataFrame) -> DataFrame:
    """Keep responses whose requested date is the day before their UTC fetch date."""
    return responses.where(F.datediff(utc_date("fetched_at"), "request_date") == 1)


def extract_first_readings(responses: DataFrame) -> DataFrame:
    """Return each response's outcome and, if "ok", its first record with defaults for nulls."""
    temperature = F.col("temperature")
    is_ok = F.col("outcome") == "ok"
    formatted = F.format_string("%.1f", F.round(temperature, 1))
    temperature_text = F.when(temperature.isNull(), NO_TEMPERATURE).otherwise(formatted)
    return (
        read_weather_responses(responses)
        .withColumn("first", F.get("records", 0))
        .withColumn("temperature", json_number(F.col("first.temperature")))
        .select(
            "response_id",
            "site_id",
            "request_date",
            "outcome",
            temperature,
            F.when(is_ok, temperature_text).alias("temperature_text"),
            F.when(is_ok, fill_unknown("first.condition")).alias("weather_condition"),
        )
        .replace(OUTCOME_NAMES, subset="outcome")
    )


def yesterday_weather_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first record's temperature and condition for each previous-day request."""
    return extract_first_readings(
        filter_previous_day_requests(read_raw(spark, data_dir, "weather_responses"))
    )
