"""Entry point for running a named stream against a live inbox directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylake.plans.lake import Lake
from staylake.streaming.archives import start_archive_ingest
from staylake.streaming.availability import start_availability
from staylake.streaming.cleaning import start_cleaning
from staylake.streaming.price_alerts import start_price_alerts
from staylake.streaming.rain_spells import start_rain_spells
from staylake.streaming.review_demand import start_review_demand
from staylake.streaming.runtime import await_all, read_inbox


def _start_review_demand(
    reviews: DataFrame, root: str, interval: str | None
) -> list[StreamingQuery]:
    latest_listings = Lake(reviews.sparkSession, root).latest_listings
    return start_review_demand(reviews, root, latest_listings, interval)


# Maps each stream name to its raw source table and start function.
STREAMS = {
    "archives": ("archive_files", start_archive_ingest),
    "availability": ("listing_calendar", start_availability),
    "cleaning": ("listings", start_cleaning),
    "price_alerts": ("listings", start_price_alerts),
    "rain_spells": ("weather_responses", start_rain_spells),
    "review_demand": ("listing_reviews", _start_review_demand),
}


def watch(
    spark: SparkSession,
    stream_name: str,
    inbox_dir: str,
    root: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run the named stream on the files in ``inbox_dir``, updating its lake tables under ``root``.

    The stream resumes from its checkpoint. Without an interval, it processes the available files
    and returns, which suits scheduled runs; with one, it runs until stopped.
    """
    table_name, start_stream = STREAMS[stream_name]
    await_all(
        start_stream(
            read_inbox(spark, inbox_dir, table_name, files_per_batch), root, interval
        )
    )
