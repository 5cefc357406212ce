"""Publish all silver tables in one job so that reports do not have to recompute them."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.plans.silver import calendar, listings, places, reviews, weather
from staylake.plans.silver.snapshots import load_changed_snapshots
from staylake.plans.silver.storage import (
    SOURCES,
    raw_stamps,
    rejected_rows_table,
    silver_table,
    repartition_source,
)
from staylake.session import resolve_output_dir, run_concurrently
from staylake.sources.tables import read_raw
from staylake.sources.versioned import VersionedTable

PUBLISHERS = {
    "listings": listings.publish_listings,
    "calendar": calendar.publish_calendar,
    "reviews": reviews.publish_reviews,
    "places": places.publish_places,
    "weather": weather.publish_weather,
}


def build_silver_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the five silver tables and count stored rows and quarantined rows by reason.

    Reruns are incremental: they load only the changed snapshots of changed raw tables. A raw row
    delivered multiple times is quarantined once.
    """
    root = resolve_output_dir(spark, output_dir)

    def publish(table_name: str) -> DataFrame:
        df = _ensure_up_to_date(spark, data_dir, table_name, root).read()
        valid_rows = (
            reviews.filter_complete_reviews(df) if table_name == "reviews" else df
        )
        stored_outcomes = valid_rows.select(F.lit("stored").alias("outcome"))
        rejected_outcomes = (
            rejected_rows_table(spark, root, table_name).read().select("reason")
        )
        return stored_outcomes.union(rejected_outcomes).withColumn(
            "table_name", F.lit(table_name)
        )

    outcomes = run_concurrently(
        spark, *(partial(publish, table_name) for table_name in PUBLISHERS)
    )
    return (
        reduce(DataFrame.union, outcomes)
        .groupBy("table_name", "outcome")
        .agg(F.count("*").alias("row_count"))
    )


def _ensure_up_to_date(
    spark: SparkSession, data_dir: str, table_name: str, root: str
) -> VersionedTable:
    table = silver_table(spark, root, table_name)
    stamps = raw_stamps(spark, data_dir, table_name)
    if stamps and not table.behind("raw", stamps):
        return table
    raw = read_raw(spark, data_dir, SOURCES[table_name])
    publish = PUBLISHERS[table_name]
    if "source_file" in raw.columns:
        load_changed_snapshots(
            table, raw, lambda df, _: publish(repartition_source(df, table_name), root)
        )
    else:
        publish(repartition_source(raw, table_name), root)
    table.caught_up("raw", stamps)
    return table
