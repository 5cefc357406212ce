"""Alerts for price spikes and drops between consecutive readings of a listing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylake.functions.dates import month_start, utc_date
from staylake.functions.text import first_matching_label
from staylake.operators.ranking import latest_row_per_group
from staylake.operators.sequences import with_previous
from staylake.plans.silver.cleaning import clean
from staylake.session import resolve_output_dir, run_concurrently
from staylake.sources.versioned import VersionedTable
from staylake.streaming.runtime import replay_table, start_query

JUMP_FACTOR = 1.5
COLLAPSE_FACTOR = 0.5


def alert_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the price alert table, partitioned by the month of the reading."""
    return VersionedTable(spark, f"{root}/live/price_alerts", "month")


def find_alerts(readings: DataFrame) -> DataFrame:
    """Return readings whose change from the listing's previous price reaches an alert threshold."""
    price = F.col("price")
    previous_price = F.col("previous_price")
    direction = first_matching_label(
        {
            "up": price >= JUMP_FACTOR * previous_price,
            "down": price <= COLLAPSE_FACTOR * previous_price,
        }
    )
    return (
        with_previous(readings, ["listing_id"], "month", "last_scraped", "price")
        .select("listing_id", "last_scraped", previous_price, price, "month")
        .withColumns({"price_ratio": price / previous_price, "direction": direction})
        .where(F.isnotnull("direction"))
    )


def start_price_alerts(
    listings: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start the query that maintains the price alert table.

    A late reading can fall between any two existing ones, so the full history is stored. Each
    micro-batch recomputes alerts from its earliest month onward, usually just the current month.
    For earlier history, it reads only each listing's latest reading as of the preceding month's
    end. All steps are idempotent, so a batch can be safely retried.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        history = VersionedTable(spark, f"{root}/live/price_readings", "month")
        closing_prices = VersionedTable(spark, f"{root}/live/closing_prices", "as_of")
        batch_months = history.partitions_of(batch_df)
        history.upsert(batch_df, _deduplicate_readings, batch_months)

        months = sorted(history.partitions())
        start_index = months.index(min(batch_months)) if batch_months else len(months)
        stale_months, recent_df = months[start_index:], history.read(
            months[start_index:]
        )
        if start_index:
            recent_df = recent_df.unionByName(
                closing_prices.read([months[start_index - 1]]).drop("as_of")
            )
        run_concurrently(
            spark,
            lambda: alert_table(spark, root).replace_partitions(
                find_alerts(recent_df), stale_months
            ),
            lambda: closing_prices.replace_partitions(
                _get_month_end_readings(recent_df, stale_months), stale_months
            ),
        )

    readings = clean(listings, keep=["last_scraped", "source_file"]).select(
        "listing_id",
        "last_scraped",
        "source_file",
        "price",
        month_start(utc_date("last_scraped")).alias("month"),
    )
    writer = readings.writeStream.foreachBatch(process_batch)
    return [
        start_query(
            listings.sparkSession, writer, f"{root}/progress/price_alerts", interval
        )
    ]


def stream_price_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream listing readings and return an alert for each price spike or sharp drop."""
    root = resolve_output_dir(spark, output_dir)
    replay_table(spark, data_dir, "listings", root, start_price_alerts)
    return alert_table(spark, root).read().drop("month")


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return latest_row_per_group(
        readings, ["listing_id", "last_scraped"], ["source_file"]
    )


def _get_month_end_readings(readings: DataFrame, months: list[str]) -> DataFrame:
    """Return each listing's latest reading at the end of each given month, keyed by ``as_of``."""
    next_month = F.lead("month").over(Window.partitionBy("listing_id").orderBy("month"))
    effective_months = F.filter(
        F.lit(months).cast("array<date>"),
        lambda as_of: (as_of >= F.col("month"))
        & (F.isnull("until") | (as_of < F.col("until"))),
    )
    return (
        latest_row_per_group(readings, ["listing_id", "month"], ["last_scraped"])
        .withColumn("until", next_month)
        .select(*readings.columns, F.explode(effective_months).alias("as_of"))
    )
