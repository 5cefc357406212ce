"""Incremental sessionization of weather responses into rain spells per site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylake.functions.dates import MICROS_PER_HOUR, month_start, utc_date
from staylake.operators.checkpoints import materialize_and_measure
from staylake.plans.silver.weather import extract_weather_records
from staylake.session import resolve_output_dir
from staylake.sources.versioned import VersionedTable
from staylake.streaming.runtime import replay_table, start_query

MAX_GAP_HOURS = 2


def spell_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of rain spells, including ongoing ones, partitioned by start month."""
    return VersionedTable(spark, f"{root}/live/rain_spells", "start_month")


def get_rain_observations(records: DataFrame) -> DataFrame:
    """Return the maximum precipitation per site and timestamp where any revision reports rain."""
    return (
        records.where(F.col("precipitation") > 0)
        .groupBy("site_id", "observed_at")
        .agg(F.max("precipitation").alias("precipitation"))
    )


def find_rain_spells(records: DataFrame) -> DataFrame:
    """Sessionize rain observations into spells per site, with their timestamps in ``instants``."""
    spell_window = F.session_window("observed_at", f"{MAX_GAP_HOURS} hours")
    return (
        get_rain_observations(records)
        .groupBy("site_id", spell_window)
        .agg(
            F.min("observed_at").alias("spell_start"),
            F.max("observed_at").alias("spell_end"),
            F.count("*").cast("int").alias("wet_hours"),
            F.max("precipitation").alias("peak_precipitation"),
            F.collect_list("observed_at").alias("instants"),
        )
        .withColumn("start_month", month_start(utc_date("spell_start")))
        .drop("session_window")
    )


def merge_into_spells(table: VersionedTable, responses: DataFrame) -> None:
    """Idempotently merge raw responses into the table, creating, extending or combining spells.

    Only months with a spell within the session gap of the new records' time range are rewritten.
    Each spell stores its timestamps, one per hour of rain, to deduplicate repeated observations.
    """
    gap_micros = MAX_GAP_HOURS * MICROS_PER_HOUR
    observed_micros = F.unix_micros("observed_at")
    records, (lower_bound, upper_bound) = materialize_and_measure(
        get_rain_observations(extract_weather_records(responses)),
        F.array(
            F.min(observed_micros) - gap_micros, F.max(observed_micros) + gap_micros
        ),
    )
    months = set()
    if table.exists():
        start = F.unix_micros("spell_start")
        end = F.unix_micros("spell_end")
        months = table.partitions_of(
            table.read().where((end >= lower_bound) & (start <= upper_bound))
        )
        existing = table.read(months).select(
            "site_id", F.explode("instants"), "peak_precipitation"
        )
        records = records.union(existing)
    table.replace_partitions(find_rain_spells(records), months)


def start_rain_spells(
    responses: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start the rain spell query. Late data can merge two spells, so no spell is ever final."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_into_spells(spell_table(batch_df.sparkSession, root), batch_df)

    writer = responses.writeStream.foreachBatch(process_batch)
    return [
        start_query(
            responses.sparkSession, writer, f"{root}/progress/rain_spells", interval
        )
    ]


def stream_rain_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream weather responses and return the rain spells for each site."""
    root = resolve_output_dir(spark, output_dir)
    replay_table(spark, data_dir, "weather_responses", root, start_rain_spells)
    return spell_table(spark, root).read().drop("instants", "start_month")
