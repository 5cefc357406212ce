"""Streaming cleaning and validation of raw listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylake.plans.silver.cleaning import clean, rejected
from staylake.session import resolve_output_dir
from staylake.streaming.runtime import replay_table, start_query


def start_cleaning(
    listings: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append each raw row exactly once to either the clean table or the quarantine table.

    Both tables are file sinks, whose metadata logs hide files from uncommitted batches.
    """
    outputs = {
        "clean": clean(listings, keep=["source_file"]),
        "quarantine": rejected(listings),
    }
    return [
        start_query(
            listings.sparkSession,
            df.writeStream.format("parquet").option(
                "path", f"{root}/live/{name}_listings"
            ),
            f"{root}/progress/{name}_listings",
            interval,
        )
        for name, df in outputs.items()
    ]


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Return clean and rejected row counts per source file, with statistics for the clean rows."""
    clean_df = spark.read.parquet(f"{root}/live/clean_listings")
    rejected_df = spark.read.parquet(f"{root}/live/quarantine_listings").select(
        "source_file", "reason"
    )
    return (
        clean_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            F.count_if(F.isnull("reason")).alias("clean_rows"),
            F.count("reason").alias("rejected_rows"),
            F.count_distinct("listing_id").alias("listings"),
            F.avg("price").alias("avg_price"),
        )
    )


def stream_clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream listings into the clean and quarantine tables and return a per-file report."""
    root = resolve_output_dir(spark, output_dir)
    replay_table(spark, data_dir, "listings", root, start_cleaning)
    return cleaning_report(spark, root)
