"""Weekly review counts per district, updated incrementally as review files arrive."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylake.functions.dates import week_start
from staylake.operators.checkpoints import materialize
from staylake.plans.demand.seasons import district_reviews
from staylake.plans.lake import Lake
from staylake.plans.silver.reviews import is_complete
from staylake.session import resolve_output_dir
from staylake.sources.versioned import VersionedTable
from staylake.streaming.runtime import replay_table, start_query


def demand_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of review counts per district and week."""
    return VersionedTable(spark, f"{root}/live/weekly_reviews")


def deduplicate_review_stream(reviews: DataFrame) -> DataFrame:
    """Emit each review once, in the first micro-batch that contains it.

    ``dropDuplicates`` alone would shuffle every duplicate of a review to one task, so each task
    deduplicates locally first. Spark has no built-in expression for this on a stream.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    review_keys = reviews.where(is_complete()).select(
        "review_id", "listing_id", "review_date"
    )
    return review_keys.mapInArrow(
        deduplicate_batches, review_keys.schema
    ).dropDuplicates()


def increment_review_counts(
    table: VersionedTable, reviews: DataFrame, latest_listings: DataFrame, batch_id: int
) -> None:
    """Add a batch of new reviews to the stored counts, skipping batches already committed."""
    if table.last_batch() >= batch_id:
        # Consume the batch anyway: Spark commits its state only after all rows have been read.
        reviews.write.format("noop").mode("append").save()
        return
    week = week_start("review_date").alias("week_start")
    counts = district_reviews(reviews, latest_listings, week)
    if table.exists():
        combined = counts.unionByName(table.read())
        counts = combined.groupBy("district", "week_start").agg(
            F.sum("reviews").alias("reviews")
        )
    table.overwrite(counts, batch_id)


def start_review_demand(
    reviews: DataFrame,
    root: str,
    latest_listings: Callable[[], DataFrame],
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start the query that maintains weekly review counts, using stateful deduplication.

    Each review is attributed to its district in ``latest_listings`` at processing time.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increment_review_counts(
            demand_table(batch_df.sparkSession, root),
            batch_df,
            latest_listings(),
            batch_id,
        )

    writer = deduplicate_review_stream(reviews).writeStream.foreachBatch(process_batch)
    return [
        start_query(
            reviews.sparkSession, writer, f"{root}/progress/weekly_reviews", interval
        )
    ]


def stream_review_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream review files into weekly counts per district, counting redelivered reviews once."""
    lake = Lake(spark, data_dir)
    root = resolve_output_dir(spark, output_dir)
    districts = materialize(lake.latest_listings().select("listing_id", "district"))
    start_stream = partial(start_review_demand, latest_listings=lambda: districts)
    replay_table(spark, data_dir, "listing_reviews", root, start_stream)
    return demand_table(spark, root).read()
