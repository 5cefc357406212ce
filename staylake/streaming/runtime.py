"""Helpers for reading file streams, managing streaming queries and replaying stored tables."""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staylake.operators.checkpoints import materialize
from staylake.session import set_if_missing
from staylake.sources.filesystem import Folder
from staylake.sources.tables import raw_path, raw_schema, read_raw

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

INBOX_OPTIONS = {
    # By default, Spark skips files more than a week older than the newest file it has seen.
    "maxFileAge": "36500d",
    # Without this, a batch reads a file several times if its name has brackets or wildcards.
    "recursiveFileLookup": True,
}

# A replay runs one micro-batch before the restart and the rest after it.
REPLAY_BATCHES = 3

StartStream = Callable[[DataFrame, str], Sequence[StreamingQuery]]


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
    pattern: str = "*",
) -> DataFrame:
    """Stream Parquet files from a directory tree. Each file must have all the table's columns."""
    reader = spark.readStream.schema(raw_schema(table_name)).options(**INBOX_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox_dir, pathGlobFilter=pattern)


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a query. Without an interval (e.g. "1 minute"), it stops once caught up."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _state_store_defaults(spark):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, stopping the rest if one fails."""
    running = queries
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    root: str,
    start_stream: StartStream,
) -> None:
    """Replay a stored table as a stream. Reruns with the same ``root`` process only new data.

    The table's directory serves as the inbox. It is staged only if it has too few files or uses
    Hive-style partitioning. The last file is processed first. The stream then stops and resumes
    from its checkpoint with the remaining files, as it would between scheduled runs.
    """
    inbox_dir = raw_path(data_dir, table_name)
    staging_dir = f"{root}/inbox/{table_name}"
    file_stats = _describe_files(spark, inbox_dir)
    if (
        file_stats.number < REPLAY_BATCHES
        or file_stats.partitioned
        or Folder(spark, staging_dir).names()
    ):
        _copy_new_rows(read_raw(spark, data_dir, table_name), staging_dir)
        inbox_dir = staging_dir
        file_stats = _describe_files(spark, staging_dir)

    last_file_glob = re.sub(r"[^\w.-]", "?", file_stats.last.rpartition("/")[2])
    await_all(
        start_stream(
            read_inbox(spark, inbox_dir, table_name, pattern=last_file_glob), root
        )
    )

    files_per_batch = math.ceil((file_stats.number - 1) / (REPLAY_BATCHES - 1))
    await_all(
        start_stream(read_inbox(spark, inbox_dir, table_name, files_per_batch), root)
    )


def _describe_files(spark: SparkSession, table_path: str) -> Row:
    """Return a table's file count (``number``), ``last`` file path and ``partitioned`` flag."""
    relative_path = F.substr(
        "path", F.lit(len(Folder(spark, table_path).address()) + 1)
    )
    files = spark.read.load(table_path, "binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.count("*").alias("number"),
        F.max("path").alias("last"),
        F.bool_or(relative_path.rlike("=.*/")).alias("partitioned"),
    ).first()


def _copy_new_rows(df: DataFrame, inbox_dir: str) -> None:
    """Append the rows that are not already in the inbox, split across a few files."""
    if Folder(df.sparkSession, inbox_dir).names():
        existing = df.sparkSession.read.schema(df.schema).parquet(inbox_dir)
        df = materialize(df.exceptAll(existing))
    rows_per_file = math.ceil(df.count() / REPLAY_BATCHES)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(inbox_dir, "append")


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query captures at startup.

    State is never evicted, so it must be stored on disk rather than on the heap.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    applied_keys = set_if_missing(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
