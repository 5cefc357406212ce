"""Reliable checkpoints that materialize a DataFrame for reuse and survive executor loss."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from staylake.session import ensure_scratch_dir
from staylake.sources.filesystem import Folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared scratch directory, truncating its lineage."""
    ensure_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_measure(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and compute one small aggregate metric in the same pass."""
    observation = Observation()
    checkpoint_df = materialize(df.observe(observation, metric.alias("measure")))
    return checkpoint_df, observation.get["measure"]


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows in the same pass."""
    return materialize_and_measure(df, F.count(F.lit(1)))


def coalesce_checkpoint(checkpoint_df: DataFrame) -> DataFrame:
    """Coalesce small checkpoint partitions up to the split size, as Spark does for small files.

    A checkpoint has one file per upstream shuffle partition, regardless of row count. Without
    coalescing, each read launches one task per file, and each of those sends a block to every task
    of the next shuffle. The assignment of files to tasks may differ between reads.
    """
    spark = checkpoint_df.sparkSession
    rdd = checkpoint_df._jdf.queryExecution().logical().rdd()
    parallelism = spark.sparkContext.defaultParallelism
    if rdd.getNumPartitions() <= 2 * parallelism:
        return checkpoint_df
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    target_partitions = max(
        Folder(spark, rdd.getCheckpointFile().get()).size() // split_bytes + 1,
        parallelism,
    )
    return (
        checkpoint_df.coalesce(target_partitions)
        if rdd.getNumPartitions() > 2 * target_partitions
        else checkpoint_df
    )
