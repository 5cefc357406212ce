"""Parquet exports with rows distributed evenly across a fixed number of files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.sources.tables import write_table

EXPORT_FILES = 6

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROWS_PER_TASK = 2**33


def export_evenly(df: DataFrame, path: str, files: int = EXPORT_FILES) -> DataFrame:
    """Overwrite the export at ``path`` with the given number of files and read it back.

    Rows are assigned round-robin by global row index, so row counts per file differ by at most
    one. Only one offset per input partition is broadcast. Each file is written by a single task,
    so ``files`` should scale with the table size.
    """
    partition_id = F.spark_partition_id().alias("_task")
    start_offset = F.sum("count").over(Window.orderBy("_task")) - F.col("count")
    counts_df = df.select(partition_id).groupBy("_task").count()
    offsets_df = counts_df.select("_task", start_offset.alias("_start"))
    repartitioned_df = (
        df.select(
            "*",
            partition_id,
            (F.monotonically_increasing_id() % ROWS_PER_TASK).alias("_row"),
        )
        .join(F.broadcast(offsets_df), "_task", "left")
        .repartitionById(
            files, ((F.zeroifnull("_start") + F.col("_row")) % files).cast("int")
        )
    )
    write_table(repartitioned_df.select(*df.columns), path)
    return df.sparkSession.read.parquet(path)
