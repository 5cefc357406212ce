"""Spark session setup, the shared scratch directory and size thresholds for the operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
WAREHOUSE_DIR_KEY = "spark.sql.warehouse.dir"
MAX_BROADCAST_BYTES_KEY = "spark.staylake.maxBroadcastBytes"
MAX_ROWS_PER_TASK_KEY = "spark.staylake.maxRowsPerTask"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, which is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Raw tables are compute-heavy for their size, so split even small files and shuffles.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
}


def build_session(
    app_name: str = "staylake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults. Jobs also accept any other session."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    set_if_missing(spark, SQL_DEFAULTS)
    return spark


def set_if_missing(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for unset config keys and return the keys that were applied."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys and unset them again on exit."""
    applied_keys = set_if_missing(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting one side of a join."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(32 * 2**20)))


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key, group or graph is split across tasks."""
    return int(spark.conf.get(MAX_ROWS_PER_TASK_KEY, "1000000"))


def ensure_scratch_dir(spark: SparkSession) -> str:
    """Return the shared scratch directory, making it the checkpoint directory if none is set.

    Defaults to a subdirectory of the warehouse, which must be on shared storage on a cluster.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        scratch_dir = (
            f"{spark.conf.get(WAREHOUSE_DIR_KEY).rstrip('/')}/staylake-scratch"
        )
        if scratch_dir.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the scratch directory.

    Generated paths are grouped by application ID so they can be cleaned up after it finishes.
    """
    if output_dir:
        return output_dir.rstrip("/")
    return f"{ensure_scratch_dir(spark)}/staylake-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads to improve cluster utilization."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
