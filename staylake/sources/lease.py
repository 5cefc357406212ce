"""A file-based lease that prevents concurrent runs of a job on the same tables."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

from staylake.sources.filesystem import Folder, sequence_file_name


class RunInProgressError(RuntimeError):
    """Another run holds the lease."""


@contextmanager
def exclusive_run(
    spark: SparkSession, path: str, duration: timedelta
) -> Iterator[None]:
    """Acquire the lease at ``path`` and release it on exit; raise RunInProgressError if it is held.

    A run claims the next sequence number by creating its lease file. A killed run cannot release
    its lease, so the lease expires after ``duration``.
    """
    lease_dir = Folder(spark, path)
    last_run = lease_dir.last_number(".expires")
    is_unreleased = last_run and not lease_dir.has(
        sequence_file_name(last_run, ".ended")
    )
    if (
        is_unreleased
        and float(lease_dir.read(sequence_file_name(last_run, ".expires")))
        > time.time()
    ):
        raise RunInProgressError(f"Run {last_run} in {path} has not ended")

    current_run = last_run + 1
    try:
        lease_dir.publish(
            sequence_file_name(current_run, ".expires"),
            str(time.time() + duration.total_seconds()),
        )
    except FileExistsError as error:
        raise RunInProgressError(
            f"Run {current_run} in {path} has just begun"
        ) from error
    try:
        yield
    finally:
        lease_dir.publish(sequence_file_name(current_run, ".ended"), "")
