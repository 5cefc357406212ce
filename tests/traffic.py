"""Helpers for measuring Spark shuffles and generating calendars large enough for shuffle tests."""

import uuid
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from staylake.sources.tables import RAW_SCHEMAS
from tests.support import day, night, write_rows

SNAPSHOTS = ("2024-07-06", "2024-08-03", "2024-09-07")


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and count the shuffle records it writes, excluding unrelated concurrent jobs."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty(60_000)
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    stage_ids = {
        sid for job in jobs if job for sid in job.stageIds if tracker.getStageInfo(sid)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(sid).shuffleWriteRecords()
        for sid in stage_ids
    )


def long_calendar(snapshot: str, listings: int = 20) -> list[dict]:
    """Generate a synthetic snapshot with 120 nights per listing, every third night unavailable."""
    return [
        night(
            listing_id,
            str(day(snapshot) + timedelta(offset)),
            snapshot,
            "t" if offset % 3 else "f",
        )
        for listing_id in range(listings)
        for offset in range(120)
    ]


def write_snapshots(
    output_dir: Path, **row_factories: Callable[[str], list[dict]]
) -> int:
    """Write one file per snapshot for each given raw table and return the total row count.

    All other raw tables are written empty.
    """
    for name in RAW_SCHEMAS.keys() - row_factories.keys():
        write_rows(output_dir / f"{name}.parquet", name, [])
    for name, make_rows in row_factories.items():
        for snapshot in SNAPSHOTS:
            write_rows(
                output_dir / f"{name}.parquet/{snapshot}.parquet",
                name,
                make_rows(snapshot),
            )
    return sum(
        len(make_rows(snapshot))
        for make_rows in row_factories.values()
        for snapshot in SNAPSHOTS
    )
