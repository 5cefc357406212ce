"""End-to-end scheduled refresh that loads new listing downloads into bronze, silver and gold."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staylake.plans.gold.dashboard import cube_table, refresh_cube
from staylake.plans.ingest.links import TRIAL_FILE_COUNT
from staylake.plans.ingest.scheduled import (
    RETRY_DELAY_SECONDS,
    listing_loader,
    load_new_listing_files,
    load_unfinished,
    run_scheduled,
)
from staylake.plans.silver.downloaded import merge_downloads, snapshots_to_merge
from staylake.plans.silver.listings import silver_listings
from staylake.plans.silver.storage import SOURCES, raw_stamps, silver_table
from staylake.session import resolve_output_dir

log = logging.getLogger(__name__)


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Load new listing downloads and refresh the dashboard. This is the scheduler entry point.

    Only one run is active at a time, and a failed run is retried once. Each layer is published
    atomically and records its input versions, so an interrupted run leaves the tables readable
    and the next run reprocesses only stale snapshots.
    """
    root = resolve_output_dir(spark, output_dir)
    loader = listing_loader(spark, root)
    cube = cube_table(spark, root)

    def refresh_layers() -> None:
        load_unfinished(loader, data_dir, max_files)
        merge_downloads(spark, root)
        refresh_cube(silver_table(spark, root, "listings"), cube)

    run_scheduled(loader, refresh_layers, retry_delay_seconds)
    return cube.read()


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parts of the silver and gold tables that are stale relative to their inputs."""
    silver = {name: silver_table(spark, data_dir, name) for name in SOURCES}
    unmerged = snapshots_to_merge(spark, data_dir)
    stale_parts = {
        ("silver/listings", "downloads"): unmerged,
        ("gold/dashboard_cube", "downloads"): unmerged,
        ("gold/dashboard_cube", "silver"): cube_table(spark, data_dir).behind(
            "silver", silver["listings"].stamps()
        ),
    }
    for name, table in silver.items():
        if table.exists() and (stamps := raw_stamps(spark, data_dir, name)):
            stale_parts[f"silver/{name}", "raw"] = table.behind("raw", stamps)

    schema = pa.schema(dict.fromkeys(("table_name", "behind", "part"), pa.string()))
    rows = [
        dict(zip(schema.names, (*key, part)))
        for key in stale_parts
        for part in sorted(stale_parts[key])
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def scheduled_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = TRIAL_FILE_COUNT,
) -> DataFrame:
    """Bootstrap the scheduled refresh and return the final dashboard table.

    Silver and gold are first published from the raw listings. A trial run loads up to
    ``stop_after`` downloads into bronze only. The next run propagates those and loads the rest,
    and a final run confirms that nothing is pending.
    """
    root = resolve_output_dir(spark, output_dir)
    silver_listings(spark, data_dir, root)
    refresh_cube(silver_table(spark, root, "listings"), cube_table(spark, root))

    load_new_listing_files(spark, data_dir, root, stop_after, retry_delay_seconds=0)
    if unmerged := snapshots_to_merge(spark, root):
        log.info(
            "Silver and gold are behind the downloads of %s",
            ", ".join(sorted(unmerged)),
        )
    refresh_dashboard(spark, data_dir, root, retry_delay_seconds=0)
    return refresh_dashboard(spark, data_dir, root, retry_delay_seconds=0)
