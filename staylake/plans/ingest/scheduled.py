"""Scheduled incremental load of listing files that is safe to interrupt, retry and rerun."""

import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.plans.ingest.bronze import listing_records
from staylake.plans.ingest.downloads import listing_outcome
from staylake.plans.ingest.links import TRIAL_FILE_COUNT
from staylake.plans.ingest.loader import BronzeLoader
from staylake.session import resolve_output_dir
from staylake.sources.filesystem import Folder
from staylake.sources.lease import exclusive_run
from staylake.sources.tables import read_raw

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 300.0
MAX_RUN_DURATION = timedelta(hours=12)

# Columns that the silver table uses when they are present in a file.
OPTIONAL_COLUMNS = (
    "neighbourhood",
    "room_type",
    "availability_365",
    "host_is_superhost",
    "host_response_rate",
    "host_acceptance_rate",
)


def listing_loader(spark: SparkSession, root: str) -> BronzeLoader:
    """Create the loader that manages the scheduled load's ledger and bronze table."""
    read_records = partial(listing_records, optional=OPTIONAL_COLUMNS)
    return BronzeLoader(spark, f"{root}/bronze/scheduled", ["listings"], read_records)


def run_scheduled(
    loader: BronzeLoader, task: Callable[[], None], retry_delay_seconds: float
) -> None:
    """Run an idempotent task under the loader's exclusive lease, retrying once on failure."""
    with exclusive_run(loader.spark, f"{loader.root}/runs", MAX_RUN_DURATION):
        try:
            task()
        except Exception:
            log.exception(
                "The run failed; trying again in %.0f seconds", retry_delay_seconds
            )
            time.sleep(retry_delay_seconds)
            task()


def load_new_listing_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Load unprocessed listing downloads into the bronze table.

    Only one run is active at a time, and a failed run is retried once. ``max_files`` limits the
    number of downloads processed, deferring the rest to the next run. Returns a ledger summary
    with each URL's selected download, load outcome and row count.
    """
    loader = listing_loader(spark, resolve_output_dir(spark, output_dir))
    load_task = partial(load_unfinished, loader, data_dir, max_files)
    run_scheduled(loader, load_task, retry_delay_seconds)
    return loader.files().select(
        "url",
        "file_id",
        listing_outcome().alias("outcome"),
        F.col("records").alias("rows_loaded"),
    )


def resume_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = TRIAL_FILE_COUNT,
) -> DataFrame:
    """Bootstrap the scheduled load in three runs and return the final ledger summary.

    A trial run stops after ``stop_after`` files, a second run loads the rest, and a third confirms
    that nothing is left to process.
    """
    root = resolve_output_dir(spark, output_dir)
    for max_files in (stop_after, None, None):
        ledger = load_new_listing_files(
            spark, data_dir, root, max_files, retry_delay_seconds=0
        )
    return ledger


def load_unfinished(loader: BronzeLoader, data_dir: str, max_files: int | None) -> None:
    """Load all unprocessed downloads, or only the first ``max_files`` ordered by ``file_id``."""
    downloads = loader.unfinished(read_raw(loader.spark, data_dir, "archive_files"))
    first_deferred = None
    if max_files is not None:
        first_deferred = (
            downloads.select("file_id").orderBy("file_id").offset(max_files).first()
        )
    if first_deferred:
        downloads = downloads.where(F.col("file_id") < first_deferred.file_id)
    log.info("Finished %d downloads", loader.load(downloads))
    if not first_deferred:
        _write_update_marker(loader)


def _write_update_marker(loader: BronzeLoader) -> None:
    """Write one marker file per fully loaded ledger version for downstream jobs to wait on."""
    marker_dir = Folder(loader.spark, f"{loader.root}/updated")
    marker_name = f"{loader.ledger.version():010}"
    if marker_name not in marker_dir.names():
        marker_dir.publish(marker_name, datetime.now(UTC).isoformat())
