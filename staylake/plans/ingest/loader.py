"""Incrementally load downloads into bronze tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.file_names import table_name
from staylake.operators.checkpoints import (
    materialize_and_count,
    materialize_and_measure,
)
from staylake.operators.joins import skew_aware_join
from staylake.plans.ingest.downloads import filter_downloads_by_table, is_valid_download
from staylake.session import run_concurrently
from staylake.sources.archives import (
    deduplicate_downloads,
    inspect_downloads,
    land_files,
    filter_downloads_by_id,
)
from staylake.sources.versioned import VersionedTable


@dataclass(frozen=True)
class BronzeLoader:
    """Incremental loader that keeps the records of each URL's latest valid download.

    A ledger tracks every processed download, including failed and corrupt ones. Loads are
    idempotent: the ledger is written last and loading a file replaces the records for its URL, so
    an interrupted load can safely be rerun. ``read_records`` takes the selected files and their
    landing directory and returns records with ``url`` and ``snapshot_date`` columns.
    """

    spark: SparkSession
    root: str
    tables: Sequence[str]
    read_records: Callable[[DataFrame, str], DataFrame]

    @property
    def ledger(self) -> VersionedTable:
        """The table of processed downloads, with the metadata from ``inspect_downloads``."""
        return VersionedTable(self.spark, f"{self.root}/ledger")

    def table(self, name: str) -> VersionedTable:
        """Return the named bronze table, partitioned by snapshot date."""
        return VersionedTable(self.spark, f"{self.root}/{name}", "snapshot_date")

    def set_aside(self) -> DataFrame:
        """Return the downloads that were skipped because they failed or are corrupt."""
        return (
            self.ledger.read()
            .where(~is_valid_download())
            .select("url", "file_id", "fetched_at", "status")
        )

    def unfinished(self, downloads: DataFrame) -> DataFrame:
        """Find downloads for these tables that are not in the ledger, without reading payloads."""
        downloads = filter_downloads_by_table(downloads, *self.tables)
        if not self.ledger.exists():
            return downloads
        return filter_downloads_by_id(
            downloads, downloads.join(self.ledger.read(), "file_id", "anti")
        )

    def load(self, downloads: DataFrame) -> int:
        """Load unprocessed downloads, which may arrive out of order, and return their count."""
        inspected, download_count = materialize_and_count(inspect_downloads(downloads))
        is_first_load = not self.ledger.exists()
        if not download_count and not is_first_load:
            return 0
        all_downloads = (
            inspected if is_first_load else inspected.unionByName(self.ledger.read())
        )
        files_to_load, changed_tables = materialize_and_measure(
            deduplicate_downloads(all_downloads.where(is_valid_download())).join(
                inspected, "file_id", "semi"
            ),
            F.collect_set(table_name(F.col("url"))),
        )
        tables = self.tables if is_first_load else changed_tables
        tasks = (
            partial(self._load_table, name, downloads, files_to_load) for name in tables
        )
        run_concurrently(self.spark, *tasks)
        self.ledger.append(inspected)
        return download_count

    def files(self) -> DataFrame:
        """Return the selected download per URL, with its loaded row count in ``records``."""
        urls = [self.table(name).read().select("url") for name in self.tables]
        counts = (
            reduce(DataFrame.union, urls)
            .groupBy("url")
            .agg(F.count("*").alias("records"))
        )
        return (
            deduplicate_downloads(self.ledger.read())
            .join(counts, "url", "left")
            .fillna(0, "records")
        )

    def _load_table(
        self, name: str, downloads: DataFrame, files_to_load: DataFrame
    ) -> None:
        table = self.table(name)
        files = filter_downloads_by_table(files_to_load, name)
        landing_dir = f"{self.root}/landing/{name}/{self.ledger.version() + 1}"
        land_files(downloads, files, landing_dir)
        records = self.read_records(files, landing_dir)

        # Append records for new URLs. Rewrite a partition only if it contains superseded records.
        stale_partitions = set()
        if table.exists():
            urls = files.select("url")
            existing_urls = table.read(table.partitions_of(files)).select(
                "url", "snapshot_date"
            )
            stale_partitions = table.partitions_of(
                existing_urls.distinct().join(urls, "url", "semi")
            )
        if stale_partitions:
            records = skew_aware_join(
                table.read(stale_partitions), urls, ["url"], "anti"
            ).unionByName(records)
        table.replace_partitions(records, stale_partitions)
