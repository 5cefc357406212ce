"""Tests for snapshot ingestion: CSV parsing, strict mode, and failed or concurrent runs."""

import gzip
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from staylake.operators.profiling import DataQualityError
from staylake.plans.attractions.lookup import nearest_attraction
from staylake.plans.demand.weather import daily_weather
from staylake.plans.ingest.archived import load_archived_snapshots
from staylake.plans.ingest.bronze import bronze_archive_listings
from staylake.plans.ingest.end_to_end import ingest_listing_archives, ingest_listing_csv
from staylake.plans.ingest.folders import import_downloads
from staylake.plans.ingest.scheduled import listing_loader, load_new_listing_files
from staylake.plans.market.prices import matched_price_index
from staylake.plans.quality.archives import select_first_files
from staylake.plans.quality.casts import archive_cast_failures
from staylake.plans.quality.raw_tables import profile_csv_tables
from staylake.plans.silver.storage import rejected_rows_table
from staylake.sources import archives
from staylake.sources.archives import inspect_downloads
from staylake.sources.csv_files import read_cells, read_csv
from staylake.sources.filesystem import Folder
from staylake.sources.lease import RunInProgressError, exclusive_run
from staylake.sources.tables import read_raw
from tests.support import (
    day,
    make_download,
    parametrize_job_runs,
    link,
    make_listing_csv,
    create_raw_df,
    utc,
    collect_sorted_tuples,
    with_low_size_thresholds,
    write_tables,
)

FIRST = link("listings-1.csv.gz")
SECOND = link("listings-2.csv.gz")


def make_index_page(*links: str) -> dict:
    html = " ".join(links)
    return {"page_id": 1, "url": "index", "fetched_at": utc("2024-01-01"), "html": html}


@pytest.mark.parametrize("pack, suffix", [(bytes, "csv"), (gzip.compress, "csv.gz")])
def test_read_csv_preserves_quoted_fields(spark, tmp_path, pack, suffix):
    csv_text = 'id, note\r\n1, "a, ""b""\r\nc\\" \r\n\r\n 2 ,  plain \r\n3,\r\n'
    (tmp_path / f"notes.{suffix}").write_bytes(pack(csv_text.encode()))
    notes_df = read_csv(spark, str(tmp_path), infer_types=True)
    assert notes_df.dtypes == [("id", "int"), ("note", "string")]
    assert collect_sorted_tuples(notes_df) == [
        (1, 'a, "b"\r\nc\\'),
        (2, "plain"),
        (3, None),
    ]


def test_gzip_with_truncation_or_trailing_garbage_is_marked_corrupt(spark):
    # The corrupt payloads are synthetic.
    valid = gzip.compress(b'\xef\xbb\xbf\n a ,"b\n""c"""\r\n1,2\n')
    payloads = [
        valid,
        valid + gzip.compress(b"3,4\n"),
        valid[:-1],
        valid + b"junk",
        valid + valid[:12],
    ]
    rows = [
        make_download(file_id, FIRST, "", payload=payload)
        for file_id, payload in enumerate(payloads)
    ]
    inspected_df = inspect_downloads(create_raw_df(spark, "archive_files", rows))
    assert collect_sorted_tuples(
        inspected_df, "file_id", "status", "csv_bytes", "header"
    ) == [
        (0, "ok", 23, ["a", 'b\n"c"']),
        (1, "ok", 27, ["a", 'b\n"c"']),
        *((file_id, "corrupt", None, None) for file_id in (2, 3, 4)),
    ]


def test_csv_ingestion_cleans_listings_and_adds_snapshot_date(spark, tmp_path):
    (tmp_path / "2024-07-06_listings.csv").write_text(make_listing_csv(1, beds="2.0"))
    (tmp_path / "unknown_listings.csv.gz").write_bytes(
        gzip.compress(make_listing_csv(2).encode())
    )
    (tmp_path / "2024-07-06_reviews.csv").write_text("review_id\n7")
    exported_df = ingest_listing_csv(spark, str(tmp_path))
    assert collect_sorted_tuples(
        exported_df, "listing_id", "snapshot_date", "price", "beds"
    ) == [
        (1, day("2024-07-06"), 1200, 2),
        (2, None, 1200, None),
    ]


def test_imported_downloads_produce_price_index_end_to_end(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    for snapshot, price in (("2024-03-02", "100"), ("2024-06-01", "150")):
        csv_text = make_listing_csv(1, price=price)
        (tmp_path / f"{snapshot}_listings.csv.gz").write_bytes(
            gzip.compress(csv_text.encode())
        )
        downloads_df = import_downloads(spark, str(tmp_path), lake_dir)
    assert downloads_df.count() == 2

    load_archived_snapshots(spark, lake_dir, lake_dir)
    index = collect_sorted_tuples(
        matched_price_index(spark, f"{lake_dir}/archived"),
        "snapshot_date",
        "link_ratio",
    )
    assert index == [(day("2024-03-02"), None), (day("2024-06-01"), pytest.approx(1.5))]


def test_profiles_csv_tables_in_directory(spark, tmp_path):
    value_by_table = dict(
        listings="1", reviews='"a\nb"', calendar="2024-07-06", neighbourhoods="1.5"
    )
    for table, value in value_by_table.items():
        (tmp_path / f"{table}.csv").write_text(f"x\n{value}\n{value}\n")
    profile_df = profile_csv_tables(spark, str(tmp_path))
    assert collect_sorted_tuples(
        profile_df, "table_name", "data_type", "row_count", "distinct_count"
    ) == [
        ("calendar", "date", 2, 1),
        ("listings", "int", 2, 1),
        ("neighbourhoods", "double", 2, 1),
        ("reviews", "string", 2, 1),
    ]


@parametrize_job_runs("extract_snapshot_links", on=["sample"])
def test_links_are_stored_in_ascending_order(run):
    files = sorted((run.output_dir / "raw/links").glob("*.parquet"))
    stored_links = [
        url for path in files for url in pq.read_table(path)["link"].to_pylist()
    ]
    assert stored_links == sorted(row["link"] for row in run.rows)


@pytest.mark.parametrize("job", [ingest_listing_archives, archive_cast_failures])
def test_strict_mode_reports_column_and_value_on_cast_failure(spark, tmp_path, job):
    downloads = [make_download(1, FIRST, make_listing_csv(1, accommodates="16+"))]
    data_dir = write_tables(
        tmp_path, archive_files=downloads, index_pages=[make_index_page(FIRST)]
    )
    with pytest.raises(DataQualityError, match=r"accommodates holds '16\+'"):
        job(spark, data_dir, strict=True)


def test_existing_export_is_preserved_when_no_links_are_found(spark, tmp_path):
    downloads = [make_download(1, FIRST, make_listing_csv(1, 2))]
    lake_dir = str(tmp_path / "lake")
    linked_dir = write_tables(
        tmp_path / "linked",
        archive_files=downloads,
        index_pages=[make_index_page(FIRST)],
    )
    unlinked_dir = write_tables(tmp_path / "unlinked", archive_files=downloads)
    ingest_listing_archives(spark, linked_dir, lake_dir)

    assert ingest_listing_archives(spark, unlinked_dir, lake_dir).isEmpty()
    assert spark.read.parquet(f"{lake_dir}/export/archive_listings").count() == 2


def test_retry_after_partial_load_is_idempotent(spark, tmp_path, break_publishing):
    lake_dir = str(tmp_path / "lake")
    marker_dir = tmp_path / "lake/bronze/scheduled/updated"
    downloads = [
        make_download(1, FIRST, make_listing_csv(1, 2)),
        make_download(2, SECOND, make_listing_csv(3)),
    ]
    updated_data_dir = write_tables(
        tmp_path / "later",
        archive_files=[*downloads, make_download(3, FIRST, make_listing_csv(4, 4))],
    )
    load_new_listing_files(
        spark, write_tables(tmp_path / "early", archive_files=downloads), lake_dir
    )

    break_publishing(f"{lake_dir}/bronze/scheduled/ledger", times=3)
    with pytest.raises(OSError, match="storage is down"):
        load_new_listing_files(spark, updated_data_dir, lake_dir, retry_delay_seconds=0)
    assert len(Folder(spark, str(marker_dir)).names()) == 1

    ledger_df = load_new_listing_files(
        spark, updated_data_dir, lake_dir, retry_delay_seconds=0
    )
    table = listing_loader(spark, lake_dir).table("listings")
    assert collect_sorted_tuples(ledger_df) == [
        (FIRST, 3, "loaded", 2),
        (SECOND, 2, "loaded", 1),
    ]
    assert collect_sorted_tuples(table.read(), "id") == [("3",), ("4",), ("4",)]

    version = table.version()
    load_new_listing_files(spark, updated_data_dir, lake_dir)
    assert table.version() == version
    assert len(Folder(spark, str(marker_dir)).names()) == 2


def test_lease_blocks_concurrent_runs_until_released_or_expired(spark, tmp_path):
    path, ttl = str(tmp_path), timedelta(hours=1)
    with exclusive_run(spark, path, ttl):
        with pytest.raises(RunInProgressError), exclusive_run(spark, path, ttl):
            pass
    with exclusive_run(spark, path, -ttl), exclusive_run(spark, path, ttl):
        pass


def test_deduplication_keeps_most_complete_record_and_quarantines_duplicate(
    spark, tmp_path
):
    lake_dir = write_tables(
        tmp_path,
        archive_files=[make_download(1, FIRST, make_listing_csv(1, 1) + "\n1,7")],
    )
    load_archived_snapshots(spark, lake_dir, lake_dir)
    assert collect_sorted_tuples(
        read_raw(spark, f"{lake_dir}/archived", "listings"), "price"
    ) == [("$1,200.00",)]
    rejected_df = rejected_rows_table(spark, lake_dir, "archived_listings").read()
    assert collect_sorted_tuples(rejected_df, "host_id", "reason") == [
        (7, "superseded")
    ]


def test_poi_and_weather_reports_run_on_archived_snapshots(spark, tmp_path):
    base_response = {"response_id": 1, "site_id": 1, "http_status": 200}
    poi_json = '[{"xid":"A","rate":3,"point":{"lon":13.4,"lat":52.5}}]'
    weather_json = (
        '{"weather":[{"timestamp":"2023-06-03T00:00:00+00:00","temperature":18.0}]}'
    )
    neighbourhoods_csv = "neighbourhood_group,neighbourhood\nNord,Au"
    data_dir = write_tables(
        tmp_path / "raw",
        archive_files=[
            make_download(1, FIRST, make_listing_csv(1)),
            make_download(2, link("neighbourhoods.csv.gz"), neighbourhoods_csv),
        ],
        poi_responses=[{**base_response, "payload": poi_json}],
        weather_responses=[{**base_response, "payload": weather_json}],
    )
    load_archived_snapshots(spark, data_dir, str(tmp_path / "lake"))

    archived_dir = str(tmp_path / "lake/archived")
    assert collect_sorted_tuples(
        nearest_attraction(spark, archived_dir), "listing_id", "xid"
    ) == [(1, "A")]
    assert collect_sorted_tuples(
        daily_weather(spark, archived_dir), "avg_temperature"
    ) == [(18,)]
    assert collect_sorted_tuples(read_raw(spark, archived_dir, "neighbourhoods")) == [
        ("Au", "Nord", None)
    ]


def test_loader_reads_no_payloads_without_new_downloads(spark, tmp_path):
    lake_dir = write_tables(
        tmp_path, archive_files=[make_download(1, FIRST, make_listing_csv(1))]
    )
    load_new_listing_files(spark, lake_dir, lake_dir)
    pending_df = listing_loader(spark, lake_dir).unfinished(
        read_raw(spark, lake_dir, "archive_files")
    )
    assert pending_df.inputFiles() == []


def test_files_are_parsed_once_when_file_list_cannot_be_broadcast(
    spark, tmp_path, monkeypatch
):
    parsed_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            parsed_count.add(len(batch))
            yield batch

    def read_and_count(*args):
        cells_df = read_cells(*args)
        return cells_df.mapInArrow(count_rows, cells_df.schema)

    monkeypatch.setattr(archives, "read_cells", read_and_count)
    data_dir = write_tables(
        tmp_path, archive_files=[make_download(1, FIRST, make_listing_csv(*range(50)))]
    )
    assert (
        bronze_archive_listings(with_low_size_thresholds(spark), data_dir).count()
        == parsed_count.value
        == 50
    )


def test_ingestion_write_parallelism_scales_with_data_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    links = [link(f"listings-{n}.csv.gz") for n in range(12)]
    downloads = [
        make_download(n, url, make_listing_csv(*range(300)))
        for n, url in enumerate(links)
    ]
    data_dir = write_tables(
        tmp_path, archive_files=downloads, index_pages=[make_index_page(*links)]
    )
    assert len(ingest_listing_archives(session, data_dir).inputFiles()) > 6


def test_loaded_row_count_is_reported_when_export_is_empty(spark, tmp_path):
    downloads = [make_download(1, FIRST, make_listing_csv(1, 2, price="0"))]
    lake_dir = write_tables(
        tmp_path, archive_files=downloads, index_pages=[make_index_page(FIRST)]
    )
    ingest_listing_archives(spark, lake_dir, lake_dir)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{lake_dir}/reports/archive_listings_counts")
    ) == [(2, 0)]


def test_preview_decompresses_only_required_downloads(spark):
    csv_texts = ["id"] * 7 + ["id\n1"] * 93
    rows = [
        make_download(n, link(f"reviews-{n}.csv.gz"), text)
        for n, text in enumerate(csv_texts)
    ]
    files_df = select_first_files(create_raw_df(spark, "archive_files", rows), count=1)
    assert collect_sorted_tuples(files_df, "file_id") == [
        (file_id,) for file_id in range(40)
    ]
