"""Tests for incremental dashboard refresh and stale table detection."""

import pytest

from staylake import cli
from staylake.plans.gold.dashboard import cube_table
from staylake.plans.gold.refresh import refresh_dashboard, stale_tables
from staylake.plans.lake import Lake, StaleTableWarning
from staylake.plans.market.prices import price_trend
from staylake.plans.silver.downloaded import unused_records_table
from staylake.plans.silver.listings import silver_listings
from staylake.plans.silver.storage import silver_table
from tests.support import (
    day,
    make_download,
    link,
    listing,
    make_listing_csv,
    collect_sorted_tuples,
    write_rows,
    write_tables,
)

pytestmark = pytest.mark.filterwarnings(
    "error::staylake.plans.lake.StaleTableWarning:tests"
)

JULY = "2024-07-06"
AUGUST = "2024-08-03"
SEPTEMBER = "2024-09-07"


def get_city_metrics(spark, lake_dir: str) -> list[tuple]:
    city_df = cube_table(spark, lake_dir).read().where("grain = 'city'")
    return collect_sorted_tuples(city_df, "snapshot_date", "listings", "avg_price")


@pytest.mark.usefixtures("command_line")
def test_cli_refresh_loads_new_downloads_incrementally(spark, tmp_path):
    downloads = [
        make_download(
            1, link("listings.csv.gz", AUGUST), make_listing_csv(1, price="80")
        )
    ]
    lake_dir = write_tables(
        tmp_path, listings=[listing(1, JULY)], archive_files=downloads
    )
    cli.main(["run", "build_silver_layer", lake_dir, "--output-dir", lake_dir])
    cli.main(["run", "refresh_dashboard", lake_dir, "--output-dir", lake_dir])
    tables = silver_table(spark, lake_dir, "listings"), cube_table(spark, lake_dir)
    initial_files = [set(table.read().inputFiles()) for table in tables]

    downloads.append(
        make_download(
            2, link("listings.csv.gz", SEPTEMBER), make_listing_csv(1, 2, price="60")
        )
    )
    write_rows(tmp_path / "archive_files.parquet", "archive_files", downloads)
    cli.main(["run", "refresh_dashboard", lake_dir, "--output-dir", lake_dir])

    expected = [(day(JULY), 1, 100), (day(AUGUST), 1, 80), (day(SEPTEMBER), 2, 60)]
    assert get_city_metrics(spark, lake_dir) == expected
    assert [
        set(table.read([JULY, AUGUST]).inputFiles()) for table in tables
    ] == initial_files
    assert collect_sorted_tuples(stale_tables(spark, lake_dir)) == []

    versions = [table.version() for table in tables]
    refresh_dashboard(spark, lake_dir, lake_dir)
    assert [table.version() for table in tables] == versions


def test_failed_refresh_reports_stale_tables_and_rerun_recovers(
    spark, tmp_path, break_publishing
):
    url = link("listings.csv.gz", AUGUST)
    downloads = [make_download(1, url, make_listing_csv(1, 2, price="80"))]
    lake_dir = write_tables(tmp_path, archive_files=downloads)
    silver_listings(spark, lake_dir, lake_dir)
    refresh_dashboard(spark, lake_dir, lake_dir)

    downloads.append(make_download(2, url, make_listing_csv(3, price="50")))
    write_rows(tmp_path / "archive_files.parquet", "archive_files", downloads)
    break_publishing(f"{lake_dir}/silver/listings", times=3)
    with pytest.raises(OSError, match="storage is down"):
        refresh_dashboard(spark, lake_dir, lake_dir, retry_delay_seconds=0)
    assert get_city_metrics(spark, lake_dir) == [(day(AUGUST), 2, 80)]
    assert collect_sorted_tuples(stale_tables(spark, lake_dir)) == [
        ("gold/dashboard_cube", "downloads", AUGUST),
        ("silver/listings", "downloads", AUGUST),
    ]
    with pytest.warns(StaleTableWarning, match=AUGUST):
        assert Lake(spark, lake_dir).listings().count() == 2

    refresh_dashboard(spark, lake_dir, lake_dir, retry_delay_seconds=0)
    assert get_city_metrics(spark, lake_dir) == [(day(AUGUST), 1, 50)]


def test_unused_records_are_quarantined_and_raw_rows_take_precedence(spark, tmp_path):
    downloads = [
        make_download(
            1,
            link("listings.csv.gz", JULY),
            make_listing_csv(1, 2, 3, "", price="40") + "\n2,7",
        ),
        make_download(
            2, link("listings-2.csv.gz", JULY), make_listing_csv(3, price="5")
        ),
        make_download(3, link("listings.csv.gz", "latest"), make_listing_csv(4)),
    ]
    lake_dir = write_tables(
        tmp_path, listings=[listing(1, JULY)], archive_files=downloads
    )
    for _ in range(2):
        silver_listings(spark, lake_dir, lake_dir)
        refresh_dashboard(spark, lake_dir, lake_dir)
        assert get_city_metrics(spark, lake_dir) == [(day(JULY), 2, 70)]
    assert collect_sorted_tuples(
        unused_records_table(spark, lake_dir).read(), "id", "reason"
    ) == [
        (None, "no_id"),
        (1, "in_raw_table"),
        (2, "superseded"),
        (3, "low_price"),
        (3, "superseded"),
        (4, "undated"),
    ]


def test_report_warns_of_stale_data_when_raw_table_changes(spark, tmp_path):
    lake_dir = write_tables(tmp_path, listings=[listing(1, JULY)])
    silver_listings(spark, lake_dir, lake_dir)
    Lake(spark, lake_dir).listings()

    write_rows(
        tmp_path / "listings.parquet",
        "listings",
        [listing(1, JULY), listing(1, AUGUST)],
    )
    with pytest.warns(StaleTableWarning, match="raw table has changed"):
        price_trend(spark, lake_dir)
    assert ("silver/listings", "raw", "listings.parquet") in collect_sorted_tuples(
        stale_tables(spark, lake_dir)
    )
