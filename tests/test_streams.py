"""Test streaming jobs across restarts, late and duplicate data, and partial batch failures."""

import json
import os
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from staylake.streaming import price_alerts
from staylake.streaming.archives import streaming_loader
from staylake.streaming.availability import availability_table
from staylake.streaming.cleaning import cleaning_report, stream_clean_listings
from staylake.streaming.price_alerts import alert_table, find_alerts
from staylake.streaming.rain_spells import spell_table
from staylake.streaming.review_demand import increment_review_counts, demand_table
from staylake.streaming.runtime import await_all, read_inbox, start_query
from staylake.streaming.watch import STREAMS, watch
from tests.support import (
    day,
    make_download,
    link,
    listing,
    night,
    create_raw_df,
    make_review,
    create_df,
    utc,
    collect_sorted_tuples,
    write_rows,
    write_tables,
)


@pytest.fixture
def lake(tmp_path) -> str:
    return str(tmp_path / "lake")


@pytest.fixture
def deliver(spark, tmp_path, lake):
    """Write any given rows to a new inbox file, then run the stream on all available input."""
    file_ids = count()

    def deliver_rows(stream_name: str, *rows: dict) -> None:
        if rows:
            write_rows(
                tmp_path / f"inbox/{next(file_ids)}.parquet",
                STREAMS[stream_name][0],
                rows,
            )
        watch(spark, stream_name, str(tmp_path / "inbox"), lake)

    return deliver_rows


def rain(response_id: int, precipitation_by_hour: dict[str, float]) -> dict:
    records = [
        {"timestamp": f"{hour}:00Z", "precipitation": amount}
        for hour, amount in precipitation_by_hour.items()
    ]
    return {
        "response_id": response_id,
        "site_id": 1,
        "http_status": 200,
        "payload": json.dumps({"weather": records}),
    }


def test_each_row_is_cleaned_or_quarantined_once(spark, lake, deliver):
    deliver("cleaning", listing(1), listing(1), listing(2, price=None))
    deliver("cleaning")
    deliver("cleaning", listing(3, price="$400"))
    assert collect_sorted_tuples(cleaning_report(spark, lake)) == [
        ("2024-07-06_listings.csv", 3, 1, 2, 200)
    ]


def test_multi_file_table_is_replayed_in_place_regardless_of_file_age(
    spark, tmp_path, lake
):
    for i in range(5):
        path = tmp_path / f"day=1/listings.parquet/part [{i}].parquet"
        write_rows(path, "listings", [listing(i)])
        os.utime(path, (0, i * 10**8))
    report_df = stream_clean_listings(spark, str(tmp_path / "day=1"), lake)

    assert collect_sorted_tuples(report_df, "clean_rows", "listings") == [(5, 5)]
    assert len(list(tmp_path.glob("lake/progress/clean_listings/commits/[0-9]"))) == 3
    assert not (tmp_path / "lake/inbox").exists()


def test_late_reading_retracts_stale_alert_and_emits_new_alert(spark, lake, deliver):
    def collect_alerts() -> list[tuple]:
        return collect_sorted_tuples(
            alert_table(spark, lake).read(), "previous_price", "price", "direction"
        )

    deliver(
        "price_alerts", listing(1, "2024-03-02"), listing(1, "2024-09-07", price="$180")
    )
    assert collect_alerts() == [(100, 180, "up")]
    late_rows = listing(1, "2024-06-01", price="$140"), listing(
        1, "2024-01-06", price="$200"
    )
    deliver("price_alerts", *late_rows)
    assert collect_alerts() == [(200, 100, "down")]


def test_only_newer_snapshot_updates_availability(
    spark, lake, deliver, break_publishing
):
    table = availability_table(spark, lake)
    deliver(
        "availability",
        *(night(n, "2024-08-10", "2024-07-06", price="$50") for n in (1, 2)),
    )
    newer = night(1, "2024-08-10", "2024-08-03", "f")
    older = night(2, "2024-08-10", "2024-07-01")

    break_publishing(table.path)
    with pytest.raises(StreamingQueryException):
        deliver("availability", newer, older)
    assert collect_sorted_tuples(table.read().drop("stay_month")) == [
        (day("2024-08-10"), 2, 2, 0, 50)
    ]
    deliver("availability")
    assert collect_sorted_tuples(table.read().drop("stay_month")) == [
        (day("2024-08-10"), 2, 1, 1, 50)
    ]


def test_late_response_merges_rain_spells_across_month_boundary(spark, lake, deliver):
    table = spell_table(spark, lake)
    first_response = rain(
        1, {"2024-05-05T10": 9.0, "2024-07-31T22": 0.5, "2024-08-01T02": 2.0}
    )
    # The truncated payload is synthetic test data.
    deliver(
        "rain_spells",
        first_response,
        {**first_response, "response_id": 2, "payload": "{"},
    )
    assert table.read().count() == 3
    may_partition_files = table.read(["2024-05-01"]).inputFiles()

    deliver("rain_spells", rain(3, {"2024-07-31T22": 0.0}))
    deliver("rain_spells", rain(4, {"2024-08-01T00": 0.1, "2024-08-01T02": 1.0}))
    assert collect_sorted_tuples(
        table.read(), "spell_start", "wet_hours", "peak_precipitation"
    ) == [
        (utc("2024-05-05T10:00"), 1, 9.0),
        (utc("2024-07-31T22:00"), 3, 2.0),
    ]
    assert table.read(["2024-05-01"]).inputFiles() == may_partition_files


def test_reviews_are_counted_exactly_once_across_files_and_failures(
    spark, tmp_path, lake, deliver, break_publishing
):
    write_tables(
        tmp_path / "lake", listings=[listing(1, neighbourhood_group_cleansed="Mitte")]
    )
    table = demand_table(spark, lake)
    week_start = day("2024-01-01")
    deliver(
        "review_demand",
        make_review(1, "2024-07-06"),
        make_review(2, "2024-07-06", listing_id=None),
    )
    break_publishing(table.path)
    with pytest.raises(StreamingQueryException):
        deliver(
            "review_demand",
            make_review(1, "unknown"),
            make_review(3, "unknown", listing_id=8),
        )
    deliver("review_demand")
    assert collect_sorted_tuples(table.read()) == [
        ("Mitte", week_start, 1),
        ("Unknown", week_start, 1),
    ]


def test_increment_review_counts_is_idempotent_per_batch_id(spark, lake):
    table = demand_table(spark, lake)
    batch_df = create_raw_df(spark, "listing_reviews", [make_review(1, "2024-07-06")])
    districts_df = create_df(
        spark, "listing_id bigint, district string", [(1, "Mitte")]
    )
    for batch_id in (0, 0, 1, 1):
        increment_review_counts(table, batch_df, districts_df, batch_id)
    assert collect_sorted_tuples(table.read(), "reviews") == [(2,)]


def test_only_newer_valid_download_overwrites_records_for_url(spark, lake, deliver):
    reviews_url = link("reviews.csv.gz")
    calendar_url = link("calendar.csv.gz")
    deliver(
        "archives",
        make_download(2, reviews_url, "a\n1\n2"),
        make_download(3, calendar_url, "b,c\n3"),
    )
    deliver(
        "archives",
        make_download(1, calendar_url, "b\n9"),
        make_download(4, reviews_url, "d\n4"),
    )
    # This synthetic payload is not valid gzip data.
    deliver("archives", make_download(5, calendar_url, "", payload=b"<html>"))

    loader = streaming_loader(spark, lake)
    assert collect_sorted_tuples(loader.table("reviews").read(), "record") == [
        ([("d", "4")],)
    ]
    assert collect_sorted_tuples(loader.table("calendar").read(), "record") == [
        ([("b", "3"), ("c", None)],)
    ]
    assert loader.table("calendar").version() == 1
    assert collect_sorted_tuples(loader.set_aside(), "file_id", "status") == [
        (5, "corrupt")
    ]


def test_await_all_stops_remaining_queries_on_failure(spark, tmp_path):
    write_rows(tmp_path / "inbox/0.parquet", "listings", [listing(1)])
    source_df = read_inbox(spark, str(tmp_path / "inbox"), "listings")
    streams = {
        "healthy": source_df,
        "failing": source_df.selectExpr("raise_error('out of order')"),
    }
    queries = [
        start_query(
            spark, df.writeStream.format("noop"), str(tmp_path / name), "1 second"
        )
        for name, df in streams.items()
    ]
    with pytest.raises(StreamingQueryException, match="out of order"):
        await_all(queries)
    assert not any(query.isActive for query in queries)


@pytest.mark.parametrize(
    "file", ["listings.parquet", "listings.parquet/feed=main/0.parquet"]
)
def test_replay_can_be_rerun_with_same_output_directory(spark, tmp_path, lake, file):
    for row_count in (4, 4, 6):
        write_rows(tmp_path / "raw" / file, "listings", map(listing, range(row_count)))
        report_df = stream_clean_listings(spark, str(tmp_path / "raw"), lake)
        assert collect_sorted_tuples(report_df, "clean_rows") == [(row_count,)]


def test_price_alert_batch_prunes_earlier_month_partitions(
    spark, lake, deliver, monkeypatch
):
    deliver("price_alerts", listing(1, "2024-01-06"), listing(2, "2024-02-03"))
    partitions = set()

    def find_alerts_spy(readings_df):
        partitions.update(
            path.split("/")[-2] for path in readings_df.inputFiles() if lake in path
        )
        return find_alerts(readings_df)

    monkeypatch.setattr(price_alerts, "find_alerts", find_alerts_spy)
    deliver("price_alerts", listing(1, "2024-05-04", price="$300"))
    assert collect_sorted_tuples(
        alert_table(spark, lake).read(), "previous_price", "price"
    ) == [(100, 300)]
    assert partitions == {"month=2024-05-01", "as_of=2024-02-01"}


def test_running_stream_refreshes_listings_lookup(spark, tmp_path, lake):
    (tmp_path / "inbox").mkdir()
    reviews_df = read_inbox(spark, str(tmp_path / "inbox"), "listing_reviews")
    write_tables(tmp_path / "lake")
    [query] = STREAMS["review_demand"][1](reviews_df, lake, "100 milliseconds")
    try:
        write_tables(
            tmp_path / "lake",
            listings=[listing(1, neighbourhood_group_cleansed="Mitte")],
        )
        write_rows(
            tmp_path / "delivery.parquet",
            "listing_reviews",
            [make_review(1, "2024-07-06")],
        )
        (tmp_path / "delivery.parquet").rename(tmp_path / "inbox/0.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(demand_table(spark, lake).read(), "district") == [
        ("Mitte",)
    ]
