"""Stored tables reach the same state regardless of load order, replays and failures."""

from functools import reduce

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.checkpoints import materialize
from staylake.operators.profiling import DataQualityError
from staylake.plans.gold.layers import SUMMARY_KEYS, bronze_table, gold_area_summary
from staylake.plans.lake import Lake
from staylake.plans.silver import history
from staylake.plans.silver.backfill import backfill_late_scrapes
from staylake.plans.silver.calendar import publish_calendar
from staylake.plans.silver.layer import build_silver_layer
from staylake.plans.silver.listings import refine_listings, silver_listings
from staylake.plans.silver.reviews import publish_reviews
from staylake.plans.silver.storage import read_source, rejected_rows_table, silver_table
from staylake.plans.silver.weather import publish_weather
from staylake.sources.export import export_evenly
from staylake.sources.filesystem import Folder
from staylake.sources.tables import inherit_tables
from staylake.sources.versioned import NULL_PARTITION, VersionedTable
from tests.support import (
    assert_same_rows,
    day,
    listing,
    night,
    create_raw_df,
    make_review,
    collect_rows,
    run_reference_query,
    create_df,
    utc,
    collect_sorted_tuples,
    write_rows,
    write_tables,
)

JULY, AUGUST = "2024-07-06", "2024-08-03"


def create_dated_df(spark, *rows: tuple[str | None, int]):
    return create_df(
        spark,
        "date date, number int",
        [(date_str and day(date_str), n) for date_str, n in rows],
    )


def list_partition_files(table: VersionedTable, partition: str) -> list[str]:
    return sorted(table.read([partition]).inputFiles())


@pytest.fixture(scope="module")
def snapshots(spark, datasets):
    """Return the "awkward" dataset's silver listings, one DataFrame per snapshot, oldest first."""
    listings_df = materialize(Lake(spark, datasets["awkward"]).listings())
    dates = collect_sorted_tuples(listings_df.select("snapshot_date").distinct())
    return [listings_df.where(F.col("snapshot_date") == date) for (date,) in dates]


def test_upsert_rewrites_only_affected_partitions_and_isolates_readers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "date")
    table.overwrite(create_dated_df(spark, (JULY, 1), (AUGUST, 2), (None, 3)))
    pre_upsert_df = table.read()
    july_files = list_partition_files(table, JULY)

    changes_df = create_dated_df(spark, (AUGUST, 20), (None, 30))
    table.upsert(
        changes_df, lambda df: df.groupBy("date").agg(F.max("number").alias("number"))
    )

    assert collect_sorted_tuples(table.read()) == [
        (None, 30),
        (day(JULY), 1),
        (day(AUGUST), 20),
    ]
    assert collect_sorted_tuples(pre_upsert_df, "number") == [(1,), (2,), (3,)]
    assert list_partition_files(table, JULY) == july_files
    assert len(table.obsolete_folders()) == 2


def test_failed_overwrite_is_not_visible_to_readers(spark, tmp_path, break_publishing):
    table = VersionedTable(spark, str(tmp_path))
    table.overwrite(spark.range(2))
    break_publishing(table.path)
    with pytest.raises(OSError, match="storage is down"):
        table.overwrite(spark.range(5))

    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    [orphaned_dir] = table.obsolete_folders()
    assert spark.read.parquet(orphaned_dir).count() == 5


def test_upsert_fails_on_concurrent_write(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.overwrite(spark.range(1))

    def merge_with_concurrent_write(df):
        table.overwrite(spark.range(5, 6))
        return df

    with pytest.raises(FileExistsError):
        table.upsert(spark.range(1, 2), merge_with_concurrent_write)
    assert collect_sorted_tuples(table.read()) == [(5,)]


@pytest.mark.parametrize(
    "name, publish, deliver_by",
    [
        ("calendar", publish_calendar, "source_file"),
        ("reviews", publish_reviews, "source_file"),
        ("weather", publish_weather, "response_id"),
    ],
)
def test_batch_merge_is_order_independent_and_idempotent(
    spark, datasets, tmp_path, name, publish, deliver_by
):
    raw_df = read_source(spark, datasets["awkward"], name)
    root = str(tmp_path)
    in_first_batch = F.xxhash64(deliver_by) > 0
    publish(raw_df.where(in_first_batch), root)
    publish(raw_df.where(~in_first_batch), root)
    rejected_count = rejected_rows_table(spark, root, name).read().count()
    publish(raw_df.where(in_first_batch), root)

    expected = run_reference_query(datasets["awkward"], f"silver_{name}")
    stored_df = getattr(Lake(spark, root), name)()
    assert_same_rows(collect_rows(stored_df.select(*expected[0])), expected)
    assert rejected_rows_table(spark, root, name).read().count() == rejected_count > 0


def test_snapshot_rerun_overwrites_only_that_snapshot(spark, tmp_path):
    root = str(tmp_path / "lake")
    initial_rows = [
        listing(1, JULY),
        listing(1, AUGUST),
        listing(2, source_file="unknown_listings.csv"),
    ]
    corrected_rows = [listing(9, JULY), listing(1, AUGUST, price="on request")]
    silver_listings(
        spark, write_tables(tmp_path / "first", listings=initial_rows), root
    )
    data_dir = write_tables(tmp_path / "corrected", listings=corrected_rows)
    stored_df = silver_listings(spark, data_dir, root, snapshot=day(AUGUST))

    assert collect_sorted_tuples(stored_df, "snapshot_date", "listing_id") == [
        (day(JULY), 1)
    ]
    rejected_df = rejected_rows_table(spark, root, "listings").read()
    assert collect_sorted_tuples(rejected_df, "id", "reason") == [
        (1, "bad_price"),
        (2, "undated"),
    ]


def test_late_scrape_backfill_inserts_updates_and_deletes(spark, tmp_path):
    late_scraped_at = utc("2024-08-06T00:00")
    root = str(tmp_path / "lake")
    on_time_rows = [
        listing(1, JULY),
        listing(1, AUGUST),
        listing(2, AUGUST),
        listing(3, AUGUST),
    ]
    corrections = [
        listing(2, AUGUST, last_scraped=late_scraped_at, price="$200"),
        listing(3, AUGUST, last_scraped=late_scraped_at, price=None),
        listing(4, AUGUST, last_scraped=late_scraped_at),
    ]
    silver_listings(
        spark, write_tables(tmp_path / "early", listings=on_time_rows), root
    )
    table = silver_table(spark, root, "listings")
    july_files = list_partition_files(table, JULY)
    data_dir = write_tables(tmp_path / "all", listings=on_time_rows + corrections)

    report = collect_sorted_tuples(backfill_late_scrapes(spark, data_dir, root))
    assert report == [(day(JULY), 1, 0, 0, 0, 1), (day(AUGUST), 3, 1, 1, 1, 3)]
    backfill_late_scrapes(spark, data_dir, root)
    assert collect_sorted_tuples(table.read([AUGUST]), "listing_id", "price") == [
        (1, 100),
        (2, 200),
        (4, 100),
    ]
    assert list_partition_files(table, JULY) == july_files


def test_current_listings_are_independent_of_snapshot_order(
    spark, datasets, snapshots, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    for i in (3, 0, 4, 1, 0, 2):
        history.merge_into_current(table, snapshots[i])
    expected = run_reference_query(datasets["awkward"], "upsert_current_listings")
    assert_same_rows(collect_rows(history.current_listings(table)), expected)


@pytest.mark.parametrize("order", [(0, 1, 2, 2, 3, 4, 1), (3, 0, 4, 2, 1)])
def test_history_update_is_order_independent_and_idempotent(
    spark, datasets, snapshots, tmp_path, order
):
    table = silver_table(spark, str(tmp_path), "listing_history")
    loaded_snapshots = {}
    for i in order:
        loaded_snapshots[i] = snapshots[i]
        history.update_history(
            table, reduce(DataFrame.union, loaded_snapshots.values())
        )
    assert_same_rows(
        collect_rows(table.read()),
        run_reference_query(datasets["awkward"], "listing_history"),
    )
    if list(loaded_snapshots) == sorted(loaded_snapshots):
        assert all(
            folder.endswith(NULL_PARTITION) for folder in table.obsolete_folders()
        )


def test_late_arriving_snapshot_inserts_history_version(spark, tmp_path):
    rows = [listing(1, "2025-01-04"), listing(1, "2025-03-01", price="$120")]
    history.listing_history(
        spark, write_tables(tmp_path / "early", listings=rows), str(tmp_path)
    )
    rows.append(listing(1, "2025-02-01", price="$80"))
    data_dir = write_tables(tmp_path / "late", listings=rows)
    history_df = history.listing_history(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(history_df, "version", "price", "valid_to") == [
        (1, 100, day("2025-02-01")),
        (2, 80, day("2025-03-01")),
        (3, 120, None),
    ]


def test_corrected_snapshot_updates_current_listings_and_history(spark, tmp_path):
    current_table = silver_table(spark, str(tmp_path), "current_listings")
    history_table = silver_table(spark, str(tmp_path), "listing_history")
    for price in ("$100", "$80"):
        snapshot_df = refine_listings(
            create_raw_df(spark, "listings", [listing(1, price=price)])
        )
        history.merge_into_current(current_table, snapshot_df)
        history.update_history(history_table, snapshot_df)
    assert collect_sorted_tuples(
        history.current_listings(current_table), "snapshots", "price"
    ) == [(1, 80)]
    assert collect_sorted_tuples(history_table.read(), "version", "price") == [(1, 80)]


def test_layers_resume_from_storage_and_gold_requires_valid_primary_keys(
    spark, datasets, tmp_path
):
    root = str(tmp_path)
    expected = run_reference_query(datasets["awkward"], "gold_area_summary")
    gold_area_summary(spark, datasets["awkward"], root)
    resumed_df = gold_area_summary(spark, "no raw tables here", root, start="silver")
    assert_same_rows(collect_rows(resumed_df), expected)

    listings_table = silver_table(spark, root, "listings")
    listings_table.overwrite(listings_table.read().union(listings_table.read()))
    with pytest.raises(DataQualityError, match="Not a key"):
        gold_area_summary(spark, "no raw tables here", root, start="gold")
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{root}/gold/area_summary")), expected
    )


def test_incremental_load_does_not_rewrite_other_snapshots_in_any_layer(
    spark, tmp_path
):
    root = str(tmp_path)

    def load_snapshot(snapshot: str, review_id: int) -> list[tuple]:
        row_by_table = {
            "listings": listing(1, snapshot),
            "listing_calendar": night(1, snapshot, snapshot),
            "listing_reviews": make_review(review_id, snapshot),
        }
        for table, row in row_by_table.items():
            write_rows(tmp_path / f"{table}.parquet/{snapshot}.parquet", table, [row])
        return collect_sorted_tuples(
            gold_area_summary(spark, root, root), "known_nights", "reviews"
        )

    assert load_snapshot(JULY, 1) == [(1, 1)]
    table_factories = bronze_table, silver_table
    tables = [
        factory(spark, root, name)
        for factory in table_factories
        for name in SUMMARY_KEYS
    ]
    july_files = [set(table.read().inputFiles()) for table in tables]
    assert load_snapshot(AUGUST, 2) == [(2, 2)]
    assert all(
        files < set(table.read().inputFiles())
        for files, table in zip(july_files, tables)
    )

    versions = [table.version() for table in tables]
    gold_area_summary(spark, root, root)
    assert [table.version() for table in tables] == versions


def test_silver_layer_rebuild_ingests_only_new_snapshot(spark, tmp_path):
    lake_dir = write_tables(tmp_path / "lake")
    data_dir = str(tmp_path / "deliveries")
    inherit_tables(spark, data_dir, lake_dir)
    table = silver_table(spark, lake_dir, "listings")
    july_files = []
    for snapshot in (JULY, AUGUST):
        path = tmp_path / f"deliveries/listings.parquet/{snapshot}.parquet"
        write_rows(path, "listings", [listing(1, snapshot)])
        counts_df = build_silver_layer(spark, data_dir, lake_dir)
        july_files.append(list_partition_files(table, JULY))
    assert collect_sorted_tuples(counts_df) == [("listings", "stored", 2)]
    assert july_files[0] == july_files[1]


def test_redelivered_review_rewrites_only_its_partition(spark, tmp_path):
    def publish(*rows: dict) -> VersionedTable:
        return publish_reviews(
            create_raw_df(spark, "listing_reviews", rows), str(tmp_path)
        )

    july_files = list_partition_files(
        publish(make_review(1, JULY), make_review(2, AUGUST)), JULY
    )
    table = publish(
        make_review(2, "2024-09-07", review_text="edited"), make_review(3, "2024-09-07")
    )
    review_texts = collect_sorted_tuples(table.read(), "review_id", "review_text")
    assert review_texts == [(1, None), (2, "edited"), (3, None)]
    assert list_partition_files(table, JULY) == july_files


def test_rejected_review_is_not_counted_as_stored_and_duplicates_count_once(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        listings=[listing(1, price="$1")] * 2,
        listing_reviews=[make_review(1, JULY)]
        + [make_review(2, JULY, listing_id=None)] * 2,
    )
    assert collect_sorted_tuples(build_silver_layer(spark, data_dir)) == [
        ("listings", "low_price", 1),
        ("reviews", "incomplete", 1),
        ("reviews", "stored", 1),
    ]


def test_current_version_is_resolved_without_listing_all_versions(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path))
    original_names = Folder.names
    table.overwrite(spark.range(1))

    def list_names_outside_table(folder: Folder) -> list[str]:
        assert str(tmp_path) not in folder.address()
        return original_names(folder)

    monkeypatch.setattr(Folder, "names", list_names_outside_table)
    for version in range(2, 20):
        table.caught_up("source", {"part": str(version)})
        assert table.version() == version


@pytest.mark.parametrize("rows, tasks", [(3, 14), (6, 5), (20_001, 7)])
def test_exported_files_differ_by_at_most_one_row(spark, tmp_path, rows, tasks):
    export_evenly(spark.range(0, rows, numPartitions=tasks), str(tmp_path / "export"))
    row_counts = sorted(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("export/*.parquet")
    )
    assert row_counts == [
        count for file_index in range(6) if (count := (rows + file_index) // 6)
    ]


def test_failed_export_preserves_previous_export(spark, tmp_path):
    path = str(tmp_path / "export")
    export_evenly(spark.range(9), path)
    with pytest.raises(Exception, match="out of order"):
        export_evenly(
            spark.range(9).selectExpr("string(raise_error('out of order')) AS id"), path
        )
    assert spark.read.parquet(path).count() == 9
