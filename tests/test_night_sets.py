"""Merging calendars as sets of nights gives the same result as merging them row by row."""

from staylake.plans.lake import Lake
from staylake.plans.silver import calendar
from tests.support import (
    assert_same_rows,
    night,
    create_raw_df,
    collect_rows,
    run_reference_query,
)
from tests.traffic import long_calendar, count_shuffled_rows, write_snapshots


def test_silver_calendar_shuffles_far_fewer_rows_than_nights(spark, tmp_path):
    root = str(tmp_path)
    night_count = write_snapshots(tmp_path, listing_calendar=long_calendar)
    assert (
        0
        < count_shuffled_rows(spark, lambda: collect_rows(Lake(spark, root).calendar()))
        < night_count / 3
    )
    shuffled_count = count_shuffled_rows(
        spark, lambda: calendar.silver_calendar(spark, root, root)
    )
    assert 0 < shuffled_count < night_count / 3
    rerun_df = calendar.silver_calendar(spark, root, root)
    assert_same_rows(
        collect_rows(rerun_df), run_reference_query(root, "silver_calendar")
    )


def test_set_merge_handles_month_ends_duplicates_nulls_and_daily_prices(
    spark, tmp_path
):
    dates = [
        "2024-01-01",
        "2024-01-30",
        "2024-01-31",
        "2024-02-01",
        "2024-02-29",
        "1969-12-31",
    ]
    older_rows = [
        night(1, date, "2024-01-01", price=f"${20 + i}") for i, date in enumerate(dates)
    ]
    newer_rows = [
        night(1, "2024-01-31", "2024-01-15", None, price=None, host_id=None),
        night(1, "2024-01-30", "unknown", "f"),
        {**night(1, "2024-02-01", "2024-01-15"), "stay_date": None},
        night(None, "2024-02-29", "2024-01-15"),
    ]
    raw_df = create_raw_df(spark, "listing_calendar", 2 * (older_rows + newer_rows))
    expected = collect_rows(calendar.get_latest_nights(calendar.typed_nights(raw_df)))
    assert len(expected) == 8
    assert_same_rows(collect_rows(calendar.refine_calendar(raw_df)), expected)
    for rows in (newer_rows, older_rows, newer_rows):
        table = calendar.publish_calendar(
            create_raw_df(spark, "listing_calendar", rows), str(tmp_path)
        )
    assert_same_rows(collect_rows(table.read()), expected)
