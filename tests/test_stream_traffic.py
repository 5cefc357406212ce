"""Calendar micro-batches are merged without shuffling per-night rows, whether new or stored."""

from staylake.streaming.availability import (
    availability_table,
    stream_calendar_availability,
)
from tests.support import assert_same_rows, collect_rows, run_reference_query
from tests.traffic import long_calendar, count_shuffled_rows, write_snapshots


def test_stream_shuffles_fewer_rows_than_nights_across_all_batches(spark, tmp_path):
    root = str(tmp_path)
    night_count = write_snapshots(tmp_path, listing_calendar=long_calendar)
    shuffled_count = count_shuffled_rows(
        spark, lambda: stream_calendar_availability(spark, root, root)
    )
    availability_rows = collect_rows(
        availability_table(spark, root).read().drop("stay_month")
    )
    assert len(availability_rows) < shuffled_count < night_count
    assert_same_rows(
        availability_rows, run_reference_query(root, "stream_calendar_availability")
    )
