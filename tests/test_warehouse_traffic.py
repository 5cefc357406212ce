"""Test that facts join to dimensions as sets of nights, even when listings cannot be broadcast."""

from staylake.plans.gold.warehouse import warehouse_night_facts
from staylake.plans.silver.calendar import silver_calendar
from staylake.session import MAX_BROADCAST_BYTES_KEY
from tests.support import (
    assert_same_rows,
    day,
    listing,
    make_review,
    collect_rows,
    run_reference_query,
    write_tables,
)
from tests.traffic import long_calendar, count_shuffled_rows, write_snapshots


def test_warehouse_shuffle_row_count_is_below_input_row_count(spark, tmp_path):
    input_row_count = write_snapshots(
        tmp_path,
        listing_calendar=lambda snapshot: long_calendar(snapshot, 100),
        listings=lambda snapshot: [
            listing(listing_id, snapshot) for listing_id in range(400)
        ],
    )
    root = str(tmp_path)
    session = spark.newSession()
    fact_rows = []
    # The date dimension fits within this broadcast threshold, but the listing dimension does not.
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "12000")

    def collect_facts() -> None:
        fact_rows.extend(collect_rows(warehouse_night_facts(session, root, root)))

    assert 0 < count_shuffled_rows(session, collect_facts) < 0.7 * input_row_count
    assert_same_rows(fact_rows, run_reference_query(root, "warehouse_night_facts"))


def test_intra_month_versions_and_reviews_join_to_correct_nights(spark, tmp_path):
    dates = ["2024-07-01", "2024-07-02", "2024-07-15", "2024-07-31", "2024-08-01"]
    root = write_tables(
        tmp_path,
        listing_calendar=long_calendar("2024-06-20", 3),
        listings=[listing(1, date, price=f"${20 + i}") for i, date in enumerate(dates)],
        listing_reviews=[
            make_review(i, date, review_date=day(date)) for i, date in enumerate(dates)
        ],
    )
    expected = run_reference_query(root, "warehouse_night_facts")
    assert_same_rows(collect_rows(warehouse_night_facts(spark, root, root)), expected)
    silver_calendar(spark, root, root)
    assert_same_rows(collect_rows(warehouse_night_facts(spark, root, root)), expected)
