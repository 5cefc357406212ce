"""Small test cases with expected results calculated by hand, independently of the jobs' SQL."""

from datetime import timedelta

import pytest
from pytest import approx

from staylake.catalog import jobs
from staylake.operators.profiling import DataQualityError, require_one_match
from tests.support import (
    day,
    listing,
    night,
    make_review,
    create_df,
    collect_sorted_tuples,
    write_tables,
)

JULY = "2024-07-06"
AUGUST = "2024-08-03"
SEPTEMBER = "2024-09-07"


@pytest.fixture
def result_of(spark, tmp_path):
    def run_job(job_name: str, *columns: str, **tables) -> list[tuple]:
        return collect_sorted_tuples(
            jobs()[job_name](spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_job


def test_amenity_premium_ignores_groups_without_baseline(result_of):
    specs = [("A", 200, '["pool"]')] * 5 + [("A", 100, "[]")] * 5
    specs += (
        [("B", 300, '["pool", "gym"]')] * 90
        + [("C", 50, "[]")] * 89
        + [("C", 75, '["cot"]')]
    )
    rows = [
        listing(
            i,
            neighbourhood_group_cleansed=district,
            price=f"${price}",
            amenities=amenities,
        )
        for i, (district, price, amenities) in enumerate(specs)
    ]
    assert result_of("amenity_price_premium", listings=rows) == [
        ("cot", 1, approx(1.5)),
        ("gym", 90, None),
        ("pool", 95, approx(2.0)),
    ]


def test_rating_aspects_reports_positive_and_negative_correlations(result_of):
    rows = [
        listing(
            rating,
            review_scores_rating=rating,
            review_scores_cleanliness=cleanliness,
            review_scores_value=value,
            review_scores_location=5,
        )
        for rating, cleanliness, value in [(3, 4, 5), (4, 4.5, 3), (5, 5, 4)]
    ]
    assert result_of(
        "rating_aspects", listings=[*rows, listing(9, review_scores_value=1)]
    )[:3] == [
        ("All", "cleanliness", 3, 4.5, approx(1), approx(2)),
        ("All", "location", 3, 5, None, None),
        ("All", "value", 3, 4, approx(-0.5), approx(-0.5)),
    ]


def test_booking_lead_times_counts_only_previously_available_nights(result_of):
    states_by_night = {
        (1, "08-05"): "tf",
        (2, "08-05"): "tt",
        (3, "08-05"): "ff",
        (1, "08-13"): "tt",
    }
    calendar = [
        night(listing_id, f"2024-{date}", snapshot, state)
        for (listing_id, date), states in states_by_night.items()
        for snapshot, state in zip((JULY, AUGUST), states)
    ]
    calendar.append(night(4, "2024-08-05", AUGUST, "f"))
    assert result_of("booking_lead_times", listing_calendar=calendar) == [
        ("Unknown", 2, 2, 1, 0.5),
        ("Unknown", 10, 1, 0, 0),
    ]


def test_gap_between_unavailable_nights_is_stranded_if_below_minimum_stay(result_of):
    calendar = [
        night(1, f"2024-07-{day_of_month}", JULY, state, price="$50", minimum_nights=3)
        for day_of_month, state in enumerate("tfttftttft", 10)
    ]
    assert result_of("stranded_nights", listing_calendar=calendar) == [
        ("Unknown", day("2024-07-01"), 2, 1, 2, 100)
    ]


def test_price_index_ignores_new_and_returning_listings(result_of):
    prices_by_snapshot = {
        JULY: {1: 100, 2: 100, 3: 20},
        AUGUST: {1: 100, 2: 400, 4: 900},
        SEPTEMBER: {1: 75, 3: 500},
    }
    rows = [
        listing(listing_id, snapshot, price=f"${price}")
        for snapshot in prices_by_snapshot
        for listing_id, price in prices_by_snapshot[snapshot].items()
    ]
    assert result_of("matched_price_index", listings=rows) == [
        ("Unknown", day(JULY), 0, None, 100),
        ("Unknown", day(AUGUST), 2, approx(2), approx(200)),
        ("Unknown", day(SEPTEMBER), 1, approx(0.75), approx(150)),
    ]


def test_host_trend_counts_listing_transferred_away_and_back_as_lost_then_gained(
    result_of,
):
    rows = [
        listing(1, JULY, property_type="Entire loft", price="$200"),
        *(listing(2, snapshot) for snapshot in (JULY, AUGUST)),
        listing(1, AUGUST, host_id=2),
        *(listing(listing_id, SEPTEMBER) for listing_id in (1, 3)),
    ]
    assert result_of("host_trend", listings=rows) == [
        (1, day(JULY), 2, 1, 150, None, None, None, None),
        (1, day(AUGUST), 1, 0, 100, day(JULY), 0, 1, -1),
        (1, day(SEPTEMBER), 2, 0, 100, day(AUGUST), 2, 1, 1),
        (2, day(AUGUST), 1, 0, 100, None, None, None, None),
    ]


def test_best_balance_ranks_listings_by_combined_score(result_of):
    metrics = {
        1: (50, 10, 4, 1),
        2: (80, 300, 4.5, 3),
        3: (200, 300, 5, 2),
        4: (20, 0, 5, 9),
    }
    rows = [
        listing(
            listing_id,
            price=f"${price}",
            availability_365=available_nights,
            review_scores_rating=rating,
            reviews_per_month=reviews_per_month,
        )
        for listing_id, (
            price,
            available_nights,
            rating,
            reviews_per_month,
        ) in metrics.items()
    ]
    assert result_of(
        "best_balance", "position", "listing_id", "balance_score", listings=rows
    ) == [
        (1, 2, 5 / 8),
        (2, 3, 4 / 8),
        (3, 1, 2 / 8),
    ]


def test_long_block_across_years_is_excluded_and_review_estimate_can_exceed_cap(
    result_of,
):
    def make_unavailable_nights(
        listing_id: int, start_date: str, num_nights: int
    ) -> list[dict]:
        dates = (
            str(day(start_date) + timedelta(offset)) for offset in range(num_nights)
        )
        return [night(listing_id, date, JULY, "f") for date in dates]

    homes = [
        listing(n, property_type="Entire loft", minimum_nights=200 * (n - 1))
        for n in (1, 2)
    ]
    assert result_of(
        "yearly_night_caps",
        listings=[*homes, listing(3)],
        listing_calendar=make_unavailable_nights(1, "2024-12-30", 5)
        + make_unavailable_nights(2, "2024-12-12", 40),
        listing_reviews=[make_review(n, JULY, listing_id=n) for n in (1, 2, 3)],
    ) == [
        (1, 2024, 1, 2, 6, 6, False, 1, True),
        (1, 2025, 1, 3, 0, 3, False, 0, False),
        (2, 2024, 1, 0, 400, 366, True, 1, True),
        (2, 2025, 1, 0, 0, 0, False, 0, False),
    ]


def test_night_facts_join_to_listing_version_valid_on_stay_date(result_of):
    assert result_of(
        "warehouse_night_facts",
        *("stay_date", "version", "listed_price", "reviews"),
        listings=[listing(1, JULY), listing(1, AUGUST, price="$120")],
        listing_calendar=[
            night(1, date, JULY) for date in ("2024-07-05", "2024-08-02", AUGUST)
        ],
        listing_reviews=[
            make_review(review_id, AUGUST, review_date=day(AUGUST))
            for review_id in (1, 2)
        ],
    ) == [
        (day("2024-07-05"), None, None, 0),
        (day("2024-08-02"), 1, 100, 0),
        (day(AUGUST), 2, 120, 2),
    ]


@pytest.mark.parametrize("dimension", [[], [(1,), (1,)]], ids=["missing", "doubled"])
def test_fact_must_match_exactly_one_dimension_row(spark, dimension):
    facts_df = create_df(spark, "key int", [(1,), (None,)])
    with pytest.raises(DataQualityError, match="No single dimension row"):
        require_one_match(facts_df, create_df(spark, "key int", dimension), ["key"])
