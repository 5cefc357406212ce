"""Tests comparing sketches, profiles and segmentations with exact results computed in Python."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from staylake.operators.segmentation import segment_series
from tests.support import (
    parametrize_job_runs,
    collect_rows,
    run_reference_query,
    create_df,
)


def brute_force_segmentation(counts: list[int]) -> list[tuple[int, int]]:
    """Return the optimal (start, length) segments by evaluating every candidate change point."""
    if len(counts) < 4:
        return [(0, len(counts))]
    sums = [0, *accumulate(map(math.log1p, counts))]
    square_sums = [0, *accumulate(math.log1p(count) ** 2 for count in counts)]
    best_by_end = {0: (0.0, [])}
    for end in range(4, len(counts) + 1):
        candidates = []
        for start, (cost, segments) in best_by_end.items():
            if (length := end - start) >= 4:
                squared_error = (
                    square_sums[end]
                    - square_sums[start]
                    - (sums[end] - sums[start]) ** 2 / length
                )
                candidates.append(
                    (cost + squared_error + 1, [*segments, (start, length)])
                )
        min_cost = min(cost for cost, _ in candidates)
        best_by_end[end] = next(
            candidate for candidate in candidates if candidate[0] <= min_cost + 1e-9
        )
    return best_by_end[len(counts)][1]


@parametrize_job_runs("approx_price_quantiles")
def test_price_quantile_rank_error_is_within_half_a_percent(run):
    prices_by_month = defaultdict(list)
    for night in run_reference_query(run.data_dir, "typed_nights"):
        if night["price"] is not None:
            prices_by_month[night["stay_date"].replace(day=1)].append(night["price"])

    assert sorted(row["stay_month"] for row in run.rows) == sorted(prices_by_month)
    for row in run.rows:
        prices = sorted(prices_by_month[row["stay_month"]])
        assert row["prices"] == len(prices)
        assert row["p10"] <= row["p50"] <= row["p90"] <= row["p99"]
        for percentile in (10, 50, 90, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in prices
            assert bisect_left(prices, estimate) <= (percentile + 0.5) / 100 * len(
                prices
            )
            assert bisect_right(prices, estimate) >= (percentile - 0.5) / 100 * len(
                prices
            )


@parametrize_job_runs("approx_distinct_guests")
def test_approx_distinct_guest_count_is_within_five_percent(run):
    guests_by_group = defaultdict(list)
    for review in run_reference_query(run.data_dir, "district_reviews"):
        district = review["district"]
        year = str(review["review_date"].year)
        if (guest_id := review["reviewer_id"]) is not None:
            guests_by_group["district_year", district, year].append(guest_id)
            guests_by_group["district", district, "All"].append(guest_id)
            guests_by_group["year", "All", year].append(guest_id)
            guests_by_group["total", "All", "All"].append(guest_id)

    assert len(run.rows) == len(guests_by_group)
    for row in run.rows:
        guest_ids = guests_by_group[row["grain"], row["district"], row["review_year"]]
        assert row["reviews"] == len(guest_ids)
        assert abs(row["guests"] - len(set(guest_ids))) <= max(
            2, 0.05 * len(set(guest_ids))
        )


@parametrize_job_runs("profile_source_columns")
def test_column_profiles_are_exact(run):
    expected = []
    for table in ("listings", "listing_calendar", "listing_reviews", "neighbourhoods"):
        for column, values in (
            pq.read_table(f"{run.data_dir}/{table}.parquet").to_pydict().items()
        ):
            non_null = [value for value in values if value is not None]
            distinct_count = None
            if column != "boundary":
                distinct_count = len(
                    {value if value == value else "NaN" for value in non_null}
                )
            max_length = max(
                (len(value) for value in non_null if isinstance(value, str)),
                default=None,
            )
            expected.append(
                (
                    table,
                    column,
                    len(values),
                    len(values) - len(non_null),
                    distinct_count,
                    max_length,
                )
            )
    profiles = run.result.drop_columns("data_type").to_pylist()
    assert Counter(tuple(row.values()) for row in profiles) == Counter(expected)


@parametrize_job_runs("demand_regimes")
def test_demand_regimes_match_optimal_segmentation_per_district(run):
    weekly_counts = defaultdict(Counter)
    for review in run_reference_query(run.data_dir, "district_reviews"):
        review_date = review["review_date"]
        weekly_counts[review["district"]][
            review_date - timedelta(review_date.weekday())
        ] += 1
    observed_weeks = {week for counts in weekly_counts.values() for week in counts}

    expected = []
    for district, counts in weekly_counts.items():
        span_days = (max(observed_weeks) - min(observed_weeks)).days
        weeks = [
            min(observed_weeks) + timedelta(days) for days in range(0, span_days + 1, 7)
        ]
        series = [counts[week] for week in weeks]
        for start, length in brute_force_segmentation(series):
            review_count = sum(series[start : start + length])
            expected.append(
                (
                    district,
                    weeks[start],
                    weeks[start + length - 1],
                    length,
                    review_count,
                )
            )
    assert sorted(tuple(row.values()) for row in run.rows) == sorted(expected)


def test_segments_of_short_and_sparse_series_are_optimal(spark):
    rng = Random(3)
    all_series = [
        [5],
        [1, 90, 1],
        [9] * 4 + [0] * 60 + [9] * 4,
        [0] * 40 + [200] + [0] * 40,
    ]
    for _ in range(40):
        weights = [rng.choice([1, 20, 80]), 1, 1, 1]
        all_series.append(
            [*rng.choices([0, 1, 7, 60], weights, k=rng.randrange(120)), 1]
        )
    rows = [
        (
            series_id,
            [(step, count) for step, count in enumerate(series) if count],
            len(series),
        )
        for series_id, series in enumerate(all_series)
    ]
    schema = (
        "number int, counts array<struct<step: bigint, count: bigint>>, length bigint"
    )
    segments = segment_series(
        F.col("counts"), F.col("length"), min_length=4, penalty=1.0
    )

    for row in collect_rows(
        create_df(spark, schema, rows).select("number", segments.alias("found"))
    ):
        actual = [(segment["start"], segment["length"]) for segment in row["found"]]
        assert actual == brute_force_segmentation(all_series[row["number"]])
