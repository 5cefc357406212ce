"""Check the links between listings and their successors against brute-force greedy matching."""

import random
from collections import Counter, defaultdict

from staylake.operators.matching import match_greedily
from staylake.plans.market.relistings import relisted_homes
from tests.support import (
    day,
    parametrize_job_runs,
    haversine_km,
    listing,
    read_rows,
    make_review,
    run_reference_query,
    create_df,
    collect_sorted_tuples,
    write_tables,
)

JULY = "2024-07-06"
AUGUST = "2024-08-03"
SEPTEMBER = "2024-09-07"


def match_pairs_greedily(pairs: list[tuple]) -> dict:
    """Greedily match (..., left, right) tuples in sorted order and return {right: left}."""
    left_by_right, matched_left_ids = {}, set()
    for *_, left, right in sorted(pairs):
        if left not in matched_left_ids and right not in left_by_right:
            left_by_right[right] = left
            matched_left_ids.add(left)
    return left_by_right


def test_class_matching_with_tied_costs_equals_pairwise_matching(spark):
    rng = random.Random(1)
    members = [(rng.randrange(8), member) for member in range(30)]
    members += [(8 + member % 2, member) for member in range(30, 2001)]
    costs = {
        (left, right): rng.randrange(3) for left in range(4) for right in range(4, 8)
    }
    costs[8, 9] = 0
    matches_df = match_greedily(
        create_df(spark, "class int, id bigint", members),
        create_df(
            spark,
            "left int, right int, cost int",
            [(*pair, costs[pair]) for pair in costs],
        ),
    )
    pairs = (
        (costs.get((a, b)), left, right) for a, left in members for b, right in members
    )
    expected = match_pairs_greedily([pair for pair in pairs if pair[0] is not None])
    assert collect_sorted_tuples(matches_df, "right", "left") == sorted(
        expected.items()
    )


def test_relisted_home_is_tracked_across_both_feeds(spark, tmp_path):
    def make_listing(listing_id: int, snapshot: str, **overrides) -> dict:
        return listing(listing_id, snapshot, **{"accommodates": 2, **overrides})

    data_dir = write_tables(
        tmp_path,
        listings=[
            make_listing(9, JULY),
            make_listing(2, SEPTEMBER),
            make_listing(3, AUGUST, latitude=52.503),
        ],
        extra_listings=[
            make_listing(1, AUGUST, latitude=52.501),
            make_listing(2, SEPTEMBER, accommodates=6),
        ],
        listing_reviews=[make_review(1, JULY, listing_id=9)],
        extra_reviews=[make_review(1, JULY, listing_id=3), make_review(2, AUGUST)],
    )
    assert collect_sorted_tuples(relisted_homes(spark, data_dir)) == [
        (1, 9, 9, day(JULY), day(SEPTEMBER), 2),
        (2, 1, 9, day(JULY), day(SEPTEMBER), 2),
        (3, None, 3, day(AUGUST), day(AUGUST), 0),
        (9, None, 9, day(JULY), day(SEPTEMBER), 2),
    ]


@parametrize_job_runs("relisted_homes")
def test_relisted_homes_equal_chains_of_greedy_matches(run, tmp_path):
    def merge_feeds(main_table: str, extra_table: str, *key_columns: str) -> list[dict]:
        rows = read_rows(run.data_dir, extra_table) + read_rows(
            run.data_dir, main_table
        )
        return list({tuple(map(row.get, key_columns)): row for row in rows}.values())

    merged_dir = write_tables(
        tmp_path,
        listings=merge_feeds(
            "listings", "extra_listings", "id", "source_file", "last_scraped"
        ),
        listing_reviews=merge_feeds(
            "listing_reviews", "extra_reviews", "review_id", "source_file"
        ),
    )
    rows = sorted(
        run_reference_query(merged_dir, "silver_listings"),
        key=lambda row: row["snapshot_date"],
    )
    earliest_by_id, latest_by_id = (
        {row["listing_id"]: row for row in ordered_rows}
        for ordered_rows in (rows[::-1], rows)
    )

    def get_match_key(row: dict) -> tuple:
        return row["host_id"], row["accommodates"], row["property_category"]

    candidates_by_key, pairs = defaultdict(list), []
    for row in earliest_by_id.values():
        candidates_by_key[get_match_key(row)].append(row)
    for old in (row for row in latest_by_id.values() if None not in get_match_key(row)):
        for new in candidates_by_key[get_match_key(old)]:
            distance_km = haversine_km(
                *((row["latitude"], row["longitude"]) for row in (old, new))
            )
            cost = (new["snapshot_date"] - old["snapshot_date"]).days, round(
                distance_km * 10**6
            )
            if cost[0] > 0 and cost[1] <= 150_000:
                pairs.append((cost, old["listing_id"], new["listing_id"]))
    predecessors = match_pairs_greedily(pairs)
    home_by_listing = {}
    listings_by_home = defaultdict(list)
    for listing_id in sorted(
        earliest_by_id, key=lambda id_: earliest_by_id[id_]["snapshot_date"]
    ):
        home_by_listing[listing_id] = home_by_listing.get(
            predecessors.get(listing_id), listing_id
        )
        listings_by_home[home_by_listing[listing_id]].append(listing_id)

    review_counts = Counter(
        row["listing_id"] for row in run_reference_query(merged_dir, "silver_reviews")
    )
    assert Counter(tuple(row.values()) for row in run.rows) == Counter(
        (
            listing_id,
            predecessors.get(listing_id),
            home_id,
            earliest_by_id[home_id]["snapshot_date"],
            latest_by_id[listings_by_home[home_id][-1]]["snapshot_date"],
            sum(review_counts[member] for member in listings_by_home[home_id]),
        )
        for listing_id, home_id in home_by_listing.items()
    )
