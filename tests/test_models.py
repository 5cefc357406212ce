"""Tests that models outperform their baselines on held-out rows without data leakage."""

import json
import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.operators.checkpoints import materialize
from staylake.plans.lake import Lake
from staylake.plans.models.contexts import PLACE_KINDS, cluster_contexts
from staylake.plans.models.forecast import forecast_demand
from staylake.plans.models.prices import predict_prices
from staylake.plans.models.ratings import classify_top_rated
from tests.support import (
    DEFAULT_DATASETS,
    assert_same_rows,
    parametrize_job_runs,
    haversine_km,
    listing,
    collect_rows,
    run_reference_query,
    create_df,
    collect_sorted_tuples,
    write_tables,
)

SAMPLES = ("sample", "large sample")


def index_by_listing(rows: list[dict]) -> dict[int, dict]:
    rows_by_id = {row["listing_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def to_month_index(day: date) -> int:
    return day.year * 12 + day.month


@pytest.fixture(scope="module")
def lake(spark, datasets):
    return Lake(spark, datasets["sample"])


@pytest.fixture(scope="module")
def listings(lake):
    return materialize(lake.latest_listings())


@parametrize_job_runs("price_model")
def test_price_model_scores_every_listing(run):
    latest_by_id = index_by_listing(
        run_reference_query(run.data_dir, "latest_listings")
    )
    predictions = run.rows
    assert index_by_listing(predictions).keys() == latest_by_id.keys()
    for row in predictions:
        assert row["split"] == ("train" if row["listing_id"] % 5 else "test")
        assert row["price"] == latest_by_id[row["listing_id"]]["price"]
        assert 0 < row["predicted_price"] < math.inf
        assert row["price_ratio"] == pytest.approx(
            row["price"] / row["predicted_price"]
        )


@parametrize_job_runs("price_model", on=SAMPLES)
def test_price_model_outperforms_median_baseline_by_25_percent(run):
    test_rows = [row for row in run.rows if row["split"] == "test"]
    median_price = median(row["price"] for row in run.rows if row["split"] == "train")
    model_error = fmean(abs(math.log(row["price_ratio"])) for row in test_rows)
    baseline_error = fmean(
        abs(math.log(row["price"] / median_price)) for row in test_rows
    )

    assert model_error <= 0.75 * baseline_error
    [report] = run.report("price_model_errors")
    assert report["model_error"] == pytest.approx(model_error)
    assert report["baseline_error"] == pytest.approx(baseline_error, rel=0.01)


def test_held_out_prices_do_not_leak_into_predictions(lake, listings):
    pois_df = materialize(lake.located_places())
    perturbed_price = F.when(F.col("listing_id") % 5 == 0, 9999).otherwise(
        F.col("price")
    )
    original, perturbed = (
        collect_rows(
            predict_prices(df, pois_df).select("listing_id", "predicted_price")
        )
        for df in (
            listings,
            listings.withColumn("price", perturbed_price.cast("float")),
        )
    )
    assert_same_rows(perturbed, original)


@parametrize_job_runs("price_drivers")
def test_price_coefficients_match_least_squares_fit(run):
    poi_locations = [
        (poi["latitude"], poi["longitude"])
        for poi in run_reference_query(run.data_dir, "silver_pois")
        if poi["latitude"] is not None
    ]
    design_matrix, target = [], []
    for row in run_reference_query(run.data_dir, "latest_listings"):
        if (row["accommodates"] or 0) > 0:
            location = row["latitude"], row["longitude"]
            terms = {
                "intercept": 1,
                "log_accommodates": math.log(row["accommodates"]),
                "entire_property": row["property_category"] == "Entire Property",
                "centre_km": haversine_km(location, (52.52, 13.405)),
                "log_pois": math.log1p(
                    sum(haversine_km(location, poi) <= 2 for poi in poi_locations)
                ),
            }
            design_matrix.append(list(terms.values()))
            target.append(math.log(row["price"]))

    expected = []
    if design_matrix:
        coefficients, (residual_ss,), *_ = np.linalg.lstsq(
            np.array(design_matrix), target
        )
        fit_stats = {
            "listings": len(target),
            "r_squared": 1 - residual_ss / len(target) / np.var(target),
        }
        for term, coefficient in zip(terms, coefficients):
            expected.append({"term": term, "coefficient": coefficient, **fit_stats})
    assert_same_rows(run.rows, expected)


@parametrize_job_runs("top_rated_classifier")
def test_identical_amenity_sets_have_equal_probabilities(run):
    latest_by_id = index_by_listing(
        run_reference_query(run.data_dir, "latest_listings")
    )
    amenity_sets = {
        (row["snapshot_date"], row["listing_id"]): frozenset(row["amenity_set"])
        for row in run_reference_query(run.data_dir, "amenity_sets")
    }
    assert index_by_listing(run.rows).keys() == latest_by_id.keys()
    probabilities = {}
    for row in run.rows:
        source = latest_by_id[row["listing_id"]]
        if source["rating_score"] is None:
            assert (row["split"], row["is_top_rated"]) == ("unrated", None)
        else:
            assert row["split"] == ("train" if row["listing_id"] % 5 else "test")
            assert row["is_top_rated"] == (source["rating_score"] >= 4.8)
        amenities = amenity_sets[source["snapshot_date"], source["listing_id"]]
        assert (
            0
            <= row["probability"]
            == probabilities.setdefault(amenities, row["probability"])
            <= 1
        )


@parametrize_job_runs("top_rated_classifier", on=SAMPLES)
def test_classifier_meets_auc_threshold_on_held_out_listings(run):
    test_rows = [row for row in run.rows if row["split"] == "test"]
    positive_scores = np.array(
        [row["probability"] for row in test_rows if row["is_top_rated"]]
    )
    negative_scores = np.array(
        [row["probability"] for row in test_rows if not row["is_top_rated"]]
    )
    auc = (1 + np.sign(positive_scores[:, None] - negative_scores).mean()) / 2

    assert auc >= 0.72
    expected_report = {
        "test_rows": len(test_rows),
        "area_under_roc": pytest.approx(auc),
    }
    assert run.report("top_rated_quality") == [expected_report]
    assert any(row["log_odds"] > 0 for row in run.report("amenity_contributions"))


@parametrize_job_runs("top_rated_classifier", on=SAMPLES)
def test_every_training_set_amenity_is_reported(run):
    train_ids = {row["listing_id"] for row in run.rows if row["split"] == "train"}
    latest_by_id = index_by_listing(
        run_reference_query(run.data_dir, "latest_listings")
    )
    amenities = {
        amenity
        for row in run_reference_query(run.data_dir, "amenity_sets")
        if row["listing_id"] in train_ids
        and row["snapshot_date"] == latest_by_id[row["listing_id"]]["snapshot_date"]
        for amenity in row["amenity_set"]
    }
    reported = [row["amenity"] for row in run.report("amenity_contributions")]
    assert sorted(reported) == sorted(amenities)


def test_models_learn_predictive_amenity_among_500_more_frequent_ones(spark, tmp_path):
    def make_listing(listing_id: int, has_sauna: bool) -> dict:
        amenities = [f"common {i}" for i in range(500)] + ["sauna"] * has_sauna
        targets = {
            "price": f"${100 + 100 * has_sauna}",
            "review_scores_rating": 4 + has_sauna,
        }
        return listing(listing_id, amenities=json.dumps(amenities), **targets)

    lake = Lake(
        spark,
        write_tables(
            tmp_path, listings=[make_listing(n, n % 3 == 0) for n in range(300)]
        ),
    )
    listings_df = materialize(lake.latest_listings())
    probabilities = collect_sorted_tuples(
        classify_top_rated(listings_df)[0], "listing_id", "probability"
    )
    prices = collect_sorted_tuples(
        predict_prices(listings_df, lake.located_places()), "price", "predicted_price"
    )
    assert all(
        (probability > 0.5) == (listing_id % 3 == 0)
        for listing_id, probability in probabilities
    )
    assert all(
        predicted == pytest.approx(price, rel=0.1) for price, predicted in prices
    )


def test_price_model_extrapolates_beyond_training_prices(spark, tmp_path):
    capacities = [16, 1, 2, 3, 4] * 80
    rows = [
        listing(n, accommodates=capacity, price=f"${50 * capacity}")
        for n, capacity in enumerate(capacities)
    ]
    lake = Lake(spark, write_tables(tmp_path, listings=rows))
    predictions_df = predict_prices(lake.latest_listings(), lake.located_places())
    assert min(
        collect_sorted_tuples(predictions_df.where("split = 'test'"), "predicted_price")
    ) > (500,)


def test_held_out_ratings_do_not_leak_into_probabilities(listings):
    perturbed_rating = F.when(F.col("listing_id") % 5 == 0, 1).otherwise(
        F.col("rating_score")
    )
    original, perturbed = (
        collect_rows(classify_top_rated(df)[0].select("listing_id", "probability"))
        for df in (listings, listings.withColumn("rating_score", perturbed_rating))
    )
    assert_same_rows(perturbed, original)


@pytest.mark.parametrize(
    "listing_ids", [[5], [1, 2, 5]], ids=["no train rows", "two train rows"]
)
def test_models_handle_empty_or_small_training_sets(spark, tmp_path, listing_ids):
    rows = [
        listing(
            listing_id, price=f"${listing_id}00", review_scores_rating=6 - listing_id
        )
        for listing_id in listing_ids
    ]
    lake = Lake(spark, write_tables(tmp_path, listings=rows))
    listings_df = materialize(lake.latest_listings())

    prices = collect_sorted_tuples(
        predict_prices(listings_df, lake.located_places()), "predicted_price"
    )
    probabilities = collect_sorted_tuples(
        classify_top_rated(listings_df)[0], "probability"
    )
    assert [0 < price < math.inf for (price,) in prices] == [True] * len(rows)
    assert [0 <= probability <= 1 for (probability,) in probabilities] == [True] * len(
        rows
    )


@parametrize_job_runs("attraction_context_clusters")
def test_context_clusters_are_compact_and_converged(run):
    poi_counts = index_by_listing(run_reference_query(run.data_dir, "persona_tags"))
    assert index_by_listing(run.rows).keys() == poi_counts.keys()
    if not poi_counts:
        return
    vectors = np.log1p(
        [
            [poi_counts[row["listing_id"]][kind] for kind in PLACE_KINDS]
            for row in run.rows
        ]
    )
    clusters = run.result["cluster"].to_numpy()
    assert set(clusters) == set(range(5))
    assert len(set(zip(map(tuple, vectors), clusters))) == len(set(map(tuple, vectors)))

    centroids = np.array(
        [vectors[clusters == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    sq_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(vectors)), clusters]
    assert run.result["squared_distance"].to_numpy() == pytest.approx(
        assigned_sq_distances
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum() <= ((vectors - vectors.mean(axis=0)) ** 2).sum() / 2
    )
    for row in run.report("context_clusters"):
        assert row["size"] == (clusters == row["cluster"]).sum()
        assert row["mean"] == pytest.approx(centroids[row["cluster"]])


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_low_cardinality_input_gets_one_cluster_per_distinct_vector(spark, distinct):
    museum_counts = [0] * 200 + list(range(distinct))
    rows = [
        (listing_id, count, 0, 0, 0, 0)
        for listing_id, count in enumerate(museum_counts)
    ]
    schema = ", ".join(f"{name} int" for name in ["listing_id", *PLACE_KINDS])
    assignments = collect_rows(cluster_contexts(create_df(spark, schema, rows))[0])
    assert {row["cluster"] for row in assignments} == set(range(distinct))
    assert [row["squared_distance"] for row in assignments] == pytest.approx(
        [0] * len(rows)
    )


@parametrize_job_runs("demand_forecast", on=[*DEFAULT_DATASETS, "large sample"])
def test_forecast_outperforms_naive_baseline(run):
    monthly_counts = defaultdict(Counter)
    for review in run_reference_query(run.data_dir, "district_reviews"):
        monthly_counts[review["district"]][to_month_index(review["review_date"])] += 1
    cutoff_month = (
        max((max(counts) for counts in monthly_counts.values()), default=0) - 4
    )
    assert sorted(
        (row["district"], to_month_index(row["review_month"]))
        + (row["actual_reviews"], row["baseline_reviews"])
        for row in run.rows
    ) == sorted(
        (district, month, counts[month], counts[cutoff_month])
        for district, counts in monthly_counts.items()
        if min(counts) <= cutoff_month
        for month in range(cutoff_month + 1, cutoff_month + 4)
    )
    assert all(0 <= row["forecast_reviews"] < math.inf for row in run.rows)

    city_counts = sum(monthly_counts.values(), Counter())
    train_review_count = sum(
        count for month, count in city_counts.items() if month <= cutoff_month
    )
    forecast_error = sum(
        abs(row["forecast_reviews"] - row["actual_reviews"]) for row in run.rows
    )
    baseline_error = sum(
        abs(row["baseline_reviews"] - row["actual_reviews"]) for row in run.rows
    )
    if train_review_count >= 10_000:
        assert (
            forecast_error
            < (0.6 if train_review_count >= 100_000 else 1) * baseline_error
        )
        expected_report = {
            "forecast_error": pytest.approx(forecast_error),
            "baseline_error": baseline_error,
        }
        assert run.report("forecast_errors") == [expected_report]


def test_held_out_reviews_do_not_leak_into_forecast(lake, listings):
    reviews_df = materialize(lake.reviews())
    columns = ["district", "review_month", "forecast_reviews"]
    original = collect_rows(forecast_demand(reviews_df, listings).select(*columns))
    held_out_df = reviews_df.where(
        F.col("review_date") >= min(row["review_month"] for row in original)
    )
    perturbed = collect_rows(
        forecast_demand(reviews_df.union(held_out_df), listings).select(*columns)
    )
    assert_same_rows(perturbed, original)
