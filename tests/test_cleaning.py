"""Tests for cleaning rule edge cases and the export of the cleaned table."""

import logging
import math

import pyarrow.parquet as pq
import pytest

from staylake.operators.profiling import DataQualityError
from staylake.plans.quality.raw_tables import validate_listings
from staylake.plans.silver import cleaning
from staylake.plans.silver.preprocessing import clean_listings
from staylake.sources.export import export_evenly
from tests.support import (
    parametrize_job_runs,
    listing,
    create_raw_df,
    read_rows,
    collect_sorted_tuples,
    write_tables,
)


def test_rows_are_accepted_or_rejected_by_first_failed_rule(spark):
    cases = [
        (None, {"price": "$10.01", "latitude": 52.3, "longitude": 13.8}),
        (None, {"latitude": 52.7, "longitude": 13.0, "host_id": None}),
        ("missing_price", {"price": None, "latitude": None}),
        ("missing_location", {"price": "€85", "longitude": None}),
        ("bad_price", {"price": ""}),
        ("low_price", {"price": "$10.00", "latitude": 0.0}),
        (
            "missing_coordinates",
            {"latitude": None, "neighbourhood_group_cleansed": "Mitte"},
        ),
        ("outside_city", {"latitude": 52.70001}),
        ("outside_city", {"longitude": math.nan}),
    ]
    rows = [
        listing(listing_id, **overrides)
        for listing_id, (_, overrides) in enumerate(cases)
    ]
    listings_df = create_raw_df(spark, "listings", rows)

    assert collect_sorted_tuples(cleaning.clean(listings_df), "listing_id") == [
        (0,),
        (1,),
    ]
    expected_reasons = [
        (listing_id, reason) for listing_id, (reason, _) in enumerate(cases) if reason
    ]
    assert (
        collect_sorted_tuples(cleaning.rejected(listings_df), "id", "reason")
        == expected_reasons
    )


def test_out_of_range_scores_are_nulled_without_dropping_rows(spark):
    scores = [0.0, 5.0, 5.01, -1.0, 96.0, math.nan]
    rows = [
        listing(listing_id, review_scores_value=score)
        for listing_id, score in enumerate(scores)
    ]
    cleaned = collect_sorted_tuples(
        cleaning.clean(create_raw_df(spark, "listings", rows)), "value_score"
    )
    assert cleaned == [(None,)] * 4 + [(0,), (5,)]


def test_property_labels_use_first_matching_phrase(spark):
    labels = [
        (None, "Other", "Other", "Standard"),
        ("Boat", "Other", "Unique/Alternative", "Watercraft"),
        ("ENTIRE serviced apartment", "Entire Property", "Residential", "Standard"),
        ("Houseboat", "Other", "Residential", "House"),
        ("Private  room in villa", "Hotel/Hostel Room", "Residential", "Luxury"),
        ("Private room in condo", "Private Room", "Residential", "Condo/Apartment"),
        ("Room in aparthotel", "Hotel/Hostel Room", "Commercial", "Hotel"),
        ("Service unit", "Other", "Unique/Alternative", "Standard"),
        ("Shared room in hostel", "Shared Room", "Commercial", "Hostel"),
        ("Tiny dome", "Other", "Unique/Alternative", "Unique"),
        ("Treehouse", "Other", "Residential", "House"),
    ]
    listings_df = create_raw_df(
        spark, "listings", [listing(1, property_type=row[0]) for row in labels]
    )
    assert (
        collect_sorted_tuples(
            cleaning.clean(listings_df), "property_type", *cleaning.PROPERTY_LABELS
        )
        == labels
    )


@pytest.mark.parametrize("step", [cleaning.clean, cleaning.rejected, validate_listings])
def test_error_lists_missing_source_columns(spark, step):
    with pytest.raises(DataQualityError, match="missing: price, beds"):
        step(create_raw_df(spark, "listings", [listing(1)]).drop("beds", "price"))


def test_cleaning_writes_and_logs_row_counts_per_stage(spark, tmp_path, caplog):
    rows = [
        listing(1),
        listing(2, price=None),
        listing(3, price="$5"),
        listing(4, latitude=0.0),
    ]
    with caplog.at_level(logging.INFO, "staylake"):
        clean_listings(spark, write_tables(tmp_path, listings=rows), str(tmp_path))

    report = pq.read_table(tmp_path / "reports/cleaning_stages").to_pylist()
    counts_by_stage = {row["stage"]: row["rows_kept"] for row in report}
    assert counts_by_stage == {
        "loaded": 4,
        "critical_fields": 3,
        "priced": 2,
        "inside_city": 1,
    }
    assert all(str(row) in caplog.text for row in report)


@parametrize_job_runs("quarantine_listings")
def test_clean_and_quarantine_row_counts_sum_to_source_count(run):
    accepted = pq.read_table(run.output_dir / "clean/listings")
    quarantined = pq.read_table(run.output_dir / "quarantine/listings")
    assert len(accepted) + len(quarantined) == len(read_rows(run.data_dir, "listings"))
    assert {"description", "reason"} <= set(quarantined.column_names)


@pytest.mark.parametrize("rows", [0, 4, 13, 6000, 6001, 50_000])
def test_export_balances_files_and_overwrites_previous_output(spark, tmp_path, rows):
    export_dir = tmp_path / "new" / "export"
    export_evenly(spark.range(-50, 0), str(export_dir), files=9)
    exported_df = export_evenly(spark.range(0, rows, numPartitions=7), str(export_dir))

    assert collect_sorted_tuples(exported_df) == list(zip(range(rows)))
    row_counts = [
        count
        for path in export_dir.glob("*.parquet")
        if (count := pq.read_metadata(path).num_rows)
    ]
    assert len(row_counts) == min(6, rows)
    assert max(row_counts, default=0) - min(row_counts, default=0) <= max(
        1, rows // 600
    )
