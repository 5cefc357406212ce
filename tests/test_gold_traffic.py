"""Tests that building and validating the layers avoids shuffling individual calendar rows."""

import pytest

from staylake.operators.profiling import DataQualityError, require_primary_key
from staylake.plans.gold.layers import gold_area_summary
from tests.support import day, create_df
from tests.traffic import long_calendar, count_shuffled_rows, write_snapshots


def test_layer_build_limits_shuffled_rows_and_restores_spark_conf(spark, tmp_path):
    lake_dir = str(tmp_path)
    night_count = write_snapshots(tmp_path, listing_calendar=long_calendar)
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert (
        0
        < count_shuffled_rows(
            session, lambda: gold_area_summary(session, lake_dir, lake_dir)
        )
        < night_count / 3
    )
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize(
    "flaw", [(1, day("2024-07-31")), (None, day("2024-07-02")), (1, None)]
)
def test_primary_key_with_date_rejects_duplicates_and_nulls(spark, flaw):
    valid_rows = [
        (1, day(date))
        for date in ("2024-07-01", "2024-07-31", "2024-08-31", "2025-07-31")
    ]
    require_primary_key(
        create_df(spark, "id bigint, night date", valid_rows), ["id", "night"]
    )
    with pytest.raises(DataQualityError, match=f"Not a key: .'id': {flaw[0]}, 'night'"):
        require_primary_key(
            create_df(spark, "id bigint, night date", [*valid_rows, flaw]),
            ["id", "night"],
        )
