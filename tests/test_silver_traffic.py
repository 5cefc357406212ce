"""Building the silver layer shuffles its wide rows only once."""

import pytest

from staylake.plans.silver.layer import build_silver_layer
from tests.support import listing, make_review
from tests.traffic import SNAPSHOTS, count_shuffled_rows, write_snapshots

SNAPSHOT_ROW_FACTORIES = {
    "listings": lambda snapshot: [listing(i, snapshot) for i in range(300)],
    "listing_reviews": lambda snapshot: [
        make_review(1000 * SNAPSHOTS.index(snapshot) + i, snapshot) for i in range(300)
    ],
}


@pytest.mark.parametrize("table", SNAPSHOT_ROW_FACTORIES)
def test_listings_and_reviews_are_shuffled_once(spark, tmp_path, table):
    root = str(tmp_path)
    row_count = write_snapshots(tmp_path, **{table: SNAPSHOT_ROW_FACTORIES[table]})
    assert (
        row_count
        <= count_shuffled_rows(spark, lambda: build_silver_layer(spark, root, root))
        < 1.2 * row_count
    )
