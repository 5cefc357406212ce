"""Tests that sketches are exact for small sets, approximate large sets and merge losslessly."""

import pytest
from pyspark.sql import functions as F

from staylake.llm import fingerprints
from staylake.llm.fingerprints import (
    fingerprint_documents,
    merge,
    merge_group_sketches,
    sketch,
)
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import collect_rows, create_df, collect_sorted_tuples


def make_shingle_range_text(start: int, end: int) -> str:
    """Return a text whose five-word shingles are numbered over the range [start, end)."""
    return " ".join(f"w{i}" for i in range(start, end + 4))


def estimate_similarity(spark, left: str | None, right: str | None) -> tuple:
    texts_df = create_df(spark, "one string, other string", [(left, right)])
    left, right = F.col("one"), F.col("other")
    return collect_sorted_tuples(
        texts_df.select(sketch(left).alias("one"), sketch(right).alias("other")).select(
            fingerprints.resemblance(left, right).alias("resemblance"),
            fingerprints.containment(left, right).alias("containment"),
            fingerprints.distinct_shingles(left).alias("shingles"),
        )
    )[0]


@pytest.mark.parametrize(
    ("one", "other", "expected"),
    [
        (
            make_shingle_range_text(0, 80),
            make_shingle_range_text(20, 120),
            (0.5, 0.75, 80),
        ),
        ("Two  WORDS", "two\nwords", (1, 1, 1)),
        ("again " * 500, "again " * 5, (1, 1, 1)),
        (None, " ", (1, 1, 0)),
        ("", "something", (0, 1, 0)),
        ("something", None, (0, 0, 1)),
    ],
    ids=["overlap", "spelling", "repeats", "both empty", "first empty", "second empty"],
)
def test_estimates_are_exact_for_small_sets(spark, one, other, expected):
    assert estimate_similarity(spark, one, other) == expected


def test_estimates_are_within_tolerance_for_large_sets(spark):
    resemblance, containment, shingle_count = estimate_similarity(
        spark,
        make_shingle_range_text(0, 80_000),
        make_shingle_range_text(20_000, 120_000),
    )
    assert resemblance == pytest.approx(0.5, abs=0.12)
    assert containment == pytest.approx(0.75, abs=0.12)
    assert shingle_count == pytest.approx(80_000, rel=0.25)


def test_merged_partial_sketches_equal_full_sketch(spark):
    chunks = [
        (None, make_shingle_range_text(start, start + 500))
        for start in (0, 500, 500, 1000)
    ]
    rows = [*chunks, (1, make_shingle_range_text(0, 1500)), (2, ""), (2, None)]
    merged = dict(
        collect_sorted_tuples(
            merge_group_sketches(
                fingerprint_documents(documents(spark, rows)), ["doc_id"]
            )
        )
    )
    assert merged[None] == merged[1]
    assert len(merged[1]) == fingerprints.SKETCH_SIZE
    assert merged[2] == []

    halves_df = create_df(
        spark,
        "one string, other string",
        [(make_shingle_range_text(0, 700), make_shingle_range_text(700, 1500))],
    )
    assert collect_sorted_tuples(
        halves_df.select(merge(sketch("one"), sketch("other")))
    ) == [(merged[1],)]


def test_fingerprints_every_edge_case_row(spark):
    sketches_df = fingerprint_documents(documents(spark, EDGE_CASE_ROWS))
    rows = collect_rows(
        sketches_df.withColumn("text", fingerprints.sketch_to_hex(F.col("sketch")))
    )
    assert sorted(row["distinct_shingles"] for row in rows) == [0] * 4 + [1] * 7 + [3]
    assert all(len(row["text"]) == 16 * len(row["sketch"]) for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(fingerprint_documents(documents(spark, []))) == []
