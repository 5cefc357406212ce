"""Test automaton-based substring deduplication against a brute-force reference."""

import pytest

from staylake.llm.queries import substring_dedup
from staylake.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_random_words, prose
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_reference_query,
    collect_sorted_tuples,
)


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[dict]:
    tokenized = [
        (2**63 if id_ is None else id_, (text or "").encode().split())
        for id_, text in rows
    ]
    first_seen = {}
    for sort_key, words in sorted(tokenized):
        for start in range(len(words) - window + 1):
            first_seen.setdefault(hash(tuple(words[start : start + window])), sort_key)
    results = []
    for (doc_id, _), (sort_key, words) in zip(rows, tokenized):
        removed_indices = set()
        for start in range(len(words) - window + 1):
            if first_seen[hash(tuple(words[start : start + window]))] < sort_key:
                removed_indices.update(range(start, start + window))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        results.append(
            dict(
                doc_id=doc_id,
                n_words=len(words),
                gone=sorted(removed_indices),
                kept=remaining_words,
            )
        )
    return results


def outcome(df) -> list[dict]:
    results = []
    for row in collect_rows(df):
        removed_indices = [
            i for span in row["removed"] for i in range(span["start"], span["end"])
        ]
        assert row["n_removed"] == len(removed_indices)
        remaining_words = (row["text"] or "").encode().split()
        results.append(
            dict(
                doc_id=row["doc_id"],
                n_words=row["n_words"],
                gone=removed_indices,
                kept=remaining_words,
            )
        )
    return results


def test_duplicate_passages_and_edge_cases_match_brute_force(spark):
    words = generate_random_words(1, 30_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[100:149])),
        (3, "\n".join(words[100:150])),
        (
            4,
            f"{prose(2, 30)} {' '.join(words[120:400])} {prose(3, 5)} {' '.join(words[-60:])}",
        ),
        (5, " ".join(words[:15_000] + ["changed"] + words[15_001:])),
        (6, " ".join(words[500:560]).upper()),
        (7, f"{prose(4, 60)} {prose(4, 60)}"),
        (8, "echo " * 300),
        (9, "echo " * 70),
        (9, "echo " * 70),
        (None, " ".join(words[:55])),
        *EDGE_CASE_ROWS,
    ]
    cleaned = remove_repeated_passages(documents(spark, rows))
    assert_same_rows(outcome(cleaned), brute_force_substring_dedup(rows, 50))


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 2000), (6, 4), (11, 2)])
def test_overlapping_duplicates_in_oversized_shards_match_brute_force(
    spark, window, vocabulary
):
    rows = [(doc_id, prose(doc_id, doc_id, vocabulary)) for doc_id in range(70)]
    cleaned = remove_repeated_passages(
        documents(spark, rows), window, phrases_per_automaton=20, segments_per_scan=50
    )
    assert_same_rows(outcome(cleaned), brute_force_substring_dedup(rows, window))


def test_preserves_whitespace_in_remaining_text(any_size):
    rows = [(1, " a b c"), (2, "Title\n\nx a  b\tc y\nz"), (3, None)]
    cleaned = remove_repeated_passages(documents(any_size, rows), window=3)
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == [
        rows[0],
        (2, "Title\n\nx y\nz"),
        rows[2],
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(remove_repeated_passages(documents(spark, []))) == []


def test_report_matches_reference_sql(spark, datasets):
    report = substring_dedup(spark, datasets["sample"])
    assert_same_rows(
        collect_rows(report), run_reference_query(datasets["sample"], "substring_dedup")
    )
