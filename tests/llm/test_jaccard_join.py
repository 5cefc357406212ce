"""Tests that the partitioned Jaccard join matches brute-force clusters and link counts."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from staylake.llm.jaccard_join import cluster_near_duplicates
from staylake.llm.queries import ngram_jaccard_join
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_random_words, prose
from tests.support import (
    assert_same_rows,
    find_connected_components,
    collect_rows,
    run_reference_query,
    collect_sorted_tuples,
    with_low_size_thresholds,
)


def brute_force_jaccard_dedup(
    texts: dict[int, str], threshold: float, shingle_size: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    min_similarity = Fraction(str(threshold))
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if (overlap := len(shingles[left] & shingles[right]))
        and overlap
        >= min_similarity * (len(shingles[left]) + len(shingles[right]) - overlap)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    cluster_ids = {
        member: min(component)
        for component in find_connected_components(shingles, edges)
        for member in component
    }
    return [
        (
            node,
            len(shingles[node]),
            cluster_ids[node],
            cluster_ids[node] == node,
            degrees[node],
        )
        for node in sorted(shingles)
    ]


@pytest.mark.parametrize("threshold", [0.8, 0.45])
def test_matches_brute_force_near_threshold_across_set_sizes(spark, threshold):
    rng, texts = random.Random(1), []
    for pair_id in range(600):
        union = [f"f{pair_id}w{i}" for i in range(rng.randint(1, 140))]
        num_differing = int(len(union) * (1 - Fraction(str(threshold)))) + rng.randint(
            0, 1
        )
        num_right_only = rng.choice([0, rng.randint(0, num_differing)])
        texts += [
            " ".join(union[num_right_only:]),
            " ".join(union[:num_right_only] + union[num_differing:]),
        ]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), threshold, shingle_words=1
    )
    assert collect_sorted_tuples(clusters_df) == brute_force_jaccard_dedup(
        dict(enumerate(texts)), threshold, 1
    )


def test_matches_brute_force_when_small_vocabulary_causes_hot_segments(spark):
    texts = {
        doc_id: prose(doc_id, 4 + doc_id % 12, vocabulary=14) for doc_id in range(200)
    }
    docs_df = documents(with_low_size_thresholds(spark), texts.items())
    clusters_df = cluster_near_duplicates(docs_df, shingle_words=1, sets_per_block=2)
    assert collect_sorted_tuples(clusters_df) == brute_force_jaccard_dedup(
        texts, 0.8, 1
    )


def test_matches_brute_force_on_dense_clusters_chains_long_texts_and_edge_cases(spark):
    rng = random.Random(2)
    base_words = generate_random_words(1, 150)
    long_doc_words = generate_random_words(2, 30_000)

    def make_variant(num_edits: int) -> str:
        positions = rng.sample(range(len(base_words)), num_edits)
        return " ".join(
            f"x{rng.random()}" if pos in positions else word
            for pos, word in enumerate(base_words)
        )

    texts = [make_variant(i % 6) for i in range(1, 300)]
    texts += [
        " ".join(long_doc_words[start : start + 200]) for start in range(0, 200, 20)
    ]
    texts += [
        " ".join(long_doc_words),
        "\n".join(long_doc_words[2000:]).upper(),
        "Few words",
        "few  WORDS",
        "É",
        "é",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = brute_force_jaccard_dedup(
        {doc_id: text for doc_id, text in rows if doc_id is not None}, 0.8, 5
    )
    assert (
        collect_sorted_tuples(
            cluster_near_duplicates(documents(spark, rows), sets_per_block=16)
        )
        == expected
    )
    without_counts_df = cluster_near_duplicates(
        documents(spark, rows), sets_per_block=16, count_links=False
    )
    assert collect_sorted_tuples(without_counts_df) == [row[:-1] for row in expected]


def test_link_counts_include_exact_duplicates_and_exclude_transitive_matches(spark):
    words = [f"w{i}" for i in range(100)]
    # Each variant is similar to the full text and to adjacent variants, but not to the others.
    variants = [
        " ".join(words[:start] + words[start + 15 :]) for start in range(0, 48, 8)
    ]
    texts = [" ".join(words)] * 3 + variants + variants[:1] + ["alone", "", ""]
    docs_df = documents(spark, enumerate(texts))
    clusters_df = cluster_near_duplicates(docs_df, shingle_words=1, sets_per_block=2)
    expected_counts = [9, 9, 9, 5, 6, 5, 5, 5, 4, 5, 0, 0, 0]
    assert collect_sorted_tuples(clusters_df, "doc_id", "n_links") == list(
        enumerate(expected_counts)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(cluster_near_duplicates(documents(spark, []))) == []


def test_report_matches_reference_query(spark, datasets):
    report_df = ngram_jaccard_join(spark, datasets["sample"])
    assert_same_rows(
        collect_rows(report_df),
        run_reference_query(datasets["sample"], "ngram_jaccard_join"),
    )
