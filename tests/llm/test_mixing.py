"""Test source mixing: weighted targets, shard quotas and sampled output."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from staylake.llm.mixing import apply_mix, plan_mix, shard_quotas, count_sampled_words
from staylake.llm.queries import source_mixing
from tests.llm.support import EDGE_CASE_ROWS, documents, uses_python_udf
from tests.support import collect_rows, collect_sorted_tuples


def corpus(**sizes: list[int]) -> list[tuple]:
    """Build document rows with the given word counts per source, using globally unique words."""
    doc_specs = enumerate((source, size) for source in sizes for size in sizes[source])
    return [
        (doc_id, " ".join(f"d{doc_id}w{i}" for i in range(size)), source)
        for doc_id, (source, size) in doc_specs
    ]


ROWS = corpus(B=[40, 60], a=[7] * 100, b=[500, 0, 700])


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(
        documents(spark, ROWS), (3, 1, 2), 1.5, 2, block_words=16, blocks_per_shard=10
    )


def get_totals_by_source(mix) -> list[tuple]:
    totals = (
        count_sampled_words(mix)
        .groupBy("source", "source_size", "target")
        .agg(F.sum("taken"))
    )
    return collect_sorted_tuples(totals)


def test_redistributes_capped_source_excess_by_weight(mix):
    assert get_totals_by_source(mix) == [
        ("B", 100, 200, 200),
        ("a", 700, pytest.approx(2800 / 3), 933),
        ("b", 1200, pytest.approx(5600 / 3), 1867),
    ]
    assert not uses_python_udf(count_sampled_words(mix))


def test_shard_quotas_match_sequential_sainte_lague_allocation(mix):
    targets = dict(collect_sorted_tuples(mix.sources, "source", "target"))
    # B: two 7-block epochs; a: one 44-block epoch + 233 words; b: one 75-block epoch + 667 words.
    block_counts = {"B": 14, "a": 59, "b": 117}
    allocated, expected = Counter(), Counter()
    for position in range(sum(block_counts.values())):
        eligible_sources = (
            source for source in targets if allocated[source] < block_counts[source]
        )
        next_source = max(
            eligible_sources,
            key=lambda source: targets[source] / (2 * allocated[source] + 1),
        )
        allocated[next_source] += 1
        expected[position // 10, next_source] += 1
    quotas = collect_sorted_tuples(shard_quotas(mix), "shard", "source", "blocks")
    assert {(shard, source): blocks for shard, source, blocks in quotas} == expected


def test_mixed_documents_match_planned_word_counts_within_epoch_cap(spark, mix):
    mixed_rows = collect_rows(apply_mix(documents(spark, ROWS), mix))
    word_counts = Counter(word for row in mixed_rows for word in row["text"].split())
    words_per_doc = Counter(
        row["doc_id"] for row in mixed_rows for _ in row["text"].split()
    )
    assert set(word_counts.values()) == {1, 2}
    assert len(word_counts) == 2000
    assert words_per_doc == Counter(
        dict(collect_sorted_tuples(count_sampled_words(mix), "doc_id", "taken"))
    )
    assert all(row["n_chars"] == len(row["text"]) for row in mixed_rows)


def test_sampling_depends_on_seed_but_not_row_order(any_size, mix):
    def get_sampled_counts(seed: int) -> list[tuple]:
        docs = documents(any_size, reversed(ROWS))
        return collect_sorted_tuples(
            count_sampled_words(plan_mix(docs, (3, 1, 2), 1.5, 2, 16, 10, seed))
        )

    assert (
        get_sampled_counts(0)
        == collect_sorted_tuples(count_sampled_words(mix))
        != get_sampled_counts(1)
    )


def test_named_weights_with_budget_exceeding_all_caps(spark):
    docs = documents(spark, corpus(a=[30_000], b=[10], c=[10]))
    assert get_totals_by_source(
        plan_mix(docs, {"a": 1, "b": 5}, budget=9, max_epochs=2.5)
    ) == [
        ("a", 30_000, 75_000, 75_000),
        ("b", 10, 25, 25),
        ("c", 10, 0, 0),
    ]


def test_edge_case_rows_are_sampled_normally(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "", "hollow"), (2, "x " * 73, "z")])
    mix = plan_mix(docs, (3, 1, 2), 1.5, 2)
    assert get_totals_by_source(mix) == [
        (None, 29, 58, 58),
        ("hollow", 0, 0, 0),
        ("z", 73, 95, 95),
    ]
    assert count_sampled_words(mix).count() == len(EDGE_CASE_ROWS) + 2
    assert Counter(collect_sorted_tuples(apply_mix(docs, mix), "doc_id"))[904,] == 4


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    mix = plan_mix(docs, (1,))
    assert (
        collect_sorted_tuples(count_sampled_words(mix))
        == collect_sorted_tuples(apply_mix(docs, mix))
        == []
    )


def test_sources_meet_targets_on_sample_dataset(spark, datasets):
    rows = collect_rows(source_mixing(spark, datasets["sample"]))
    words_per_source = Counter()
    for row in rows:
        assert row["taken"] <= 2 * row["size"]
        words_per_source[row["source"]] += row["taken"]
    targets = {row["source"]: row["target"] for row in rows}
    assert words_per_source == pytest.approx(targets, abs=0.5)
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
