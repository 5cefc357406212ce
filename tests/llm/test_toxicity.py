"""Evaluate the toxicity model on documents whose labels were held out from training."""

import random
from zlib import crc32

import numpy as np
import pytest

from staylake.llm.queries import toxicity_scores
from staylake.llm.toxicity import drop_toxic, fit_toxicity, score_documents
from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    create_df,
    collect_sorted_tuples,
)


def labels(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def insults(spark):
    """Return a synthetic corpus and its labels, with "zorp" as the toxic term."""
    rows = [
        (doc_id, prose(doc_id, 40, 500) + " zorp" * (doc_id % 5 == 0))
        for doc_id in range(300)
    ]
    label_rows = [(doc_id, int("zorp" in text)) for doc_id, text in rows]
    edge_case_labels = [
        (900, 0),
        (901, None),
        (None, 1),
        (904, 0),
        (904, 0),
        (5000, 1),
        (903, 7),
    ]
    return documents(spark, rows + EDGE_CASE_ROWS), labels(
        spark, label_rows + edge_case_labels
    )


def test_learns_term_interactions_that_linear_model_cannot(spark):
    # Synthetic XOR data: each verb is toxic with one noun and non-toxic with the other.
    rng, rows, true_labels = random.Random(1), [], []
    for doc_id in range(1500):
        verb, noun = rng.randrange(2), rng.randrange(2)
        suffix = f"{['peel', 'greet'][verb]} the {['gnomes', 'turnips'][noun]}"
        rows.append((doc_id, f"{prose(doc_id, 20, 300)} {suffix}"))
        true_labels.append(int(verb == noun))
    docs = documents(spark, rows)
    train_labels = labels(spark, enumerate(true_labels[:1200]))

    def compute_accuracy(factors: int) -> float:
        model = fit_toxicity(docs, train_labels, factors=factors)
        scores = np.array(collect_sorted_tuples(score_documents(docs, model)))
        return np.mean((scores[1200:, 1] >= 0.5) == true_labels[1200:])

    assert compute_accuracy(factors=8) > 0.95
    assert compute_accuracy(factors=0) < 0.65


def test_detects_toxic_term_regardless_of_case_punctuation_or_position(spark, insults):
    long_text = prose(1, 100_000, 500)
    rows = [(1, f"{long_text} “ZORP”!"), (2, long_text), (3, "Zorp."), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    non_toxic_docs = drop_toxic(docs, fit_toxicity(*insults))
    assert non_toxic_docs.columns == docs.columns
    assert_same_rows(
        collect_rows(non_toxic_docs),
        collect_rows(docs.where("doc_id IS NULL OR doc_id NOT IN (1, 3)")),
    )


def test_fit_is_deterministic_and_respects_size_limits(insults):
    docs, train_labels = insults
    model = fit_toxicity(docs, train_labels, steps=50)
    assert np.array_equal(
        model.weights, fit_toxicity(docs.repartition(5), train_labels, steps=50).weights
    )
    assert len(fit_toxicity(docs, train_labels, max_documents=1, steps=50).terms) == 0
    assert len(fit_toxicity(docs, train_labels, max_terms=10, steps=50).terms) == 0


def test_model_without_labels_scores_all_documents_as_non_toxic(spark):
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    scores = collect_sorted_tuples(
        score_documents(documents(spark, EDGE_CASE_ROWS), model), "score"
    )
    assert scores == [(pytest.approx(0.1),)] * len(EDGE_CASE_ROWS)
    assert collect_sorted_tuples(score_documents(documents(spark, []), model)) == []


def test_held_out_accuracy_on_large_sample_dataset(spark, datasets):
    data_dir = datasets["large sample"]
    true_labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    predictions = {0: [], 1: []}
    for row in collect_rows(toxicity_scores(spark, data_dir)):
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["predicted"] == (0.5 <= row["score"] <= 1)
        if row["held_out"] and row["doc_id"] in true_labels:
            predictions[true_labels[row["doc_id"]]].append(row["predicted"])
    assert np.mean(predictions[1]) > 0.85
    assert np.mean(predictions[0]) < 0.01
