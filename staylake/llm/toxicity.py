"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a weight and a short vector of latent factors, and each pair of terms in a text adds
the dot product of their vectors to the score (Rendle, "Factorization machines", 2010). This lets
the model learn interactions that a linear model cannot express, such as an insult being worse when
it co-occurs with the mention of a group.

Features are binary term presence over the whole text, so a long text does not dilute an insult.
The model is trained on a bounded sample of labelled documents. Scoring requires no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.llm.arrays import (
    Lists,
    chunk_batches,
    chunk_texts,
    sizes_to_offsets,
    split_words,
    explode_indices,
)
from staylake.llm.steps import checkpoint_and_free_shuffles

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
TYPOGRAPHY_PATTERN = (
    r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{1F300}-\x{1FAFF}]"
)
STEM_BYTES = 7

FILTER_BITS = 22

PRIOR_TEXTS = 2
Z_SCORE_THRESHOLD = 2.0
COMMON_TERM_DOC_FREQ = 30

MINIBATCH_SIZE = 64
LEARNING_RATE = 0.2
FACTOR_LEARNING_SCALE = 0.2
WEIGHT_DECAY = 0.005
FACTOR_DECAY = 0.1
# Term dropout during training keeps the model from needing several insults to flag a text.
DROPOUT = 0.2


class ToxicityModel(NamedTuple):
    """Sorted hashes of the selected ``terms``, with their ``weights`` and latent ``factors``."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    max_terms: int = 8_000_000,
    factors: int = 8,
    steps: int = 800,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Labelled documents are sampled in seeded hash order, up to ``max_documents`` documents and
    ``max_terms`` terms in total. Term hashes are collected for training, not the text. Null labels
    and ids are ignored, and conflicting labels resolve to toxic. With no training examples, the
    model classifies every text as non-toxic.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        labels.where(F.col("toxic").cast("int").isin(0, 1))
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .join(docs.select("doc_id").hint("merge"), "doc_id", "semi")
        .orderBy(sample_key)
        .limit(max_documents)
    )
    examples = checkpoint_and_free_shuffles(
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(F.xxhash64(sample_key, "text").alias("draw"), "toxic", "text")
        .mapInArrow(_extract_terms, "draw bigint, toxic int, terms array<bigint>")
    )
    within_term_limit = (
        examples.select("draw", F.size("terms").alias("size"))
        .select("draw", F.sum("size").over(Window.orderBy("draw")).alias("total"))
        .where(F.col("total") <= max_terms)
    )
    doc_terms, train_labels = _collect_training_sample(
        examples.join(F.broadcast(within_term_limit), "draw", "semi")
    )
    pa.default_memory_pool().release_unused()
    return _fit_factorization_machine(doc_terms, train_labels, factors, steps, seed)


def toxicity_score(
    spark: SparkSession, model: ToxicityModel, text: Column | str
) -> Column:
    """Return the probability that a text is toxic. Null or empty text scores as having no terms."""
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        terms, weights, factors, bias = broadcast_model.value
        # Most words are out of vocabulary, and a bitmap rejects them faster than a binary search.
        term_filter = np.zeros(1 << FILTER_BITS, bool)
        term_filter[terms % len(term_filter)] = True
        pa.default_memory_pool().release_unused()
        logits = []
        for chunk in chunk_texts(texts):
            hashes = hashed_terms(chunk)
            hashes = hashes.where(
                term_filter[hashes.values & len(term_filter) - 1]
            ).distinct()
            term_idx = np.searchsorted(terms, hashes.values, "right") - 1
            known_terms = Lists(term_idx, hashes.offsets).where(
                terms[term_idx] == hashes.values
            )
            logits.append(bias + _forward_pass(known_terms, weights, factors)[0])
        return pa.array(_sigmoid(np.concatenate(logits).astype(np.float64)))

    return score(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every input row, including duplicates and null ids."""
    return docs.select(
        "doc_id", toxicity_score(docs.sparkSession, model, "text").alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below the threshold, with all their columns."""
    return docs.where(toxicity_score(docs.sparkSession, model, "text") < threshold)


def hashed_terms(texts: pa.Array) -> Lists:
    """Return two hashes per lowercased word: the full word, and its prefix as a crude stem."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, TYPOGRAPHY_PATTERN, " ")
    )
    words = split_words(normalized, IS_WORD_BYTE)
    stems = words._replace(ends=np.minimum(words.ends, words.starts + STEM_BYTES))
    hash_pairs = np.stack([words.hashes().values, stems.hashes().values], axis=1)
    return Lists(hash_pairs.ravel().view(np.int64), 2 * words.offsets)


def _extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        terms = hashed_terms(batch["text"]).distinct().to_arrow()
        yield batch.drop_columns("text").append_column("terms", terms)


def _collect_training_sample(examples: DataFrame) -> tuple[Lists, np.ndarray]:
    """Collect the bounded sample's terms and labels, sorted by ``draw``, with a single copy."""
    pa.default_memory_pool().release_unused()
    sample = examples.toArrow()
    order = np.argsort(sample["draw"].to_numpy())
    doc_terms = [
        sample["terms"][row_idx].values.to_numpy() for row_idx in order.tolist()
    ]
    values = np.concatenate([np.zeros(0, np.int64), *doc_terms])
    return (
        Lists(values, sizes_to_offsets([len(terms) for terms in doc_terms])),
        sample["toxic"].to_numpy()[order],
    )


def _forward_pass(
    doc_terms: Lists, weights: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's logit (linear and pairwise parts, without bias) and factor sum."""
    term_factors = factors[doc_terms.values]
    factor_sums = doc_terms.sums(term_factors)
    term_scores = (
        weights[doc_terms.values]
        - np.einsum("ij,ij->i", term_factors, term_factors) / 2
    )
    return (
        doc_terms.sums(term_scores) + np.square(factor_sums).sum(axis=1) / 2,
        factor_sums,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _compute_term_salience(
    doc_terms: Lists, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sample's distinct terms, with the document frequency and salience of each.

    Salience is the absolute log odds ratio between the classes (Wang and Manning, "Baselines and
    bigrams", 2012), shrunk towards zero to discount sampling noise.
    """
    terms, doc_freq = np.unique(doc_terms.values, return_counts=True)
    toxic_terms, counts = np.unique(
        doc_terms.values[np.repeat(labels == 1, doc_terms.sizes())], return_counts=True
    )
    toxic_freq = np.zeros(len(terms))
    toxic_freq[np.searchsorted(terms, toxic_terms)] = counts
    toxic_rate = (toxic_freq.sum() + 1) / (doc_freq.sum() + 2)
    odds_ratio = (toxic_freq / toxic_rate + PRIOR_TEXTS) / (
        (doc_freq - toxic_freq) / (1 - toxic_rate) + PRIOR_TEXTS
    )
    noise_floor = (
        Z_SCORE_THRESHOLD**2 * (doc_freq + PRIOR_TEXTS) * toxic_rate * (1 - toxic_rate)
    )
    sq_deviation = np.maximum(
        np.square(toxic_freq - doc_freq * toxic_rate), noise_floor
    )
    return (
        terms,
        doc_freq,
        np.abs(np.log(odds_ratio)) * (1 - noise_floor / sq_deviation),
    )


def _fit_factorization_machine(
    doc_terms: Lists, labels: np.ndarray, factors: int, steps: int, seed: int
) -> ToxicityModel:
    """Minimise the logistic loss with AdaGrad.

    Each term's learning rate scales with its salience. Factors are always trained for common terms,
    since they may matter only through interactions. Column 0 of the parameter matrix holds the
    weights, and the remaining columns hold the factors.
    """
    terms, doc_freq, salience = _compute_term_salience(doc_terms, labels)
    factor_scale = FACTOR_LEARNING_SCALE * np.maximum(
        np.minimum(salience, 1), doc_freq >= COMMON_TERM_DOC_FREQ
    )
    is_selected = factor_scale > 0
    terms = terms[is_selected]
    lr_scale = np.stack(
        [salience[is_selected], *[factor_scale[is_selected]] * factors],
        1,
        dtype=np.float32,
    )
    term_idx = pc.index_in(doc_terms.values, pa.array(terms)).fill_null(-1).to_numpy()
    doc_terms = Lists(term_idx, doc_terms.offsets).where(term_idx >= 0)

    rng = np.random.default_rng(seed)
    params = rng.normal(0, 0.05, lr_scale.shape).astype(np.float32) * lr_scale
    grad_sq_sum = np.ones_like(params)
    decay = np.float32([WEIGHT_DECAY] + [FACTOR_DECAY] * factors)
    bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 9))
    bias_grad_sq_sum = 1.0
    for _ in range(steps if len(labels) else 0):
        doc_idx = rng.integers(len(labels), size=MINIBATCH_SIZE)
        sizes = doc_terms.offsets[doc_idx + 1] - doc_terms.offsets[doc_idx]
        row_idx, position = explode_indices(sizes)
        batch = Lists(
            doc_terms.values[doc_terms.offsets[doc_idx][row_idx] + position],
            sizes_to_offsets(sizes),
        )
        batch = batch.where(rng.random(len(row_idx)) >= DROPOUT)
        active_idx, inverse_idx = np.unique(batch.values, return_inverse=True)
        raw_scores, factor_sums = _forward_pass(batch, params[:, 0], params[:, 1:])
        error = (_sigmoid(bias + raw_scores) - labels[doc_idx]).astype(np.float32)

        term_errors = np.zeros((len(active_idx), MINIBATCH_SIZE), np.float32)
        term_errors[inverse_idx, batch.rows()] = error[batch.rows()]
        weight_grad = term_errors.sum(axis=1, keepdims=True)
        grad = (
            np.hstack(
                [
                    weight_grad,
                    term_errors @ factor_sums - weight_grad * params[active_idx, 1:],
                ]
            )
            * lr_scale[active_idx]
        )
        grad_sq_sum[active_idx] += np.square(grad)
        step_size = LEARNING_RATE / np.sqrt(grad_sq_sum[active_idx])
        params[active_idx] -= step_size * (
            grad * lr_scale[active_idx] + decay * params[active_idx]
        )
        bias_grad_sq_sum += error.sum() ** 2
        bias -= error.sum() / np.sqrt(bias_grad_sq_sum)
    return ToxicityModel(terms, params[:, 0].copy(), params[:, 1:].copy(), float(bias))
