"""Licence notice detection with a trained paragraph classifier, using only DataFrame functions.

A multinomial logistic regression over sparse word unigrams and bigrams assigns every paragraph to
a licence family or to the class "unknown". It is trained on known notices, augmented with word
dropout and background text, and on ordinary corpus paragraphs. Held-out examples then calibrate
its confidence and the bias of "unknown". Paragraphs not classified as "unknown" are matched against
the templates of all families, to confirm the prediction and detect any additional notices.
"""

import json
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.llm.corpus import DOCUMENT_KEY, select_keyed_documents, evaluate_once
from staylake.llm.licence_notices import HARD_NEGATIVES, templates
from staylake.llm.steps import checkpoint_and_free_shuffles
from staylake.operators.joins import skew_aware_join

UNKNOWN = "unknown"

# A newline ends a paragraph after a sentence or before a blank line; otherwise it is a line wrap.
PARAGRAPH_BREAK = r"\n(?:[ \t\r]*+\n|(?<=[.!?][ \r]?\n))"

VARIANTS_PER_WORDING = 16
WORD_DROPOUT_RATE = 0.08
MAX_BACKGROUND_LENGTH = 4000

LOGIT_SCALES = (0.6, 0.8, 1.0, 1.25, 1.5, 2.0)
UNKNOWN_LOGIT_SHIFTS = (-2.0, -1.0, 0.0, 1.0, 2.0)


class LicenceModel(NamedTuple):
    """A calibrated classifier whose size depends on the known notices, not on the corpus.

    ``weights`` has one row per ``gram``; its ``weights`` array and ``intercepts`` follow the order
    of ``classes``. ``templates`` has one row per ``family``, with a template for each notice.
    """

    classes: list[str]
    intercepts: list[float]
    weights: DataFrame
    templates: DataFrame


def fit_licence_model(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] | None = None,
    max_background: int = 1500,
    seed: int = 0,
) -> LicenceModel:
    """Train the classifier on (family, text) pairs, by default those in ``licence_notices``.

    One paragraph is sampled from each of at most ``max_background`` documents. These serve as
    "unknown" examples and as background text for augmenting the notices.
    """
    spark, notices = docs.sparkSession, list(notices or templates())
    classes = [UNKNOWN, *dict.fromkeys(family for family, _ in notices)]
    labelled = _create_literal_table(
        spark, [*notices, *product([UNKNOWN], HARD_NEGATIVES)], "family", "text"
    )
    labelled = checkpoint_and_free_shuffles(
        labelled.select("family", _tokenize(F.col("text")).alias("words"))
    )

    examples = checkpoint_and_free_shuffles(
        _build_training_examples(
            labelled,
            _sample_background_paragraphs(docs, labelled, max_background, seed),
            classes,
        )
    )
    vectorizer = CountVectorizer(inputCol="grams", outputCol="features").fit(
        labelled.select(_ngram_features(F.col("words")).alias("grams"))
    )
    regression = LogisticRegression(
        regParam=2e-4, standardization=False, maxIter=60
    ).fit(vectorizer.transform(examples.where(~F.col("held_out")).coalesce(1)))
    ngram_weights = zip(
        vectorizer.vocabulary, regression.coefficientMatrix.toArray().T.tolist()
    )
    model = LicenceModel(
        classes,
        regression.interceptVector.toArray().tolist(),
        _create_literal_table(spark, list(ngram_weights), "gram", "weights"),
        _build_templates(labelled.where(F.col("family") != UNKNOWN)),
    )
    return _calibrate_model(model, examples.where("held_out"))


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_match: float = 0.7
) -> DataFrame:
    """Classify every paragraph and match the predicted notices against the templates.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``findings`` and
    ``licences``, the sorted families of the confirmed findings. A finding has its ``paragraph``
    index, ``family``, ``probability`` and ``match`` (the highest fraction of a template's bigrams
    found in the paragraph), and is ``confirmed`` if ``match`` is at least ``min_match``. Null and
    empty texts have no findings. Other columns are ignored.

    A paragraph gets one finding for its most probable family and one for each additional confirmed
    family. Families share most of their wording, so a template confirms an additional family only
    if the paragraph also contains at least ``min_match`` of its distinguishing bigrams.
    """
    docs = select_keyed_documents(docs)
    paragraphs = docs.select(
        *DOCUMENT_KEY, F.posexplode(_split_paragraphs()).alias("paragraph", "text")
    )
    features = paragraphs.withColumn(
        "grams", evaluate_once(_tokenize(F.col("text")), _ngram_features)
    )
    max_logit = F.array_max("logits")
    classes = F.lit(model.classes)
    top_class = F.element_at(classes, F.array_position("logits", max_logit).cast("int"))
    predictions = (
        _compute_logits(features, [*DOCUMENT_KEY, "paragraph"], model)
        .where(top_class != UNKNOWN)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("paragraph", "logits")).alias("predicted"))
    )

    def attach_text(texts: Column) -> Column:
        return F.transform(
            "predicted", lambda pred: pred.withField("text", texts[pred["paragraph"]])
        )

    bigrams = F.col("pairs")
    is_top_class = F.col("family") == top_class

    def score_template(template: Column) -> Column:
        is_candidate = is_top_class | (
            _template_match_score(bigrams, template) >= min_match
        )
        return F.when(is_candidate, _bigram_coverage(bigrams, template["bigrams"]))

    logit = F.element_at(
        "logits", F.array_position(classes, F.col("family")).cast("int")
    )
    is_confirmed = (F.col("match") >= min_match).alias("confirmed")
    finding = F.struct("paragraph", "family", "probability", "match", is_confirmed)
    findings = (
        skew_aware_join(docs, predictions, DOCUMENT_KEY)
        .select(
            *DOCUMENT_KEY, F.inline(evaluate_once(_split_paragraphs(), attach_text))
        )
        .withColumn("pairs", evaluate_once(_tokenize(F.col("text")), _ordered_bigrams))
        .join(
            F.broadcast(model.templates),
            is_top_class | F.arrays_overlap(bigrams, "marks"),
        )
        .withColumn(
            "match", F.zeroifnull(F.array_max(F.transform("templates", score_template)))
        )
        .withColumn("probability", F.exp(logit - _log_sum_exp(F.col("logits"))))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_set(F.when(is_confirmed, F.col("family"))).alias("licences"),
            F.collect_set(F.when(is_top_class | is_confirmed, finding)).alias(
                "findings"
            ),
        )
    )
    return skew_aware_join(docs.drop("text"), findings, DOCUMENT_KEY, "left").select(
        "doc_id",
        F.sort_array(F.coalesce("licences", F.array())).alias("licences"),
        F.sort_array(F.coalesce("findings", F.array())).alias("findings"),
    )


def _build_templates(notices: DataFrame) -> DataFrame:
    """Build each family's ``templates`` and the union of their marker bigrams (``marks``).

    A template's markers are the bigrams unique to its family. A notice with none, such as "CC BY"
    compared with "CC BY-NC", uses its last bigram, which counts unless one of ``rivals`` follows.
    """
    notices = notices.withColumn("bigrams", _distinct_bigrams(F.col("words")))
    exclusive_bigrams = (
        notices.select("family", F.explode("bigrams").alias("pair"))
        .groupBy("pair")
        .agg((F.min("family") == F.max("family")).alias("unshared"))
        .where("unshared")
        .agg(F.collect_list("pair").alias("telling"))
    )
    exclusive_markers = F.array_intersect("bigrams", "telling")
    needs_fallback = F.size(exclusive_markers) == 0
    continuation_prefix = F.concat(F.try_element_at("words", F.lit(-1)), F.lit(" "))
    markers = F.when(needs_fallback, F.slice("bigrams", -1, 1)).otherwise(
        exclusive_markers
    )
    exclusions = F.filter(
        "telling",
        lambda bigram: needs_fallback & bigram.startswith(continuation_prefix),
    )
    template = F.struct("bigrams", markers.alias("marks"), exclusions.alias("rivals"))
    return (
        notices.crossJoin(F.broadcast(exclusive_bigrams))
        .groupBy("family")
        .agg(F.collect_list(template).alias("templates"))
        .withColumn("marks", F.array_distinct(F.flatten("templates.marks")))
    )


def _template_match_score(bigrams: Column, template: Column) -> Column:
    def is_marker_match(bigram: Column, index: Column) -> Column:
        next_bigram = F.coalesce(F.get(bigrams, index + 1), F.lit(""))
        is_excluded = F.array_contains(template["rivals"], next_bigram)
        return F.array_contains(template["marks"], bigram) & ~is_excluded

    return _bigram_coverage(F.filter(bigrams, is_marker_match), template["marks"])


def _bigram_coverage(bigrams: Column, expected: Column) -> Column:
    return F.try_divide(F.size(F.array_intersect(bigrams, expected)), F.size(expected))


def _split_paragraphs() -> Column:
    return F.split("text", PARAGRAPH_BREAK)


def _tokenize(text: Column) -> Column:
    """Extract lowercase words, normalizing "licence". Only a trailing 0 digit is kept, for CC0."""
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"\p{L}++0?"), 0)


def _distinct_bigrams(words: Column) -> Column:
    return F.array_distinct(_ordered_bigrams(words))


def _ordered_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words, lambda word, index: F.concat(words[index], F.lit(" "), word)
    )


def _ngram_features(words: Column) -> Column:
    return F.array_union(words, _ordered_bigrams(words))


def _compute_logits(
    df: DataFrame, keys: Sequence[str], model: LicenceModel
) -> DataFrame:
    """Sum the weights of each row's ``grams``, returning one row per distinct key.

    The empty n-gram carries the intercept and is also used to count duplicate rows.
    """
    intercept = _create_literal_table(
        df.sparkSession, [("", model.intercepts)], "gram", "weights"
    )
    row_count = F.count_if(F.col("gram") == "")
    logits = (
        F.sum(F.col("weights")[index]) / row_count
        for index in range(len(model.classes))
    )
    return (
        df.select(*keys, F.explode(F.array_append("grams", "")).alias("gram"))
        .join(F.broadcast(model.weights.union(intercept)), "gram")
        .groupBy(*keys)
        .agg(F.array(*logits).alias("logits"))
    )


def _log_sum_exp(logits: Column) -> Column:
    max_logit = F.array_max(logits)
    return max_logit + F.log(
        F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit))
    )


def _sample_background_paragraphs(
    docs: DataFrame, labelled: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample and number corpus paragraphs, excluding those that resemble a licence notice."""
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    sampled_ids = docs.select("doc_id").orderBy(sample_hash).limit(sample_size)
    paragraph = evaluate_once(
        _split_paragraphs(), lambda texts: texts[F.pmod(sample_hash, F.size(texts))]
    )
    notices = labelled.where(F.col("family") != UNKNOWN)
    notice_bigrams = notices.select(
        F.explode(_ordered_bigrams(F.col("words"))).alias("pair")
    )
    candidates = checkpoint_and_free_shuffles(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id", "semi")
        .select(sample_hash.alias("draw"), paragraph.alias("text"))
        .where(F.length("text") <= MAX_BACKGROUND_LENGTH)
        .select("draw", _tokenize(F.col("text")).alias("prose"))
        .orderBy("draw", "prose")
        .limit(sample_size)
    )
    # Short bigrams, such as "of the", do not indicate a notice.
    suspected_notices = candidates.select(
        "draw", F.explode(_ordered_bigrams(F.col("prose"))).alias("pair")
    ).join(F.broadcast(notice_bigrams.where(F.length("pair") > 10)), "pair", "semi")
    row_index = F.row_number().over(Window.orderBy("draw", "prose")) - 1
    background = candidates.join(F.broadcast(suspected_notices), "draw", "anti")
    return checkpoint_and_free_shuffles(
        background.select(row_index.alias("no"), "prose")
    )


def _build_training_examples(
    labelled: DataFrame, background: DataFrame, classes: list[str]
) -> DataFrame:
    """Build augmented variants of each labelled text, plus background-only negative examples.

    Every variant has word dropout applied, and half are prefixed with a background paragraph.
    """
    variant_hash = F.xxhash64("words", "variant")
    retained_words = F.filter(
        "words",
        lambda _, index: F.pmod(F.xxhash64(variant_hash, index), F.lit(100))
        >= 100 * WORD_DROPOUT_RATE,
    )
    background_index = F.when(
        F.col("variant") % 2 == 0,
        F.pmod(variant_hash, F.lit(max(background.count(), 1))),
    )
    variants = (
        labelled.withColumn(
            "variant", F.explode(F.sequence(F.lit(1), F.lit(VARIANTS_PER_WORDING)))
        )
        .withColumn("no", background_index)
        .join(F.broadcast(background), "no", "left")
        .select(
            variant_hash,
            "family",
            F.concat(F.coalesce("prose", F.array()), retained_words),
        )
    )
    negatives = background.select(F.xxhash64("no"), F.lit(UNKNOWN), "prose")
    return (
        variants.union(negatives)
        .toDF("example", "family", "words")
        .select(
            "example",
            (F.array_position(F.lit(classes), F.col("family")) - 1)
            .cast("int")
            .alias("label"),
            _ngram_features(F.col("words")).alias("grams"),
            (F.pmod(F.xxhash64("example"), F.lit(5)) == 0).alias("held_out"),
        )
    )


def _calibrate_model(model: LicenceModel, held_out: DataFrame) -> LicenceModel:
    """Apply the logit scale and "unknown" shift that minimize held-out log loss (grid search)."""
    param_grid = list(product(LOGIT_SCALES, UNKNOWN_LOGIT_SHIFTS))
    scale, shift = F.col("trial")[0], F.col("trial")[1]
    adjusted_logits = F.transform(
        "logits",
        lambda logit, index: scale * (logit + F.when(index == 0, shift).otherwise(0)),
    )
    scale, shift = (
        _compute_logits(held_out, ["example", "label"], model)
        .withColumn("trial", F.explode(F.lit([list(params) for params in param_grid])))
        .groupBy("trial")
        .agg(
            F.avg(
                evaluate_once(
                    adjusted_logits,
                    lambda logits: _log_sum_exp(logits) - logits[F.col("label")],
                )
            ).alias("loss")
        )
        .orderBy("loss", "trial")
        .first()["trial"]
    )
    intercepts = [model.intercepts[0] + shift, *model.intercepts[1:]]
    scaled_weights = F.transform("weights", lambda weight: weight * scale)
    return model._replace(
        intercepts=[scale * intercept for intercept in intercepts],
        weights=model.weights.withColumn("weights", scaled_weights),
    )


def _create_literal_table(
    spark: SparkSession, pairs: Sequence[tuple], key_col: str, value_col: str
) -> DataFrame:
    """Build a small key-value table from a JVM literal, so no task starts a Python worker."""
    value_type = "string" if isinstance(pairs[0][1], str) else "array<double>"
    payload = json.dumps([{key_col: key, value_col: value} for key, value in pairs])
    rows = F.from_json(
        F.lit(payload), f"array<struct<{key_col}: string, {value_col}: {value_type}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))
