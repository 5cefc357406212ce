"""Weighted source mixing by Sainte-Lague apportionment, using only DataFrame functions.

Each source's documents are concatenated in a seeded order and split into blocks of a fixed word
count. Slots in the mix are then allocated in order, each to the source with the highest quotient,
target / (2 * slots allocated + 1). Consecutive slots form a shard, so every shard has an integer
quota per source and reflects the overall proportions. Finally, a seeded permutation selects the
block that fills each slot.

Every input row counts separately, including duplicates and rows with a null id. A null source is
treated as its own source, and null text has no words. Other columns are ignored.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.corpus import (
    DOCUMENT_COLUMNS,
    DOCUMENT_KEY,
    select_keyed_documents,
    evaluate_once,
    integer_divide,
    word_count,
    words_with_spacing,
)
from staylake.llm.steps import prefix_scan, checkpoint_and_free_shuffles
from staylake.operators.joins import skew_aware_join

BAND_BITS = 12
PLACES_PER_ROW = 1 << 16

# A prime larger than any block count, so this stride visits every block exactly once.
STRIDE = 10**15 + 37


class MixPlan(NamedTuple):
    """The sampling plan for a mix. It contains no text; ``apply_mix`` executes it.

    - ``sources``: per ``source``, its ``source_no``, ``source_size``, ``weight`` and ``target``.
    - ``layout``: per document, its ``size`` and its word ``offset`` within its source.
    - ``blocks``: per ``shard`` and ``slot``, the source ``block`` that fills it, the ``epoch``
      (number of previous uses) and the number of ``words`` taken from the start of the block.
    """

    sources: DataFrame
    layout: DataFrame
    blocks: DataFrame
    block_words: int


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1024,
    blocks_per_shard: int = 256,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, allocated to sources by weight.

    ``weights`` is either a mapping by source name (unlisted sources get zero) or a sequence cycled
    over the sources in code point order, nulls last. Each target is capped at ``max_epochs`` times
    the source size, and the excess is redistributed to the other sources. A source contributes
    exactly its target, rounded to a whole word: only the last block of an epoch or of the target
    can be partial. The plan depends on the seed, but not on row order or partitioning.
    """
    doc_sizes = checkpoint_and_free_shuffles(
        _key_documents_with_source(docs).select(
            *DOCUMENT_KEY, "doc_id", "source", word_count("text").alias("size")
        )
    )
    sources = checkpoint_and_free_shuffles(
        _allocate_source_targets(doc_sizes, weights, budget, max_epochs)
    )
    slots = _apportion_slots(sources, block_words, blocks_per_shard)
    blocks = _choose_blocks(slots, block_words, seed)
    return MixPlan(
        sources,
        checkpoint_and_free_shuffles(_assign_word_offsets(doc_sizes, sources, seed)),
        checkpoint_and_free_shuffles(blocks),
        block_words,
    )


def shard_quotas(plan: MixPlan) -> DataFrame:
    """Count the ``blocks`` and ``words`` per ``shard`` and ``source``."""
    quotas = plan.blocks.groupBy("shard", "source_no").agg(
        F.count("*").alias("blocks"), F.sum("words").alias("words")
    )
    return skew_aware_join(quotas, plan.sources, ["source_no"]).select(
        "shard", "source", "blocks", "words"
    )


def slot_excerpts(plan: MixPlan) -> DataFrame:
    """Return the document spans (``first_word``, ``words``) in each ``shard`` and ``slot``."""
    doc_start = F.col("offset")
    doc_end = F.col("offset") + F.col("size")
    spanned_blocks = F.sequence(
        *(
            integer_divide(offset, plan.block_words)
            for offset in (doc_start, doc_end - 1)
        )
    )
    block_start = F.col("block") * plan.block_words
    excerpt_start = F.greatest(doc_start, block_start)
    n_words = F.least(doc_end, block_start + F.col("words")) - excerpt_start
    return (
        plan.layout.where(F.col("size") > 0)
        .withColumn("block", F.explode(spanned_blocks))
        .join(plan.blocks.hint("merge"), ["source_no", "block"])
        .withColumns({"first_word": excerpt_start - doc_start, "words": n_words})
        .where(F.col("words") > 0)
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return each document's ``size`` and sampled word count (``taken``), including repeats."""
    join_keys = ["source_no", "offset", "size"]
    sampled_counts = (
        slot_excerpts(plan).groupBy(*join_keys).agg(F.sum("words").alias("taken"))
    )
    documents = plan.layout.join(sampled_counts.hint("merge"), join_keys, "left")
    return skew_aware_join(documents, plan.sources, ["source_no"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Apply a plan to the documents it was built from, emitting each once per epoch that samples it.

    Partially sampled documents are reduced to the sampled words. Repeats keep their ``doc_id``.
    """
    span = F.struct(F.col("first_word").cast("int"), F.col("words").cast("int"))
    samples = (
        slot_excerpts(plan)
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY, "offset", "epoch", "size")
        .agg(
            F.sort_array(F.collect_list(span)).alias("parts"),
            F.sum("words").alias("words"),
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("parts", "words", "size")).alias("uses"))
    )
    spans = F.col("parts").cast("array<struct<first_word: int, words: int>>")
    sampled_words = evaluate_once(
        words_with_spacing("text"),
        lambda words: F.flatten(
            F.transform(
                spans, lambda s: F.slice(words, s["first_word"] + 1, s["words"])
            )
        ),
    )
    text = F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(
        F.array_join(sampled_words, "")
    )
    # Samples of duplicate rows are collected under one key, so only the first row emits them.
    is_first = (
        F.row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy(*DOCUMENT_KEY))
        == 1
    )
    return (
        _key_documents_with_source(docs, "lang")
        .join(checkpoint_and_free_shuffles(samples).hint("merge"), DOCUMENT_KEY)
        .withColumn("uses", F.when(is_first, F.col("uses")))
        .select("doc_id", "text", "lang", "source", F.inline("uses"))
        .withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .select(*DOCUMENT_COLUMNS)
    )


def _key_documents_with_source(docs: DataFrame, *columns: str) -> DataFrame:
    return select_keyed_documents(docs, "source", *columns).withColumn(
        "variant", F.hash("variant", "source")
    )


def _allocate_source_targets(
    doc_sizes: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float,
    max_epochs: float,
) -> DataFrame:
    """Allocate word targets by weighted water-filling. The windows process one row per source.

    Assuming that exactly the first k sources are at capacity never overestimates the level (words
    per unit of weight) and is exact for some k, so the true level is the maximum over all k.
    """
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    saturation_order = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "source_no"
    )
    saturated_window = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    global_window = Window.partitionBy()

    def subtract_saturated(total: Column, share: Column) -> Column:
        return F.sum(total).over(global_window) - F.zeroifnull(
            F.sum(share).over(saturated_window)
        )

    level = F.try_divide(
        subtract_saturated(F.col("source_size") * float(budget), capacity),
        subtract_saturated(weight, weight),
    )
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", source_index)
        .withColumn("weight", _source_weight(weights))
        .withColumn("level", F.when(weight > 0, level).otherwise(0.0))
        .withColumn(
            "target", F.least(capacity, weight * F.max("level").over(global_window))
        )
        .drop("level")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("There must be weights, and none may be negative")
    if not isinstance(weights, Mapping):
        return F.lit([float(value) for value in values])[
            F.col("source_no") % len(values)
        ]
    weight_cases = (
        F.when(F.col("source").eqNullSafe(name), float(weights[name]))
        for name in weights
    )
    return F.coalesce(*weight_cases, F.lit(0.0))


def _assign_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Assign each document the ``offset`` of its first word within its source."""
    join_key = F.array("source").alias(
        "name"
    )  # Wrapping in an array makes the join null-safe.
    sort_hash = F.xxhash64(F.lit(seed), *DOCUMENT_KEY)
    hashed_docs = (
        skew_aware_join(
            doc_sizes.select("*", join_key),
            sources.select(join_key, "source_no"),
            ["name"],
        )
        .drop("name", "source")
        .withColumns(
            {"draw": sort_hash, "band": F.shiftright(sort_hash, 64 - BAND_BITS)}
        )
    )
    return prefix_scan(
        hashed_docs, ["source_no"], ["draw", *DOCUMENT_KEY], ["size"]
    ).select(
        *DOCUMENT_KEY,
        "doc_id",
        "source_no",
        "size",
        F.col("size_before").alias("offset")
    )


def _apportion_slots(
    sources: DataFrame, block_words: int, blocks_per_shard: int
) -> DataFrame:
    """Rank the slots of all sources by quotient; ``won`` counts a source's earlier slots."""
    source_size = F.col("source_size")
    target_words = F.col("wanted")
    n_slots = integer_divide(target_words, source_size) * _block_count(
        source_size, block_words
    )
    n_slots += _block_count(target_words % source_size, block_words)
    chunk_end = F.least(F.col("from") + PLACES_PER_ROW, n_slots) - 1
    # The inverse of the quotient, scaled to run from 0 to about 1 as slots are allocated.
    progress = (2 * F.col("won") + 1) / F.col("target") * (block_words / 2)
    band = F.floor(F.least(progress, F.lit(1.0)) * 2**BAND_BITS)
    quotients = checkpoint_and_free_shuffles(
        sources.select("source_no", "source_size", "target")
        .withColumn("wanted", F.round("target").cast("bigint"))
        .where(target_words > 0)
        .withColumn(
            "from", F.explode(F.sequence(F.lit(0), n_slots - 1, F.lit(PLACES_PER_ROW)))
        )
        .repartition(sources.sparkSession.sparkContext.defaultParallelism)
        .withColumn("won", F.explode(F.sequence("from", chunk_end)))
        .withColumns({"progress": progress, "band": band, "places": F.lit(1)})
    )
    global_slot = F.col("places_before")
    return prefix_scan(
        quotients, [], ["progress", "source_no"], ["places"]
    ).withColumns(
        {
            "shard": integer_divide(global_slot, blocks_per_shard),
            "slot": global_slot % blocks_per_shard,
        }
    )


def _choose_blocks(slots: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign blocks to slots: per epoch, full blocks in seeded order, then any partial block."""
    source_size = F.col("source_size")
    blocks_per_epoch = _block_count(source_size, block_words)
    n_full_blocks = integer_divide(source_size, block_words)
    epoch = integer_divide(F.col("won"), blocks_per_epoch)
    step = F.col("won") % blocks_per_epoch
    strided_index = step.cast("decimal(19)") * STRIDE + F.xxhash64(
        F.lit(seed), "source_no", epoch
    )
    block = F.when(
        step < n_full_blocks, F.pmod(strided_index, n_full_blocks).cast("bigint")
    ).otherwise(step)
    remaining_words = (
        F.least(source_size, F.col("wanted") - epoch * source_size) - step * block_words
    )
    return slots.select(
        "shard",
        "slot",
        "source_no",
        epoch.alias("epoch"),
        block.alias("block"),
        F.least(remaining_words, F.lit(block_words)).alias("words"),
    )


def _block_count(n_words: Column, block_words: int) -> Column:
    return integer_divide(n_words + block_words - 1, block_words)
