"""Substring deduplication across documents, using sharded Aho-Corasick automata.

1. Each sliding window of words is assigned an anchor (minimizer): the minimum hash of its shorter
   n-grams. Identical windows have identical anchors. Consecutive windows with the same anchor form
   a segment, and a segment whose anchor appears in no other document cannot contain a duplicate.
2. The windows of the remaining segments are aggregated to confirm which phrases are duplicated.
3. The phrases are sharded by anchor and compiled into automata with one symbol per word.
4. Each segment is scanned by the automaton for its anchor, which finds every occurrence of a
   phrase. Partitioning by anchor keeps the work linear; scanning each document against every shard
   would be quadratic in the corpus size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import (
    chunk_batches,
    sizes_to_offsets,
    rolling_hashes,
    split_words,
    explode_indices,
)
from staylake.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_documents,
    evaluate_once,
    word_count,
    words_with_spacing,
)
from staylake.llm.steps import cogroup_in_tiles, checkpoint_and_free_shuffles

# Words are encoded for the automata as code points starting here, above the surrogate range.
FIRST_CODE_POINT = 0x10000


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    phrases_per_automaton: int = 2000,
    segments_per_scan: int = 20_000,
) -> DataFrame:
    """Remove every span of ``window`` words that also appears in a document with a smaller id.

    Words are compared without normalization, and windows are matched against the original input.
    Duplicates within a single document are kept. ``phrases_per_automaton`` and
    ``segments_per_scan`` bound task memory and do not affect the result.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``
    and ``removed``, the sorted word index ranges from ``start`` to ``end`` (exclusive). Remaining
    words keep their trailing whitespace, and null text stays null. Documents with a null id sort
    last, and rows that share an id are not deduplicated against each other. Other columns are
    ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    docs = select_keyed_documents(docs)
    segments = find_shared_segments(docs, window)
    phrases = checkpoint_and_free_shuffles(find_recurring_phrases(segments, window))
    repeats = checkpoint_and_free_shuffles(
        _locate_phrases(
            phrases, segments, window, phrases_per_automaton, segments_per_scan
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("repeats"))
    )
    return _remove_repeats(docs.join(repeats.hint("merge"), DOCUMENT_KEY, "left"))


def find_shared_segments(docs: DataFrame, window: int) -> DataFrame:
    """Return checkpointed segments of keyed documents whose anchor appears under multiple ids."""
    segment_bounds = checkpoint_and_free_shuffles(
        docs.mapInArrow(
            partial(_find_segments, window=window),
            "doc bigint, variant int, anchor bigint, start int, anchor_at int, end int",
        )
    )
    shared_anchors = checkpoint_and_free_shuffles(
        segment_bounds.groupBy("anchor")
        .agg((F.min("doc") < F.max("doc")).alias("recurs"))
        .where("recurs")
        .select("anchor")
    )
    candidates = checkpoint_and_free_shuffles(
        segment_bounds.join(shared_anchors.hint("merge"), "anchor")
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_set(F.struct("start", "anchor_at", "end", "anchor")).alias(
                "segments"
            )
        )
        .withColumn("segments", F.sort_array("segments"))
    )
    segments = docs.join(candidates.hint("merge"), DOCUMENT_KEY).mapInArrow(
        _extract_segment_text,
        "doc bigint, variant int, anchor bigint, start int, lead int, text string",
    )
    # Checkpoint the generated segment ids so that they stay stable across downstream reads.
    return checkpoint_and_free_shuffles(
        segments.withColumn("segment", F.monotonically_increasing_id())
    )


def find_recurring_phrases(segments: DataFrame, window: int) -> DataFrame:
    """Return ``anchor``, ``text`` and ``first_doc`` for phrases that appear under multiple ids.

    Windows that occur in exactly the same set of segments are merged into one phrase, so an
    occurrence of any of them implies an occurrence of the whole phrase.
    """
    windows = segments.mapInArrow(
        partial(_hash_windows, window=window),
        "anchor bigint, hash bigint, doc bigint, segment bigint, shift int",
    )
    phrase_bounds = (
        windows.groupBy("anchor", "hash", "shift")
        .agg(
            F.min("doc").alias("first_doc"),
            F.max("doc").alias("last_doc"),
            F.min("segment").alias("segment"),
            F.bit_xor(F.xxhash64("segment")).alias("company"),
        )
        .where(F.col("first_doc") < F.col("last_doc"))
        .groupBy("segment", "company", "first_doc")
        .agg(F.min("shift").alias("first"), F.max("shift").alias("last"))
    )
    start = F.col("lead") + F.col("first")
    length = F.col("last") - F.col("first") + window
    text = F.array_join(F.slice(F.split("text", " "), start + 1, length), " ")
    return segments.join(
        checkpoint_and_free_shuffles(phrase_bounds).hint("merge"), "segment"
    ).select("anchor", text.alias("text"), "first_doc")


def _find_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    ngram_size = (window + 2) // 3
    for batch in chunk_batches(batches):
        word_hashes = split_words(batch["text"]).hashes()
        ngram_hashes = rolling_hashes(word_hashes.values, ngram_size)
        row_idx, start = explode_indices(
            np.maximum(word_hashes.sizes() - window + 1, 0)
        )
        anchor_idx = _sliding_window_argmin(ngram_hashes, window - ngram_size + 1)[
            word_hashes.offsets[row_idx] + start
        ]
        first_window = np.flatnonzero(np.diff(anchor_idx, prepend=-1))
        last_window = np.flatnonzero(np.diff(anchor_idx, append=-1))
        row_idx, anchor_idx = row_idx[first_window], anchor_idx[first_window]
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in DOCUMENT_KEY},
                "anchor": ngram_hashes[anchor_idx],
                "start": start[first_window].astype(np.int32),
                "anchor_at": (anchor_idx - word_hashes.offsets[row_idx]).astype(
                    np.int32
                ),
                "end": (start[last_window] + window).astype(np.int32),
            }
        )


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum hash in each window, comparing the upper 32 bits."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes))
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        minima = np.minimum(minima[:-step], minima[step:])
        covered_width += step
    return minima & 0xFFFFFFFF


def _extract_segment_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's space-joined words; ``lead`` is the word count before the anchor."""
    for batch in chunk_batches(batches):
        row_idx = pc.list_parent_indices(batch["segments"])
        start, anchor_at, end, anchor = batch["segments"].flatten().flatten()
        words = [
            text.split() for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        bounds = zip(row_idx.to_pylist(), start.to_pylist(), end.to_pylist())
        texts = [b" ".join(words[doc_idx][lo:hi]) for doc_idx, lo, hi in bounds]
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in DOCUMENT_KEY},
                "anchor": anchor,
                "start": start,
                "lead": pc.subtract(anchor_at, start),
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Hash every window in each segment; ``shift`` is its start relative to the anchor."""
    for batch in chunk_batches(batches):
        word_hashes = split_words(batch["text"]).hashes()
        row_idx, start = explode_indices(word_hashes.sizes() - window + 1)
        yield pa.record_batch(
            {
                "anchor": batch["anchor"].take(row_idx),
                "hash": rolling_hashes(word_hashes.values, window)[
                    word_hashes.offsets[row_idx] + start
                ],
                "doc": batch["doc"].take(row_idx),
                "segment": batch["segment"].take(row_idx),
                "shift": (start - batch["lead"].to_numpy()[row_idx]).astype(np.int32),
            }
        )


def _locate_phrases(
    phrases: DataFrame,
    segments: DataFrame,
    window: int,
    phrases_per_automaton: int,
    segments_per_scan: int,
) -> DataFrame:
    """Scan each shard's segments for its phrases, splitting skewed shards into multiple tiles."""
    min_shards = 8 * int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(2 * phrases.count() // phrases_per_automaton, min_shards)

    def assign_shards(df: DataFrame, capacity: int, *columns: str) -> DataFrame:
        return df.select(
            *columns,
            F.pmod(F.xxhash64("anchor"), F.lit(num_shards)).alias("shard"),
            F.lit(1 / capacity).alias("load"),
            F.xxhash64(*columns).alias("draw"),
        )

    tiles = cogroup_in_tiles(
        assign_shards(phrases, phrases_per_automaton, "text", "first_doc"),
        assign_shards(segments, segments_per_scan, *DOCUMENT_KEY, "start", "text"),
        ["shard"],
    )
    return tiles.applyInArrow(
        lambda tile_phrases, tile_segments: _scan_segments(
            tile_phrases, tile_segments, window
        ),
        "doc bigint, variant int, start int, end int",
    )


def _scan_segments(phrases: pa.Table, segments: pa.Table, window: int) -> pa.Table:
    """Build the phrase automaton and return the word ranges that duplicate an earlier document."""
    phrase_words, segment_words = (
        pc.split_pattern(table["text"].combine_chunks(), " ")
        for table in (phrases, segments)
    )
    vocab = pc.unique(phrase_words.flatten())
    automaton = ahocorasick.Automaton()
    for phrase, first_doc in zip(
        _encode_words_as_chars(phrase_words, vocab), phrases["first_doc"].to_pylist()
    ):
        automaton.add_word(phrase, (len(phrase), first_doc))
    automaton.make_automaton()

    # One flag per window, plus a sentinel per segment so that ranges never merge across segments.
    offsets = sizes_to_offsets(
        pc.list_value_length(segment_words).to_numpy() - window + 2
    )
    is_duplicate = np.zeros(offsets[-1], bool)
    encoded_texts = _encode_words_as_chars(segment_words, vocab)
    for text, doc, offset in zip(
        encoded_texts, segments["doc"].to_pylist(), offsets.tolist()
    ):
        for last_idx, (length, first_doc) in automaton.iter(text):
            if first_doc < doc:
                is_duplicate[
                    offset + last_idx + 1 - length : offset + last_idx + 2 - window
                ] = True

    run_start, run_end = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    row_idx = np.searchsorted(offsets, run_start, "right") - 1
    doc_offset = segments["start"].to_numpy()[row_idx] - offsets[row_idx]
    return pa.table(
        {
            **{name: segments[name].take(row_idx) for name in DOCUMENT_KEY},
            "start": (run_start + doc_offset).astype(np.int32),
            "end": (run_end + doc_offset + window - 1).astype(np.int32),
        }
    )


def _encode_words_as_chars(words: pa.ListArray, vocab: pa.Array) -> list[str]:
    """Encode each word list with one character per word; out-of-vocabulary words share one."""
    code_points = (
        pc.index_in(words.flatten(), vocab).fill_null(-1).to_numpy()
        + FIRST_CODE_POINT
        + 1
    )
    text = code_points.astype("<u4").tobytes().decode("utf-32-le")
    return [text[start:end] for start, end in pairwise(words.offsets.to_pylist())]


def _remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove the ``repeats`` ranges, which may overlap but must be sorted by both start and end."""
    repeats = F.coalesce("repeats", F.array())

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    opening_spans = F.filter(
        repeats, lambda span, i: has_gap(F.get("repeats", i - 1), span)
    )
    closing_spans = F.filter(
        repeats, lambda span, i: has_gap(span, F.get("repeats", i + 1))
    )
    merged_spans = F.arrays_zip(
        opening_spans["start"].alias("start"), closing_spans["end"].alias("end")
    )

    def join_remaining_words(words: Column) -> Column:
        starts = F.array_prepend("removed.end", 0)
        ends = F.array_append("removed.start", F.size(words))
        slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(slices), "")

    text = F.when(
        F.size("removed") > 0,
        evaluate_once(words_with_spacing("text"), join_remaining_words),
    )
    num_removed = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return docs.withColumn("removed", merged_spans).select(
        "doc_id",
        text.otherwise(F.col("text")).alias("text"),
        word_count("text").alias("n_words"),
        num_removed.cast("bigint").alias("n_removed"),
        "removed",
    )
