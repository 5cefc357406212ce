"""Document fingerprints built from the k smallest hashes of a text's word shingles.

A bottom-k sketch is a uniform sample of the shingle set (Broder, "On the resemblance and
containment of documents", 1997; Beyer et al., "On synopses for distinct-value estimation under
multiset operations", 2007), stored as an ascending array of bigints. Sketches must have the same k
to be compared or merged. With fewer than k shingles, a sketch contains the full set and estimates
are exact; otherwise their standard error is at most about 1 / sqrt(k).
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.arrays import chunk_texts, shingle_sets, explode_indices
from staylake.llm.corpus import evaluate_once

SKETCH_SIZE = 128
MAX_HASH = 2**63 - 1


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, the ``sketch`` of the full text and its estimated ``distinct_shingles``.

    Produces one row per input row, including duplicates and rows with a null id, without a shuffle.
    Other columns are ignored.
    """
    sketches = docs.select("doc_id", sketch("text", k, shingle_words).alias("sketch"))
    return sketches.withColumn(
        "distinct_shingles", distinct_shingles(F.col("sketch"), k)
    )


def sketch(text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = 5) -> Column:
    """Compute the bottom-k sketch of a text, normalizing ASCII case and whitespace.

    A text with fewer than ``shingle_words`` words is a single shingle. Null and blank texts
    produce an empty sketch.
    """

    @F.arrow_udf("array<bigint>")
    def bottom_k(texts: pa.Array) -> pa.Array:
        set_chunks = (
            shingle_sets(chunk, shingle_words) for chunk in chunk_texts(texts)
        )
        return pa.concat_arrays(
            [
                sets.where(explode_indices(sets.sizes())[1] < k).to_arrow()
                for sets in set_chunks
            ]
        )

    return bottom_k(text)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_group_sketches(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` column within each group, such as a source or a book's chapters.

    Merging chunks that overlap by ``shingle_words - 1`` words gives exactly the full text's sketch.
    Each task emits at most k hashes per group, so groups can be arbitrarily large.
    """
    group_key = F.struct(*keys).alias("group")
    hash_rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    )
    return (
        sketches.select(group_key, F.explode_outer("sketch").alias("hash"))
        .distinct()
        .withColumn("place", hash_rank)
        .where(F.col("place") <= k)
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("hash")).alias("sketch"))
        .select("group.*", "sketch")
    )


def resemblance(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets; 1 if both are empty."""
    return _shared_hash_fraction(F.array_union(left, right), left, right, k)


def containment(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the left shingle set contained in the right set.

    Returns 1 if the left set is empty, or null if it is too small relative to the right set for
    the sketches to give an estimate.
    """
    return _shared_hash_fraction(left, left, right, k)


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate a shingle set's cardinality from the fraction of the hash space its sketch spans."""
    span = (_sketch_threshold(hashes, k).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(hashes) < k, F.size(hashes).cast("double")).otherwise(
        (k - 1) / span
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    )


def _sketch_threshold(hashes: Column, k: int) -> Column:
    """Return the value up to which the sketch contains every hash in its set."""
    return F.coalesce(F.get(hashes, k - 1), F.lit(MAX_HASH))


def _shared_hash_fraction(
    hashes: Column, left: Column, right: Column, k: int
) -> Column:
    """Return the fraction of ``hashes`` in both sketches, ignoring those above either threshold."""
    sample_size = evaluate_once(
        F.least(_sketch_threshold(left, k), _sketch_threshold(right, k)),
        lambda threshold: F.size(F.filter(hashes, lambda h: h <= threshold)),
    )
    intersection_size = F.size(F.array_intersect(left, right))
    return F.when(F.size(hashes) == 0, 1.0).otherwise(
        F.try_divide(intersection_size, sample_size)
    )
