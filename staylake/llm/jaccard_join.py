"""Exact Jaccard similarity self-join on word shingles, based on partitioning the shingle universe.

Follows Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity
joins" (VLDB 2015). Similar sets differ in at most H shingles. Within a band of set sizes, shingles
are hashed into segments. A segment that differs between two sets implies at least one difference,
and one that still differs after any single deletion implies at least two. Any probes that cover
H + 1 differences therefore find all of a set's matches, so each set can use its cheapest probes.

Duplicate clusters are never expanded into all pairs. Identical sets are deduplicated first. Sets in
a dense cluster of near duplicates are compared with one central member, the hub. Those that meet
the threshold form the core, and near misses form the fringe. Each core and fringe probes and is
indexed as a single group. Candidate group pairs are verified by matrix multiplication in tiles of
bounded size, which return a link count per set. A core is already connected through its hub, so it
is self-joined only when link counts are requested.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.arrays import (
    Lists,
    chunk_batches,
    mix_hash64,
    sizes_to_offsets,
    row_ranges,
    shingle_sets,
)
from staylake.llm.corpus import integer_divide
from staylake.llm.steps import (
    cogroup_in_tiles,
    find_connected_components,
    checkpoint_and_free_shuffles,
)
from staylake.operators.components import find_component_roots
from staylake.operators.joins import skew_aware_join

DIGEST_COLUMNS = ["size", "digest", "check"]
SUMMARY_SCHEMA = "id bigint, size bigint, digest bigint, check bigint"
SET_SCHEMA = f"{SUMMARY_SCHEMA}, shingles array<bigint>"
LINK_SCHEMA = "struct<one: bigint, other: bigint, partners: bigint>"

SHINGLES_PER_CHUNK = 1 << 17

# If at most this many sets share a segment, they are compared pairwise without a hub.
HOT_SEGMENT_THRESHOLD = 4

# Sets with more shingles than this use proportionally more of a block's capacity.
TYPICAL_SET_SIZE = 2048


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    sets_per_block: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents, linking pairs with a shingle Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single
    shingle; null or blank texts have no shingles and are never linked. ``sets_per_block`` limits
    how much of a dense cluster one task compares and does not affect the result.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (minimum id in its
    connected component), ``kept`` (true for one document per component) and ``n_links`` (number of
    directly linked documents, including exact duplicates). Rows with a null id are dropped. For
    duplicate ids, the row with the most shingles is used. Other columns are ignored.

    Counting links is quadratic in the number of distinct texts in a dense cluster. If only the
    components are needed, set ``count_links=False`` to skip counting and omit ``n_links``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").dropna(
        subset="id"
    )
    summarize = partial(_summarize_shingle_sets, shingle_words=shingle_words)

    summaries = checkpoint_and_free_shuffles(
        docs.mapInArrow(partial(summarize, with_shingles=False), SUMMARY_SCHEMA)
        .groupBy("id")
        .agg(F.max(F.struct(*DIGEST_COLUMNS)).alias("set"), F.count("*").alias("rows"))
        .select("id", "set.*", "rows")
    )
    distinct_sets = checkpoint_and_free_shuffles(
        summaries.where(F.col("size") > 0)
        .groupBy(*DIGEST_COLUMNS)
        .agg(
            F.min("id").alias("id"),
            F.max("rows").alias("rows"),
            F.count("*").alias("copies"),
        )
    )
    candidates = _filter_candidate_sets(
        docs, distinct_sets, min_similarity, shingle_words
    )
    sets = checkpoint_and_free_shuffles(
        skew_aware_join(docs, candidates.select("id"), ["id"])
        .mapInArrow(partial(summarize, with_shingles=True), SET_SCHEMA)
        .repartition("id")
        .groupBy("id")
        .agg(F.max_by("shingles", F.struct(*DIGEST_COLUMNS)).alias("shingles"))
    )
    links = _find_similarity_links(
        sets, candidates, min_similarity, sets_per_block, count_links
    )
    count_cols = []
    if count_links:
        links = checkpoint_and_free_shuffles(links)
        link_counts = links.groupBy(F.col("one").alias("id")).agg(
            F.sum("partners").alias("partners")
        )
        distinct_sets = distinct_sets.join(
            link_counts.hint("merge"), "id", "left"
        ).withColumn("n_links", F.zeroifnull("partners") + F.col("copies") - 1)
        count_cols = [F.zeroifnull("n_links").alias("n_links")]
    components = find_connected_components(links.select("one", "other"))

    component_id = F.coalesce("component_id", "id")
    clusters = checkpoint_and_free_shuffles(
        distinct_sets.join(components, "id", "left").select(
            *DIGEST_COLUMNS, component_id.alias("component_id"), *count_cols
        )
    )
    return summaries.join(clusters.hint("merge"), DIGEST_COLUMNS, "left").select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
        *count_cols,
    )


def _summarize_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int, with_shingles: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the size and 128-bit digest of each document's shingle set."""
    for batch in chunk_batches(batches):
        sets = shingle_sets(batch["text"], shingle_words)
        summary = {
            "id": batch["id"],
            "size": sets.sizes(),
            "digest": sets.sums(sets.values),
            "check": sets.sums(mix_hash64(sets.values)).view(np.int64),
        }
        yield pa.record_batch(
            summary | ({"shingles": sets.to_arrow()} if with_shingles else {})
        )


def _filter_candidate_sets(
    docs: DataFrame, distinct_sets: DataFrame, least: Fraction, shingle_words: int
) -> DataFrame:
    """Prune sets that cannot have a match, which avoids building most of the index.

    A set must share at least the fraction ``least`` of its shingles with a match, so it can be
    pruned if too many of them occur in no other document. Document frequencies over a subrange of
    the hash space are enough to detect this. Sets that cannot be ruled out proceed to the join.
    """
    hash_cutoff = int(min(Fraction(8, 5) * (1 - least), 1) * (2**64 - 1)) - 2**63

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            sampled = sets.where(sets.values <= hash_cutoff)
            yield pa.record_batch({"id": batch["id"], "shingles": sampled.to_arrow()})

    unshared_counts = (
        docs.mapInArrow(sample_shingles, "id bigint, shingles array<bigint>")
        .select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .where(F.col("holders") == 1)
        .groupBy("id")
        .agg(F.count("*").alias("unshared"))
    )
    max_overlap = F.col("size") - F.zeroifnull("unshared")
    return checkpoint_and_free_shuffles(
        distinct_sets.join(unshared_counts.hint("merge"), "id", "left")
        .where((F.col("rows") > 1) | _ratio_at_least(max_overlap, least, F.col("size")))
        .select("id", "copies")
    )


def _find_similarity_links(
    sets: DataFrame,
    copy_counts: DataFrame,
    least: Fraction,
    sets_per_block: int,
    self_join_cores: bool,
) -> DataFrame:
    """Return verified links that form the same connected components as all similar pairs.

    With ``self_join_cores``, summing ``partners`` grouped by ``one`` gives, for each set, the
    number of documents with a similar but non-identical set.
    """
    entries = _find_matching_entries(sets, least)
    hub_groups = _assign_hub_groups(entries, sets, least)

    def with_group(df: DataFrame) -> DataFrame:
        singleton_key = _group_key(F.lit(1), F.col("id"), F.lit(True))
        joined = df.join(hub_groups.hint("merge"), "id", "left")
        return joined.withColumn("group", F.coalesce("group", singleton_key))

    def build_postings(df: DataFrame, side: str) -> DataFrame:
        by_group = with_group(df).groupBy("signature", "whole", "group")
        size_ranges = by_group.agg(
            F.min("size").alias("smallest"), F.max("size").alias("largest")
        )
        posting = F.struct("group", "smallest", "largest").alias(side)
        return checkpoint_and_free_shuffles(
            size_ranges.select("signature", "whole", posting)
        )

    probe_group = F.col("probe.group")
    indexed_group = F.col("indexed.group")
    needs_self_join = (probe_group["members"] > 1) & (
        ~probe_group["core"] | F.lit(self_join_cores)
    )
    index = build_postings(entries.where(F.col("size") <= F.col("band")), "indexed")
    candidate_pairs = (
        build_postings(_select_cheapest_probes(entries, least), "probe")
        .join(index.hint("merge"), ["signature", "whole"])
        .where((probe_group != indexed_group) | needs_self_join)
        .where(F.col("indexed.smallest") <= F.col("probe.largest"))
        .where(
            _ratio_at_least(F.col("indexed.largest"), least, F.col("probe.smallest"))
        )
        .select(
            F.least(probe_group, indexed_group).alias("group"),
            F.greatest(probe_group, indexed_group).alias("host"),
        )
        .distinct()
    )
    hub_links = hub_groups.where("group.core").select("id", "group.hub", F.lit(0))
    members = checkpoint_and_free_shuffles(
        with_group(sets).join(copy_counts.hint("merge"), "id")
    )
    return _verify_group_pairs(candidate_pairs, members, least, sets_per_block).union(
        hub_links
    )


def _group_key(num_members: Column, hub: Column, is_core: Column) -> Column:
    """Build the key for a hub's core or fringe group. Keys sort by member count first."""
    return F.struct(
        num_members.cast("bigint").alias("members"),
        hub.alias("hub"),
        is_core.alias("core"),
    )


def _verify_group_pairs(
    candidate_pairs: DataFrame, members: DataFrame, least: Fraction, sets_per_block: int
) -> DataFrame:
    """Verify each pair by shuffling members of the smaller ``group`` to the larger ``host``."""
    candidate_pairs = candidate_pairs.withColumn(
        "at_home", F.col("group") == F.col("host")
    )
    left_sets = checkpoint_and_free_shuffles(
        candidate_pairs.join(members.hint("merge"), "group").drop("group")
    )
    right_sets = members.withColumnRenamed("group", "host")
    is_singleton = F.col("host.members") == 1
    singletons = right_sets.where(is_singleton).withColumnsRenamed(
        {"id": "other", "shingles": "others", "copies": "other_copies"}
    )
    singleton_matches = left_sets.join(singletons.hint("merge"), "host").where(
        _meets_jaccard_threshold(least)
    )
    directed_links = (
        F.struct("id", "other", "other_copies"),
        F.struct("other", "id", "copies"),
    )
    symmetric_links = F.inline(
        F.array(*(link.cast(LINK_SCHEMA) for link in directed_links))
    )

    def prepare_for_tiling(df: DataFrame, *extra_cols: str) -> DataFrame:
        load = (
            F.greatest(F.size("shingles") / TYPICAL_SET_SIZE, F.lit(1)) / sets_per_block
        )
        non_singletons = df.where(~is_singleton).select(
            "host.*", "id", "shingles", "copies", *extra_cols
        )
        return non_singletons.withColumns({"load": load, "draw": F.xxhash64("id")})

    tiles = cogroup_in_tiles(
        prepare_for_tiling(left_sets, "at_home"),
        prepare_for_tiling(right_sets),
        ["hub", "core"],
    )
    tile_links = tiles.applyInArrow(
        lambda left, right: _verify_tile(left, right, least), LINK_SCHEMA
    )
    return tile_links.union(singleton_matches.select(symmetric_links))


def _verify_tile(left: pa.Table, right: pa.Table, least: Fraction) -> pa.Table:
    """Compute the overlap of every left-right pair and return a spanning forest of the matches.

    Each linked set gets a row for its side of the tile, where ``partners`` counts the matching
    documents on the other side.
    """
    if not len(left) or not len(right):
        return pa.table(
            dict.fromkeys(["one", "other", "partners"], pa.array([], pa.int64()))
        )
    combined = pa.concat_tables([left, right], promote_options="default")
    sizes = pc.list_value_length(combined["shingles"]).to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(combined)), sizes)
    _, shingle, shingle_counts = np.unique(
        pc.list_flatten(combined["shingles"]).to_numpy(),
        return_inverse=True,
        return_counts=True,
    )
    is_shared = shingle_counts > 1
    row = row[is_shared[shingle]]
    column = (np.cumsum(is_shared) - 1)[shingle[is_shared[shingle]]]

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, np.count_nonzero(is_shared), TYPICAL_SET_SIZE):
        in_chunk = (column >= start) & (column < start + TYPICAL_SET_SIZE)
        incidence = np.zeros(
            (len(combined), column[in_chunk].max() - start + 1), np.float32
        )
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        intersection_sizes += (
            incidence[: len(left)] @ incidence[len(left) :].T
        ).astype(np.int64)

    union_sizes = (
        np.add.outer(sizes[: len(left)], sizes[len(left) :]) - intersection_sizes
    )
    is_similar = intersection_sizes * least.denominator >= union_sizes * least.numerator
    # A self-joined group produces self-pairs and both orderings of each pair; keep left < right.
    is_ascending = np.less.outer(left["id"].to_numpy(), right["id"].to_numpy())
    is_similar &= is_ascending | ~left["at_home"].to_numpy()[:, None]
    link_counts = np.concatenate(
        [
            is_similar @ right["copies"].to_numpy(),
            left["copies"].to_numpy() @ is_similar,
        ]
    )
    left_idx, right_idx = np.nonzero(is_similar)
    roots = find_component_roots(
        len(combined), np.stack([left_idx, right_idx + len(left)])
    )
    forest = pa.table(
        {
            "one": combined["id"],
            "other": combined["id"].take(roots),
            "partners": link_counts,
        }
    )
    return forest.filter(link_counts > 0)


def _find_matching_entries(sets: DataFrame, least: Fraction) -> DataFrame:
    """Checkpoint the index entries that match another entry, with both posting list lengths."""
    entries = sets.mapInArrow(
        partial(_build_index_entries, least=least),
        "id bigint, size int, band int, segment int, signature bigint, whole boolean, bare boolean",
    )
    posting_counts = checkpoint_and_free_shuffles(
        entries.groupBy("signature")
        .agg(
            F.count_if("whole").alias("wholes"),
            F.count_if(~F.col("whole")).alias("shortened"),
        )
        .where((F.col("wholes") > 0) & (F.col("wholes") + F.col("shortened") > 1))
    )
    return checkpoint_and_free_shuffles(
        entries.join(posting_counts.hint("merge"), "signature")
    )


def _build_index_entries(
    batches: Iterator[pa.RecordBatch], least: Fraction
) -> Iterator[pa.RecordBatch]:
    """Index each set in its own size band and in any smaller band that could contain a match.

    A band is identified by its maximum set size, which is one less than a power of two.
    """
    for batch in batches:
        all_sizes = pc.list_value_length(batch["shingles"])
        for rows in row_ranges(all_sizes, SHINGLES_PER_CHUNK):
            sizes = all_sizes[rows].to_numpy().astype(np.int64)
            for bits in range(1, int(sizes.max(initial=0)).bit_length() + 1):
                band = 2**bits - 1
                in_band = (sizes > band // 2) & (
                    sizes * least.numerator <= band * least.denominator
                )
                if in_band.any():
                    yield _build_band_entries(batch[rows].filter(in_band), band, least)


def _build_band_entries(
    batch: pa.RecordBatch, band: int, least: Fraction
) -> pa.RecordBatch:
    """Build signatures for each ``whole`` segment and each of its single-deletion variants.

    Empty segments are included and flagged as ``bare``. A signature is the sum of the shingle
    hashes, so deleting a shingle subtracts its hash.
    """
    sizes = pc.list_value_length(batch["shingles"]).to_numpy()
    sets = Lists(batch["shingles"].flatten().to_numpy(), sizes_to_offsets(sizes))
    num_segments = int(band * (1 - least) / least) + 1
    flat_idx = sets.rows() * num_segments + (
        mix_hash64(sets.values) % np.uint64(num_segments)
    ).view(np.int64)
    empty_signatures = np.tile(
        mix_hash64(np.arange(num_segments) + (band << 32)).view(np.int64), len(batch)
    )
    signatures = empty_signatures.copy()
    np.add.at(signatures, flat_idx, sets.values)

    row, segment = np.divmod(
        np.concatenate([np.arange(len(signatures)), flat_idx]), num_segments
    )
    return pa.record_batch(
        {
            "id": batch["id"].take(row),
            "size": sizes[row],
            "band": np.full(len(row), band, np.int32),
            "segment": segment.astype(np.int32),
            "signature": np.concatenate(
                [signatures, signatures[flat_idx] - sets.values]
            ),
            "whole": np.arange(len(row)) < len(signatures),
            "bare": np.concatenate(
                [signatures == empty_signatures, np.zeros(len(flat_idx), bool)]
            ),
        }
    )


def _assign_hub_groups(
    entries: DataFrame, sets: DataFrame, least: Fraction
) -> DataFrame:
    """Assign a ``group`` to each set in a hub's core or fringe, and checkpoint the result.

    Each hot segment picks as its hub the member set whose segments are most widely shared. Each
    set is then compared with the most frequent hub among its segments. Cores and fringes with a
    single member are left ungrouped.
    """
    hot_entries = entries.where(
        F.col("whole") & ~F.col("bare") & (F.col("wholes") > HOT_SEGMENT_THRESHOLD)
    )
    centrality = F.sum(F.round(F.log2("wholes") * 16)).over(
        Window.partitionBy("id", "band")
    )
    segment_hubs = checkpoint_and_free_shuffles(
        hot_entries.withColumn(
            "rank", F.struct((-centrality).alias("remoteness"), "size", "id")
        )
        .groupBy("signature")
        .agg(F.min("rank")["id"].alias("hub"))
    )
    candidate_hubs = checkpoint_and_free_shuffles(
        hot_entries.join(segment_hubs.hint("merge"), "signature")
        .groupBy("id")
        .agg(F.mode("hub", deterministic=True).alias("hub"))
    )
    assignments = checkpoint_and_free_shuffles(
        candidate_hubs.join(sets.hint("merge"), "id")
        .join(sets.toDF("hub", "others").hint("merge"), "hub")
        .where(_meets_jaccard_threshold(least**4))
        .select("id", "hub", _meets_jaccard_threshold(least).alias("core"))
    )
    with_counts = skew_aware_join(
        assignments, assignments.groupBy("hub", "core").count(), ["hub", "core"]
    )
    group = _group_key(F.col("count"), F.col("hub"), F.col("core"))
    return checkpoint_and_free_shuffles(
        with_counts.where(F.col("count") > 1).select("id", group.alias("group"))
    )


def _select_cheapest_probes(entries: DataFrame, least: Fraction) -> DataFrame:
    """Select each set's lowest-cost probes and return those that can match another set.

    Each segment has two probe steps, each covering one difference. Step 1 finds sets with an
    identical segment, and step 2 finds those whose segment differs by one shingle. A step's cost
    is the total length of the posting lists it reads. Only H + 1 steps are needed, so the rest are
    dropped, most expensive first. Step 2 requires step 1, so when step 2 is cheaper, both are
    assigned their mean cost.
    """
    is_whole = F.col("whole")
    band_window = Window.partitionBy("id", "band")
    segment_window = Window.partitionBy("id", "band", "segment")

    def make_probe(step: int, match_whole: bool, cost: Column) -> Column:
        return F.struct(
            F.lit(step).alias("step"),
            F.lit(match_whole).alias("whole"),
            cost.alias("cost"),
        )

    whole_probes = F.array(
        make_probe(1, True, F.col("wholes") - 1),
        make_probe(2, False, F.col("shortened")),
    )
    probes = F.when(is_whole, whole_probes).otherwise(
        F.array(make_probe(2, True, F.col("wholes")))
    )

    step1_cost, step2_cost = (
        F.sum(F.when(F.col("step") == step, F.col("cost"))).over(segment_window)
        for step in (1, 2)
    )
    mean_cost = (F.zeroifnull(step1_cost) + step2_cost) / 2
    adjusted_cost = F.when(
        F.col("step") == 1, F.least(step1_cost, mean_cost)
    ).otherwise(F.greatest(step2_cost, mean_cost))
    cost_rank = F.dense_rank().over(
        band_window.orderBy(F.desc("price"), "segment", F.desc("step"))
    )

    size = F.col("size").cast("bigint")
    band = F.col("band").cast("bigint")
    slack = least.denominator - least.numerator
    num_segments = integer_divide(band * slack, least.numerator) + 1
    max_size_sum = size + F.least(size, band)
    max_differences = integer_divide(
        max_size_sum * slack, least.denominator + least.numerator
    )
    return (
        entries.repartition("id")
        .select("id", "size", "band", "segment", "signature", F.inline(probes))
        .withColumn("price", adjusted_cost)
        .withColumn("dearness", cost_rank)
        .where(
            (F.col("dearness") > 2 * num_segments - (max_differences + 1))
            & (F.col("cost") > 0)
        )
        .select("id", "size", "signature", "whole")
    )


def _meets_jaccard_threshold(least: Fraction) -> Column:
    """Check whether the exact Jaccard similarity of ``shingles`` and ``others`` is >= ``least``."""
    left_size = F.size("shingles")
    right_size = F.size("others")
    intersection_size = F.size(F.array_intersect("shingles", "others"))
    passes_size_filter = _ratio_at_least(
        F.least(left_size, right_size), least, F.greatest(left_size, right_size)
    )
    return passes_size_filter & _ratio_at_least(
        intersection_size, least / (1 + least), left_size + right_size
    )


def _ratio_at_least(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return (
        count.cast("bigint") * min_ratio.denominator
        >= total.cast("bigint") * min_ratio.numerator
    )
