"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Each tree node splits on its own random hyperplane, and vectors close to it spill to both children
(Liu, Moore, Gray and Yang, "An investigation of practical approximate nearest neighbor
algorithms", 2004). A node is split while it exceeds the leaf size. Hyperplanes are derived from
hashes, so trees are never stored and any task can route any vector. Vectors in the same leaf are
compared exactly, and the resulting links are merged into connected components.

Pairs are never shuffled. Each pair is counted in the first leaf its vectors share, and a task
returns only counts and a spanning forest. Identical vectors are deduplicated first. Dense clusters
of near duplicates that no hyperplane splits are linked through a pivot to avoid pairwise comparison.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import mix_hash64
from staylake.llm.steps import find_connected_components, checkpoint_and_free_shuffles
from staylake.operators.components import find_component_roots
from staylake.operators.joins import skew_aware_join

# Size of the pool from which each node picks its hyperplane.
NUM_HYPERPLANES = 1024
MIN_TREES = 8

# Extra depth beyond a balanced tree, to handle dense regions of the data.
EXTRA_TREE_LEVELS = 4


class ForestConfig(NamedTuple):
    """Spill tree forest parameters. Nodes shallower than ``min_depth`` are always split."""

    trees: int
    min_depth: int
    max_depth: int
    margin: float
    seed: int


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    leaf_size: int = 1024,
    spill: float = 0.1,
    passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors, linking only pairs with a cosine similarity of at least ``threshold``.

    The forest is sized to find a pair at the threshold with probability ``recall`` regardless of
    the data distribution; recall is higher for more similar pairs. ``spill`` is the fraction of
    vectors that a split sends to both children. Leaves are compared in several ``passes`` to
    reduce peak disk usage.

    Returns one row per ``vec_id`` with ``n_links`` (number of directly linked vectors),
    ``component_id`` (minimum id in its connected component) and ``kept``. Vectors that are null,
    empty or all zeros, or contain a null or non-finite element, are never linked. Vectors of
    different dimensions are never linked to each other. Rows with a null id are dropped. For
    duplicate ids, the maximum valid vector is used. Other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and 0 <= spill < 1):
        raise ValueError("threshold, recall and spill must lie between 0 and 1")
    vector = F.col("vector")
    digest = F.when(
        vector.isNotNull(), F.array(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    )
    hashed_vectors = checkpoint_and_free_shuffles(
        embeddings.where(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(
            F.max(
                F.when(_is_valid_vector(F.col("embedding")), F.col("embedding"))
            ).alias("vector")
        )
        .withColumn("digest", digest)
    )
    points = checkpoint_and_free_shuffles(
        hashed_vectors.where(vector.isNotNull())
        .groupBy("digest")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first(vector))
        .toDF("digest", "id", "copies", "vector")
    )

    forest = plan_forest(points.count(), threshold, recall, leaf_size, spill, seed)
    members = checkpoint_and_free_shuffles(
        _with_cliques(_with_leaves(points, forest, leaf_size), threshold)
    )
    links = checkpoint_and_free_shuffles(
        _links_in_leaves(members, threshold, leaf_size, passes)
        .unionByName(_links_in_cliques(members))
        .groupBy("id", "root")
        .agg(F.sum("links").alias("links"))
    )
    clusters = checkpoint_and_free_shuffles(
        points.join(
            links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(
            find_connected_components(links.select("id", "root").toDF("one", "other")),
            "id",
            "left",
        )
        .select(
            "digest",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return hashed_vectors.join(clusters.hint("merge"), "digest", "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def plan_forest(
    num_points: int,
    threshold: float,
    recall: float,
    leaf_size: int,
    spill: float,
    seed: int,
) -> ForestConfig:
    """Derive the tree depth from the number of points, and the number of trees from the depth.

    The random projections of two unit vectors are standard normal, with correlation equal to their
    cosine similarity. This gives the probability that one split separates a pair at the threshold.
    """
    normal, step = NormalDist(), 0.005
    margin = normal.inv_cdf((1 + spill) / 2)
    conditional_std = math.sqrt(1 - threshold**2)
    separation_prob = 2 * sum(
        normal.pdf(x) * normal.cdf((-margin - threshold * x) / conditional_std) * step
        for x in np.arange(margin + step / 2, 8, step)
    )
    balanced_depth = math.ceil(
        math.log(max(num_points / leaf_size, 1), 2 / (1 + spill))
    )
    max_depth = balanced_depth + EXTRA_TREE_LEVELS
    miss_prob = max(1 - (1 - separation_prob) ** max_depth, 1e-9)
    num_trees = max(math.ceil(math.log(1 - recall, miss_prob)), MIN_TREES)
    return ForestConfig(num_trees, max(balanced_depth - 1, 1), max_depth, margin, seed)


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _with_leaves(points: DataFrame, forest: ForestConfig, leaf_size: int) -> DataFrame:
    """Checkpoint each point with its sorted ``leaves`` and the ``pivots`` of any oversized leaves.

    A leaf is the first node on a path with at most ``leaf_size`` points, or the node at max depth.
    """
    node_visits = points.select("id", "vector").mapInArrow(
        partial(_traverse_trees, forest=forest),
        "id bigint, node bigint, parent bigint, depth int",
    )
    nodes = checkpoint_and_free_shuffles(
        node_visits.groupBy("node", "parent", "depth").agg(
            (F.count("*") > leaf_size).alias("overfull"),
            F.min_by("id", F.xxhash64("id")).alias("pivot"),
        )
    )
    split_nodes = nodes.where("overfull").select(F.col("node").alias("parent"))
    leaves = (
        nodes.where(F.col("depth") == forest.min_depth)
        .unionByName(nodes.join(split_nodes, "parent", "semi"))
        .where(~F.col("overfull") | (F.col("depth") == forest.max_depth))
        .select("node", F.when(F.col("overfull"), F.col("pivot")).alias("pivot"))
    )
    return checkpoint_and_free_shuffles(
        skew_aware_join(node_visits, leaves, ["node"])
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("node")), F.collect_set("pivot"))
        .toDF("id", "leaves", "pivots")
        .join(points.drop("digest").hint("merge"), "id")
    )


def _traverse_trees(
    batches: Iterator[pa.RecordBatch], forest: ForestConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes each vector visits in each tree, using separate trees per dimensionality."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims).tolist():
            dim_batch = batch.filter(dims == dim)
            vectors, norms = _to_scaled_matrix(dim_batch["vector"])
            rng = np.random.default_rng([forest.seed, dim])
            planes = rng.standard_normal((NUM_HYPERPLANES, dim))
            for root in rng.integers(2**63, size=forest.trees):
                row = np.arange(len(dim_batch))
                node = np.full(len(dim_batch), root)
                for depth in range(1, forest.max_depth + 1):
                    projection = (
                        np.einsum(
                            "ij,ij->i", vectors[row], planes[node % NUM_HYPERPLANES]
                        )
                        / norms[row]
                    )
                    side, idx = np.nonzero(
                        [projection <= forest.margin, projection > -forest.margin]
                    )
                    row, parent = row[idx], node[idx]
                    node = mix_hash64(parent + side).view(np.int64)
                    if depth >= forest.min_depth:
                        depths = np.full(len(row), depth, np.int32)
                        columns = [dim_batch["id"].take(row), node, parent, depths]
                        yield pa.record_batch(
                            columns, ["id", "node", "parent", "depth"]
                        )


def _with_cliques(members: DataFrame, threshold: float) -> DataFrame:
    """Add a ``clique`` column with the id of a pivot within half the threshold angle, if any.

    By the triangle inequality, every pair in a clique meets the similarity threshold.
    """

    def dot(left_col: str, right_col: str) -> Column:
        products = F.zip_with(
            left_col, right_col, lambda x, y: x.cast("double") * y.cast("double")
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    candidates = members.select("id", "vector", F.explode("pivots").alias("pivot"))
    pivot_vectors = members.select(
        F.col("id").alias("pivot"), F.col("vector").alias("centre")
    )
    pivot_vectors = skew_aware_join(
        pivot_vectors, candidates.select("pivot").distinct(), ["pivot"], "semi"
    )
    norm_product = F.sqrt(dot("vector", "vector")) * F.sqrt(dot("centre", "centre"))
    cosine = F.nanvl(F.try_divide(dot("vector", "centre"), norm_product), F.lit(0.0))
    cliques = (
        skew_aware_join(candidates, pivot_vectors, ["pivot"])
        .where(cosine > math.sqrt((1 + threshold) / 2) + 1e-9)
        .groupBy("id")
        .agg(F.min_by("pivot", F.xxhash64("pivot")).alias("clique"))
    )
    return members.drop("pivots").join(cliques.hint("merge"), "id", "left")


def _links_in_cliques(members: DataFrame) -> DataFrame:
    members = members.where(F.col("clique").isNotNull()).select(
        "id", "copies", "clique"
    )
    clique_sizes = members.groupBy("clique").agg(F.sum("copies").alias("size"))
    return skew_aware_join(members, clique_sizes, ["clique"]).select(
        "id",
        F.col("clique").alias("root"),
        (F.col("size") - F.col("copies")).alias("links"),
    )


def _links_in_leaves(
    members: DataFrame, threshold: float, leaf_size: int, passes: int
) -> DataFrame:
    """Compare vectors within each leaf, splitting oversized leaves into blocks.

    Each pair of blocks forms a tile. Blocks of the leaf's largest clique (the core) are numbered
    last and compared only with non-core blocks.
    """
    entries = members.select(
        "*", F.posexplode("leaves").alias("place", "leaf")
    ).withColumn("leaves", F.slice("leaves", 1, F.col("place")))
    clique_sort_key = F.when(F.col("clique").isNotNull(), F.struct("count", "clique"))
    core_size = F.zeroifnull("core.count")
    block_layout = checkpoint_and_free_shuffles(
        entries.groupBy("leaf", "clique")
        .count()
        .groupBy("leaf")
        .agg(F.sum("count").alias("size"), F.max(clique_sort_key).alias("core"))
        .where(F.col("size") > leaf_size)
        .select(
            "leaf",
            F.col("core.clique").alias("core"),
            F.ceil(core_size / leaf_size).alias("core_blocks"),
            F.ceil((F.col("size") - core_size) / leaf_size).alias("loose_blocks"),
        )
    )

    non_core_blocks = F.coalesce("loose_blocks", F.lit(1))
    salt = F.xxhash64("id", "leaf")
    in_core = F.col("clique") == F.col("core")
    block = F.when(in_core, non_core_blocks + F.pmod(salt, "core_blocks")).otherwise(
        F.pmod(salt, non_core_blocks)
    )
    num_tiles = F.when(in_core, non_core_blocks).otherwise(
        non_core_blocks + F.zeroifnull("core_blocks")
    )

    def run_pass(pass_idx: int) -> DataFrame:
        return checkpoint_and_free_shuffles(
            skew_aware_join(
                entries.where(F.pmod("leaf", F.lit(passes)) == pass_idx),
                block_layout,
                ["leaf"],
                "left",
            )
            .where(num_tiles > 0)
            .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
            .select(
                *members.columns,
                "leaf",
                block.alias("block"),
                F.least(block, "partner").alias("low"),
                F.greatest(block, "partner").alias("high"),
            )
            .groupBy("leaf", "low", "high")
            .applyInArrow(
                lambda tile: _compare_tile_vectors(tile, threshold),
                "id bigint, root bigint, links bigint",
            )
        )

    return reduce(DataFrame.union, map(run_pass, range(passes)))


def _compare_tile_vectors(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the new link count and component ``root`` of each vector with new links in a tile."""
    block = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    low, high = (
        np.flatnonzero(block == tile[name][0].as_py()) for name in ("low", "high")
    )
    vectors, norms = _to_scaled_matrix(tile["vector"].combine_chunks())
    is_similar = (
        vectors[low] @ vectors[high].T / np.outer(norms[low], norms[high]) >= threshold
    )
    if tile["low"][0] == tile["high"][0]:
        is_similar = np.triu(is_similar, 1)
    low_idx, high_idx = np.nonzero(is_similar)
    edges = np.stack([low[low_idx], high[high_idx]])

    has_clique = tile["clique"].is_valid().to_numpy()[edges].all(axis=0)
    clique = tile["clique"].fill_null(0).to_numpy()[edges]
    edges = edges[:, ~(has_clique & (clique[0] == clique[1]))]
    edges = edges[:, ~_has_common_leaf(tile["leaves"].combine_chunks(), edges)]

    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, edges.ravel(), copies[edges[::-1]].ravel())
    roots = tile["id"].take(find_component_roots(len(tile), edges))
    return pa.table({"id": tile["id"], "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _has_common_leaf(leaves: pa.ListArray, edges: np.ndarray) -> np.ndarray:
    """Return a mask of the edges whose endpoints share at least one of the given leaves."""
    row = pc.list_parent_indices(leaves).to_numpy()
    leaf = leaves.flatten().to_numpy()
    is_endpoint = np.bincount(edges.ravel(), minlength=len(leaves))[row] > 0
    _, leaf, leaf_counts = np.unique(
        leaf[is_endpoint], return_inverse=True, return_counts=True
    )
    row = row[is_endpoint]
    leaf = np.argsort(np.argsort(-leaf_counts))[leaf]

    # Encode leaves as bitmasks, 64 at a time. The largest go first, as they resolve most pairs.
    shares_leaf = np.zeros(edges.shape[1], bool)
    for start in range(0, np.count_nonzero(leaf_counts > 1), 64):
        bitmasks = np.zeros(len(leaves), np.int64)
        in_chunk = (leaf >= start) & (leaf < start + 64)
        np.bitwise_or.at(bitmasks, row[in_chunk], 1 << (leaf[in_chunk] - start))
        pending = np.flatnonzero(~shares_leaf)
        shares_leaf[pending] = (
            bitmasks[edges[0, pending]] & bitmasks[edges[1, pending]] != 0
        )
    return shares_leaf


def _to_scaled_matrix(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert equal-length vectors to a float64 matrix and return it with its row norms.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow
    when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)
