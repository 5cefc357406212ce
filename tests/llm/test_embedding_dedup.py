"""Tests that the forest-based similarity search matches a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from staylake.llm.embedding_dedup import cluster_embeddings, plan_forest
from tests.llm.support import with_conflicting_columns
from tests.support import find_connected_components, create_df, collect_sorted_tuples


def embeddings(spark, rows):
    df = create_df(spark, "vec_id bigint, embedding array<float>", rows)
    return with_conflicting_columns(df.repartition(3))


def brute_force_embedding_dedup(vectors: np.ndarray) -> list[tuple]:
    rounded = vectors.astype(np.float32).astype(np.float64)
    unit_vectors = rounded / np.linalg.norm(rounded, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    cluster_ids = {
        member: min(component) for component in components for member in component
    }
    return [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            cluster_ids[vec_id],
            cluster_ids[vec_id] == vec_id,
        )
        for vec_id in sorted(cluster_ids)
    ]


def test_matches_brute_force_on_dense_clusters_duplicates_and_chains(any_size):
    rng = np.random.default_rng(1)
    tight_centroid, loose_centroid, duplicate, arc_start, arc_direction = rng.normal(
        size=(5, 32)
    )
    angles = np.arange(12)[:, None] * 0.25
    vectors = rng.permutation(
        np.vstack(
            [
                rng.normal(size=(150, 32)),
                tight_centroid + rng.normal(0, 0.03, (120, 32)),
                tight_centroid + rng.normal(0, 0.4, (20, 32)),
                loose_centroid + rng.normal(0, 0.3, (50, 32)),
                np.tile(duplicate, (60, 1)),
                [duplicate * 3, duplicate + 0.1],
                np.cos(angles) * arc_start + np.sin(angles) * arc_direction,
            ]
        )
    )
    embeddings_df = embeddings(any_size, enumerate(vectors.tolist()))
    clusters_df = cluster_embeddings(embeddings_df, recall=1 - 1e-7, leaf_size=32)
    assert collect_sorted_tuples(clusters_df) == brute_force_embedding_dedup(vectors)


def test_recalls_pairs_just_above_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    orthonormal_bases = np.linalg.qr(rng.normal(size=(1000, 64, 2)))[0]
    cosines = np.repeat([0.9005, 0.8995], 500)[:, None]
    neighbours = (
        cosines * orthonormal_bases[..., 0]
        + np.sqrt(1 - cosines**2) * orthonormal_bases[..., 1]
    )
    vectors = np.vstack([orthonormal_bases[..., 0], neighbours])

    clusters_df = cluster_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), leaf_size=32
    )
    link_counts = np.array(collect_sorted_tuples(clusters_df, "vec_id", "n_links"))[
        :1000, 1
    ]
    assert link_counts[:500].mean() >= 0.99
    assert not link_counts[500:].any()


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]]
    rows = [
        *enumerate(invalid_vectors + invalid_vectors),
        (20, [1, 0]),
        (20, [1, 0]),
        (21, [2, 0]),
        (22, [1, 0, 0]),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(12)]
    assert collect_sorted_tuples(
        cluster_embeddings(embeddings(spark, [*rows, (None, [1, 0])]))
    ) == [
        *singletons,
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(cluster_embeddings(embeddings(spark, []))) == []


def test_tree_depth_and_count_grow_with_input_size():
    small_plan, large_plan = (
        plan_forest(num_points, 0.9, 0.99, 1024, 0.1, 0)
        for num_points in (10**4, 10**10)
    )
    assert small_plan.max_depth < large_plan.max_depth
    assert small_plan.trees < large_plan.trees


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        cluster_embeddings(embeddings(spark, []), threshold=1.5)
