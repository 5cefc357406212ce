"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration removes a constant fraction of the nodes on average, so the number of iterations is
logarithmic in the graph's size rather than proportional to its diameter.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.checkpoints import materialize, materialize_and_count
from staylake.operators.joins import skew_aware_join
from staylake.session import max_rows_per_task

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column that identifies each node's connected component.

    Node ids are bigints, and ``edges`` holds the endpoints in columns ``one`` and ``other``.
    """
    return _relabel(
        nodes.withColumn("component", F.col(node_col)),
        "component",
        _compute_component_labels(edges),
    )


def _compute_component_labels(edges: DataFrame, iteration: int = 0) -> DataFrame:
    """Map each non-isolated ``node`` to a ``label``, a representative node of its component."""
    edges, num_edges = materialize_and_count(
        edges.where(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("one"),
            F.greatest("one", "other").alias("other"),
        )
        .distinct()
    )
    if num_edges <= max_rows_per_task(edges.sparkSession):
        return edges.coalesce(1).mapInArrow(
            _label_small_graph, "node bigint, label bigint"
        )

    # Label each node with the minimum-hash node among itself and its neighbours.
    src_hash, dst_hash = (
        F.xxhash64(endpoint, F.lit(iteration)) for endpoint in ("one", "other")
    )
    candidate = F.when(src_hash <= dst_hash, F.col("one")).otherwise(F.col("other"))
    labels = materialize(
        edges.select(
            F.explode(F.array("one", "other")).alias("node"), candidate.alias("offer")
        )
        .groupBy("node")
        .agg(F.min_by("offer", F.xxhash64("offer", F.lit(iteration))).alias("label"))
    )
    contracted_edges = _relabel(
        _relabel(edges, "one", labels).distinct(), "other", labels
    )
    return _relabel(
        labels, "label", _compute_component_labels(contracted_edges, iteration + 1)
    )


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``node_col`` with their labels, leaving unlabelled nodes as is."""
    labelled = skew_aware_join(df, labels.toDF(node_col, "_label"), [node_col], "left")
    return labelled.withColumn(node_col, F.coalesce("_label", node_col)).drop("_label")


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute component labels in memory for a graph known to fit in a single task."""
    edge_chunks = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_chunks:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_chunks, axis=1), return_inverse=True
    )
    roots = find_component_roots(len(nodes), endpoints.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "label": nodes[roots]})


def find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Find the smallest node in each node's component locally, using hooking and pointer jumping.

    Node ids are zero-based, and each column of ``edges`` holds the two endpoints of an edge.
    """
    parent = np.arange(num_nodes)
    while (edges[0] != edges[1]).any():
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
    return parent
