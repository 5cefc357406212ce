"""Spark helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from staylake.operators.checkpoints import materialize, coalesce_checkpoint
from staylake.operators.components import with_component
from staylake.operators.joins import skew_aware_join
from staylake.session import set_if_missing

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared directory and have Spark clean up the upstream shuffle files.

    An operator then needs disk space for its largest step instead of the sum of its steps. The
    checkpoint is read back with a partition count based on its size.
    """
    spark = df.sparkSession
    added_conf_keys = set_if_missing(spark, SHUFFLE_CLEANUP_CONF)
    try:
        # A DataFrame captures this setting at creation, so derive a new one while it is set.
        df = df.select("*")
    finally:
        for key in added_conf_keys:
            spark.conf.unset(key)
    return coalesce_checkpoint(materialize(df))


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_before``: the exclusive running sum or maximum within each group.

    With no preceding rows, the sum is 0 and the maximum is null. Rows are ordered by ``band``, then
    by ``order_cols``. Each band is scanned independently and only per-band aggregates are combined,
    so groups can be arbitrarily large. The input is read twice, and its keys must not be null.
    """
    aggs = {name: F.sum(name) for name in sum_cols} | {
        name: F.max(name) for name in max_cols
    }

    def aggregate_preceding(
        partition_by: Sequence[str], order_by: Sequence[str], suffix: str
    ) -> list[Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return [agg.over(window).alias(name + suffix) for name, agg in aggs.items()]

    band_prefixes = (
        df.groupBy(*keys, "band")
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .select(*keys, "band", *aggregate_preceding(keys, ["band"], "_outside"))
    )
    local_prefixes = df.select(
        "*", *aggregate_preceding([*keys, "band"], order_cols, "_inside")
    )
    prefix_exprs = {
        name: F.zeroifnull(f"{name}_outside") + F.zeroifnull(f"{name}_inside")
        for name in sum_cols
    } | {name: F.greatest(f"{name}_outside", f"{name}_inside") for name in max_cols}
    return skew_aware_join(local_prefixes, band_prefixes, [*keys, "band"]).select(
        *df.columns,
        *(expr.alias(f"{name}_before") for name, expr in prefix_exprs.items()),
    )


def cogroup_in_tiles(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by key, salting large groups into tiles of bounded size.

    A row's ``load`` is the fraction of a tile it occupies, and ``draw`` is a hash of the row. If one
    side of a key exceeds a tile, it is hash-partitioned, and each partition is paired with every
    partition of the other side. Both inputs are read twice.
    """

    def count_partitions(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.ceil(F.sum("load")).alias(output_col))

    partition_counts = checkpoint_and_free_shuffles(
        count_partitions(left, "left_part").join(
            count_partitions(right, "right_part"), keys
        )
    )

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        tiled = (
            skew_aware_join(df, partition_counts, keys)
            .withColumn(salt_col, F.pmod("draw", salt_col))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            .drop("load", "draw")
        )
        # Re-alias the columns to avoid ambiguity when both sides derive from the same DataFrame.
        return tiled.toDF(*tiled.columns).groupBy(*keys, "left_part", "right_part")

    return group_by_tile(left, "left_part", "right_part").cogroup(
        group_by_tile(right, "right_part", "left_part")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component_id`` to each node ``id`` in the edge list (``one``, ``other``).

    The component id is the smallest node id in the connected component.
    """
    edges = checkpoint_and_free_shuffles(edges)
    nodes = edges.select(F.explode(F.array("one", "other")).alias("id")).distinct()
    labelled = checkpoint_and_free_shuffles(with_component(nodes, "id", edges))
    component_ids = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    return skew_aware_join(labelled, component_ids, ["component"]).drop("component")
