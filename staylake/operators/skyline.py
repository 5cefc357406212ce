"""Skyline (Pareto frontier) queries over three measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.checkpoints import materialize
from staylake.operators.joins import skew_aware_join


def skyline(
    df: DataFrame,
    keys: Sequence[str],
    cost: str,
    score: str,
    level: str,
    max_level: int,
) -> DataFrame:
    """Return the non-dominated rows of each group; all three measures must be non-null.

    A row dominates another if its cost is no higher, its score and level are no lower, and at least
    one of the three differs. The level is an integer from 0 to ``max_level``. Uses two
    running-minimum window passes over pre-aggregated points to avoid pairwise comparisons.
    """
    df = materialize(df)

    higher_score_window = (
        Window.partitionBy(*keys, level)
        .orderBy(F.desc(score))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    level_frontiers = (
        df.groupBy(*keys, level, score)
        .agg(F.min(cost).alias(cost))
        .withColumn("_rival_cost", F.min(cost).over(higher_score_window))
        .transform(_drop_dominated_points, cost)
    )

    # At the most significant bit where two levels differ, the greater has a 1. One pass per bit,
    # partitioned by the higher bits, therefore compares each point against every greater level.
    is_bit_set = F.getbit(level, F.col("_bit")) == 1
    prefix_window = Window.partitionBy(*keys, "_bit", "_high_bits").orderBy(
        F.desc(score)
    )
    min_higher_level_cost = F.min(F.when(is_bit_set, F.col(cost))).over(prefix_window)
    frontier = (
        level_frontiers.withColumn(
            "_bit",
            F.explode(F.sequence(F.lit(0), F.lit(max(max_level.bit_length() - 1, 0)))),
        )
        .withColumn(
            "_high_bits", F.call_function("shiftright", F.col(level), F.col("_bit") + 1)
        )
        .withColumn("_rival_cost", F.when(~is_bit_set, min_higher_level_cost))
        .groupBy(*keys, level, score, cost)
        .agg(F.min("_rival_cost").alias("_rival_cost"))
        .transform(_drop_dominated_points, cost)
    )
    return skew_aware_join(df, frontier, [*keys, level, score, cost], "semi")


def _drop_dominated_points(points: DataFrame, cost: str) -> DataFrame:
    min_competing_cost = F.col("_rival_cost")
    return points.where(
        min_competing_cost.isNull() | (F.col(cost) < min_competing_cost)
    ).drop("_rival_cost")
