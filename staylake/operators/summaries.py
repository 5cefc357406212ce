"""Grouped aggregations with exact medians, at one or more grains."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.operators.ranking import with_running_totals

ALL = "All"


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_as: str,
    means: Mapping[str, Column | str] | None = None,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Compute per-group count, ``avg_<value_col>``, ``median_<value_col>``, extra means and totals.

    The median is exact and averages the two middle values for an even count. Spark's built-in
    ``median`` buffers a group's values in one task's memory, so this instead builds a histogram in
    one pass and locates the median using running totals. ``value_col`` must be non-null.
    """
    means = means or {}
    histogram = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("_rows"),
        *(F.sum(column).alias(f"_sum_{name}") for name, column in means.items()),
        *(F.count(column).alias(f"_count_{name}") for name, column in means.items()),
        *(F.sum(name).alias(name) for name in totals),
    )
    value = F.col(value_col).cast("double")
    twice_rows_before = 2 * F.col("_rows_before")
    group_size = F.col("_rows_total")
    lower_median = F.max(F.when(twice_rows_before < group_size, value))
    upper_median = F.max(F.when(twice_rows_before <= group_size, value))
    return (
        with_running_totals(histogram, keys, [value_col], ["_rows"])
        .groupBy(*keys)
        .agg(
            F.sum("_rows").alias(count_as),
            (F.sum(value * F.col("_rows")) / F.sum("_rows")).alias(f"avg_{value_col}"),
            ((lower_median + upper_median) / 2).alias(f"median_{value_col}"),
            *(
                F.try_divide(F.sum(f"_sum_{name}"), F.sum(f"_count_{name}")).alias(name)
                for name in means
            ),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in totals),
        )
    )


def at_grains(df: DataFrame, grains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Explode each row once per named ``grain``, setting rolled-up string dimensions to "All".

    This emulates grouping sets for multi-stage aggregations such as ``summarize``.
    """
    dimensions = dict.fromkeys(
        column for columns in grains.values() for column in columns
    )

    def roll_up(dimension: str) -> Column:
        matching_grains = [
            grain for grain, columns in grains.items() if dimension in columns
        ]
        return F.when(F.col("grain").isin(matching_grains), F.col(dimension)).otherwise(
            ALL
        )

    exploded = df.withColumn("grain", F.explode(F.lit(list(grains))))
    return exploded.withColumns(
        {dimension: roll_up(dimension) for dimension in dimensions}
    )
