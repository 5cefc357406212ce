"""Skew-resistant lag over time-ordered rows, for keys with any number of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, keys: Sequence[str], period_col: str, order_col: str, value_col: str
) -> DataFrame:
    """Add ``previous_<value_col>``, the value from the preceding row with the same key.

    ``order_col`` must be unique per key, and ``period_col`` (e.g. its month) must be non-decreasing
    in that order. Each key and period is sorted separately, with the last row of the preceding
    non-empty period carried forward, so a hot key spreads over as many tasks as it has periods.
    """
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    carried_forward = (
        df.groupBy(*keys, period_col)
        .agg(
            F.max_by(value_col, order_col).alias(value_col),
            F.max(order_col).alias(order_col),
        )
        .withColumns({period_col: next_period, "_carried": F.lit(True)})
        .where(F.col(period_col).isNotNull())
    )
    previous_value = F.lag(value_col).over(
        Window.partitionBy(*keys, period_col).orderBy(order_col)
    )
    return (
        df.unionByName(carried_forward, allowMissingColumns=True)
        .withColumn(f"previous_{value_col}", previous_value)
        .where(F.col("_carried").isNull())
        .drop("_carried")
    )
