"""Top-N, deduplication and ranking operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.checkpoints import materialize, materialize_and_count
from staylake.operators.joins import skew_aware_join
from staylake.session import max_rows_per_task

# Each band spans a factor of about 1.001, so a group has a few thousand bands.
BANDS_PER_LOG_UNIT = 1024


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``position``.

    Spark applies the group limit within each task before the shuffle, so a skewed group only
    shuffles a few rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1).drop("position")


def latest_row_per_group(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``recency_cols`` values."""
    return first_row_per_group(df, keys, [F.desc(column) for column in recency_cols])


def with_running_totals(
    histogram: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add the exclusive running sum ``<weight>_before`` and the group total ``<weight>_total``.

    Used to compute exact ranks, medians and distribution distances. The histogram must have one
    row per group and sort value, non-null keys and a numeric first ``order_by`` column.
    If it is too large for one task, it is binned into log-scale bands on that column. Each band is
    summed independently, and only the band totals are combined across a group.
    """
    histogram, row_count = materialize_and_count(histogram)
    if row_count <= max_rows_per_task(histogram.sparkSession):
        return histogram.withColumns(_running_totals(keys, order_by, weight_cols))

    value = F.col(order_by[0]).cast("double")
    band = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BANDS_PER_LOG_UNIT)
    banded = histogram.withColumn("_band", band)
    band_keys = [*keys, "_band"]
    band_weight_cols = [f"_band_{weight}" for weight in weight_cols]
    band_totals = (
        banded.groupBy(*band_keys)
        .agg(*(F.sum(weight).alias(f"_band_{weight}") for weight in weight_cols))
        .withColumns(_running_totals(keys, ["_band"], band_weight_cols))
    )
    within_band_totals = banded.withColumns(
        _running_totals(band_keys, order_by, weight_cols)
    )
    total_cols = []
    for weight in weight_cols:
        running_sum = F.col(f"_band_{weight}_before") + F.col(f"{weight}_before")
        total_cols.append(running_sum.alias(f"{weight}_before"))
        total_cols.append(F.col(f"_band_{weight}_total").alias(f"{weight}_total"))
    return skew_aware_join(within_band_totals, band_totals, band_keys).select(
        *histogram.columns, *total_cols
    )


def _running_totals(
    keys: Sequence[str], order_by: Sequence[str], weight_cols: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for weight in weight_cols:
        totals[f"{weight}_before"] = F.coalesce(
            F.sum(weight).over(preceding_window), F.lit(0)
        )
        totals[f"{weight}_total"] = F.sum(weight).over(full_window)
    return totals


def compute_rank_counts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Count the rows ``below``, ``equal`` to and ``above`` each distinct sort value per group."""
    histogram = df.groupBy(*keys, *order_by).agg(F.count("*").alias("equal"))
    below = F.col("equal_before")
    return with_running_totals(histogram, keys, order_by, ["equal"]).select(
        *keys,
        *order_by,
        below.alias("below"),
        "equal",
        (F.col("equal_total") - below - F.col("equal")).alias("above"),
    )


def with_rank(df: DataFrame, order_by: Sequence[str], rank_col: str) -> DataFrame:
    """Add a global rank by ``order_by`` descending; ties share a rank."""
    df = materialize(df)
    ranks = compute_rank_counts(df, [], order_by).select(
        *order_by, (F.col("above") + 1).alias(rank_col)
    )
    return skew_aware_join(df, ranks, order_by)
