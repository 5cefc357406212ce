"""Data quality checks and profiling for any DataFrame."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from staylake.functions.dates import day_bitmask, month_start


class DataQualityError(ValueError):
    """Raised when a table fails a blocking data quality check."""


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``DataQualityError`` listing every missing column."""
    existing_cols = set(df.columns)
    if missing_cols := [name for name in required_cols if name not in existing_cols]:
        raise DataQualityError(
            f"Required columns are missing: {', '.join(missing_cols)}"
        )
    return df


def require_primary_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return ``df``, or raise ``DataQualityError`` with a key that is duplicated or has a null."""
    has_null = F.array_contains(F.array(*map(F.isnull, key_cols)), True)
    if dict(df.dtypes).get(key_cols[-1]) == "date" and _is_valid_daily_key(
        df, key_cols, has_null
    ):
        return df
    violation = (
        df.groupBy(*key_cols).count().where((F.col("count") > 1) | has_null).first()
    )
    if violation:
        raise DataQualityError(f"Not a key: {violation.asDict()}")
    return df


def _is_valid_daily_key(
    df: DataFrame, key_cols: Sequence[str], has_null: Column
) -> bool:
    """Validate a primary key that ends in a date, shuffling a row per month instead of per day."""
    *other_cols, date_col = key_cols
    distinct_days = F.bit_count(
        F.bit_or(F.when(has_null, 0).otherwise(day_bitmask(date_col)))
    )
    monthly_checks = df.groupBy(*other_cols, month_start(date_col)).agg(
        (F.count("*") > distinct_days).alias("_flawed")
    )
    return monthly_checks.where("_flawed").isEmpty()


def require_one_match(
    facts: DataFrame, dimension: DataFrame, join_keys: list[str]
) -> None:
    """Raise with the offending key unless each null-free fact key has exactly one dimension row."""
    fact_keys = facts.select(*join_keys).dropna().distinct()
    unique_dim_keys = dimension.groupBy(*join_keys).count().where(F.col("count") == 1)
    if violation := fact_keys.join(unique_dim_keys, join_keys, "anti").first():
        raise DataQualityError(f"No single dimension row for {violation.asDict()}")


def stage_counts(
    df: DataFrame, group_cols: Sequence[str], stages: Mapping[str, Column]
) -> DataFrame:
    """Count the rows kept and dropped by each successive filter, per group, in a single pass."""
    cumulative_filters = accumulate(stages.values(), and_)
    kept_counts = [F.col("_kept")[i] for i in range(len(stages))]
    stage_stats = (
        F.struct(
            F.lit(i).alias("stage_number"),
            F.lit(stage).alias("stage"),
            after.alias("rows_kept"),
            (before - after).alias("rows_dropped"),
        )
        for i, (stage, before, after) in enumerate(
            zip(stages, [kept_counts[0], *kept_counts], kept_counts), 1
        )
    )
    return (
        df.groupBy(*group_cols)
        .agg(F.array(*map(F.count_if, cumulative_filters)).alias("_kept"))
        .select(*group_cols, F.inline(F.array(*stage_stats)))
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's type, row count, null count, exact distinct count and max string length.

    Columns of the same type are unpivoted together, so values are counted without casting and each
    source column is scanned once. Distinct counts are null for arrays, maps and structs.
    """
    names_by_type = defaultdict(list)
    for field in df.schema:
        names_by_type[field.dataType].append(field.name)

    profiles = []
    for data_type, names in names_by_type.items():
        is_atomic = isinstance(data_type, AtomicType)
        is_string = isinstance(data_type, StringType)
        unpivoted = df.select(*names).unpivot([], names, "column_name", "value")
        if not is_atomic:
            unpivoted = unpivoted.withColumn(
                "value", F.when(F.col("value").isNotNull(), True)
            )
        profiles.append(
            unpivoted.groupBy("column_name", "value")
            .count()
            .select(
                "column_name",
                "count",
                F.col("value").isNotNull().alias("filled"),
                (F.length("value") if is_string else F.lit(None).cast("int")).alias(
                    "length"
                ),
            )
        )

    column_stats = (
        reduce(DataFrame.union, profiles)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(~F.col("filled"), F.col("count"))).alias("null_count"),
            F.count_if("filled").alias("distinct_count"),
            F.max("length").alias("max_length"),
        )
    )
    return (
        column_types(df)
        .join(column_stats, "column_name", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .withColumn(
            "distinct_count", F.when(F.col("is_atomic"), F.col("distinct_count"))
        )
        .drop("is_atomic")
    )


def column_types(df: DataFrame) -> DataFrame:
    """Return the schema as rows of ``column_name``, ``data_type`` and ``is_atomic``."""
    fields = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(isinstance(field.dataType, AtomicType)).alias("is_atomic"),
        )
        for field in df.schema
    )
    return df.sparkSession.tvf.inline(F.array(*fields))


def orphan_counts(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return one row counting the child rows whose foreign key is null or has no matching parent.

    Each input must have a single column. Both are reduced to distinct keys before the join.
    """
    children = child_keys.toDF("key").groupBy("key").count()
    parents = parent_keys.toDF("key").distinct().withColumn("found", F.lit(True))
    is_orphan = F.col("key").isNotNull() & F.col("found").isNull()

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return children.join(parents, "key", "left").agg(
        count_rows_where(F.lit(True)).alias("child_rows"),
        count_rows_where(F.col("key").isNull()).alias("null_rows"),
        count_rows_where(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )
