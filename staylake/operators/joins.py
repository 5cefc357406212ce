"""A lookup join that handles skewed join keys and lookup tables of any size."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from staylake.operators.checkpoints import (
    materialize,
    materialize_and_measure,
    coalesce_checkpoint,
)
from staylake.session import max_broadcast_bytes, max_rows_per_task

# Salt at most this many of the most frequent keys, to bound the size of the broadcast key list.
# Any other key accounts for less than 1/10,000 of the rows and is joined unsalted.
MAX_SPLIT_KEYS = 10_000


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table ("inner", "left", "semi" or "anti").

    The lookup is materialized eagerly to estimate its size. A small lookup is broadcast to avoid
    shuffling ``df``. Otherwise both sides are shuffled, with hot keys salted. Spark's built-in skew
    handling is not reliable here because it skips joins whose input is an aggregate.
    Detecting hot keys takes an extra pass over ``df``, unless ``key_sizes`` provides an estimated
    ``count`` per key.

    Apart from the join keys, the two sides must not share column names.
    """
    lookup, lookup_bytes = materialize_and_measure(
        lookup, F.sum(_estimate_row_bytes(lookup))
    )
    lookup = coalesce_checkpoint(lookup)
    if (lookup_bytes or 0) <= max_broadcast_bytes(df.sparkSession):
        return _join(df, F.broadcast(lookup), join_keys, how, condition)
    key_sizes = df.groupBy(*join_keys).count() if key_sizes is None else key_sizes
    df, lookup = _salt_hot_keys(df, lookup, list(join_keys), key_sizes)
    return _join(df, lookup.hint("merge"), [*join_keys, "_slice"], how, condition).drop(
        "_slice"
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    variable_widths = (
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in df.schema
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        )
    )
    return sum(variable_widths, F.lit(8 * (len(df.columns) + 1)).cast("bigint"))


def _join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    predicates = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    if condition is not None:
        predicates.append(condition)
    joined = df.join(lookup.withColumnsRenamed(aliases), reduce(and_, predicates), how)
    return joined.drop(*aliases.values())


def _salt_hot_keys(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], key_sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Spread each hot key's rows across salt buckets and replicate its lookup rows per bucket."""
    required_buckets = F.ceil(F.col("count") / max_rows_per_task(df.sparkSession))
    hot_keys = materialize(
        key_sizes.select(*join_keys, required_buckets.alias("_slices"))
        .where(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"), *join_keys)
        .limit(MAX_SPLIT_KEYS)
    )

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.join(F.broadcast(hot_keys), join_keys, "left")
        return joined.select(*input_df.columns, salt.alias("_slice"))

    num_buckets = F.coalesce("_slices", F.lit(1))
    return (
        with_salt(df, F.pmod(_salt(df), num_buckets)),
        with_salt(lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )


def _salt(df: DataFrame) -> Column:
    """Return a hash-based salt, so that a retried task assigns its rows to the same buckets.

    The partition id is included to spread duplicate rows. Maps must be cast to string for hashing.
    """
    hash_cols = (
        F.col(name).cast("string") if "map<" in data_type else name
        for name, data_type in df.dtypes
    )
    return F.xxhash64(F.spark_partition_id(), *hash_cols)
