"""Detect values in the downloaded listing files that cannot be cast to their column type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.numbers import (
    INTEGER_TYPES,
    is_plain_decimal,
    parse_number,
    strip_currency_formatting,
)
from staylake.operators.profiling import DataQualityError
from staylake.plans.ingest.bronze import read_archive_listings
from staylake.plans.silver.cleaning import SOURCE_TYPES
from staylake.session import resolve_output_dir


def find_cast_failures(records: DataFrame, *id_cols: str) -> DataFrame:
    """Return one row per value that cannot be cast to its numeric type, with the ``reason``."""
    col_name = F.col("column_name")
    raw_value = F.col("raw_value")
    numeric_cols = [
        column for column, data_type in SOURCE_TYPES.items() if data_type != "string"
    ]
    reason = F.when(
        ~is_plain_decimal(
            F.when(col_name == "price", strip_currency_formatting(raw_value)).otherwise(
                raw_value
            )
        ),
        "not_a_number",
    )
    for integer_type in INTEGER_TYPES:
        integer_cols = [
            column for column in numeric_cols if SOURCE_TYPES[column] == integer_type
        ]
        out_of_range = (
            col_name.isin(integer_cols) & parse_number(raw_value, integer_type).isNull()
        )
        reason = reason.when(out_of_range, "out_of_range")
    return (
        records.unpivot(list(id_cols), numeric_cols, "column_name", "raw_value")
        .where(raw_value.isNotNull())
        .withColumn("reason", reason)
        .where(F.isnotnull("reason"))
    )


def require_castable(records: DataFrame) -> None:
    """Raise ``DataQualityError`` with the column and value if any cast fails."""
    if failure := find_cast_failures(records).first():
        raise DataQualityError(
            f"{failure.column_name} holds {failure.raw_value!r}: {failure.reason}"
        )


def archive_cast_failures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """List the values that violate the listing schema; in strict mode, raise on the first."""
    records = read_archive_listings(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    )
    if strict:
        require_castable(records)
    return (
        find_cast_failures(records, "url")
        .groupBy("column_name", "raw_value", "reason")
        .agg(F.count("*").alias("cells"), F.count_distinct("url").alias("files"))
    )
