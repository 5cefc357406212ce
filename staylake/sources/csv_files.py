"""Readers for plain or gzip-compressed snapshot CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.file_names import SNAPSHOT_TABLES, date_of_file

# Snapshot CSV dialect: header row, quotes escaped by doubling, multiline quoted fields, and
# whitespace trimmed outside quotes. With an explicit lineSep, a carriage return is trimmed as
# whitespace at the end of a record but preserved inside quotes.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": True,
    "ignoreTrailingWhiteSpace": True,
    "lineSep": "\n",
}


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, infer_types: bool = False
) -> DataFrame:
    """Read CSV files that share a header. Columns are strings unless a schema is given or inferred.

    Multiline CSV is not splittable, so parallelism depends on the number of files. Schema inference
    takes an extra pass over the data. A header mismatch fails the read, since values would
    otherwise end up in the wrong columns.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    return reader.csv(path, schema, inferSchema=infer_types, enforceSchema=False)


def read_csv_tables(
    spark: SparkSession, snapshot_dir: str, table_names: Sequence[str] = SNAPSHOT_TABLES
) -> dict[str, DataFrame]:
    """Read one snapshot's tables with inferred schemas, matching files by table name."""
    return {
        name: read_csv(spark, f"{snapshot_dir}/*{name}*.csv*", infer_types=True)
        for name in table_names
    }


def with_source_file(df: DataFrame) -> DataFrame:
    """Add the input file name as ``source_file`` and the ``snapshot_date`` parsed from it."""
    file_name = F.col("_metadata.file_name")
    return df.withColumns(
        {"source_file": file_name, "snapshot_date": date_of_file(file_name)}
    )


def read_cells(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Read mixed-schema files as ``source_file`` and the first ``num_columns`` string ``cells``."""
    column_names = [f"cell_{i}" for i in range(num_columns)]
    schema = ", ".join(f"{name} string" for name in column_names)
    df = spark.read.options(**CSV_OPTIONS).csv(path, schema, recursiveFileLookup=True)
    return with_source_file(df).select(
        "source_file", F.array(*column_names).alias("cells")
    )
