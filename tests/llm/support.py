"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc variant id size words ids runs others score start end band block anchor shingles "
    "vector digest findings sketch offset weight copy a.b"
).split()

# Nulls, blank and very short texts, a duplicate row, an ID with two texts, and extreme IDs.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f"),
    (903, "lone"),
    (904, "twice the same row"),
    (904, "twice the same row"),
    (905, "one id"),
    (905, "one id with a second, longer text"),
    (None, "no id at all"),
    (None, None),
    (-(2**63), "größer\u00a0als 😀 \x00"),
    (2**63 - 2, "the last but one"),
]


def generate_random_words(
    seed: int, num_words: int, vocabulary: int = 5000
) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(generate_random_words(seed, num_words, vocabulary))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with conflicting columns from (id, text[, source]) rows."""
    df = create_df(
        spark,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        (
            (
                doc_id,
                text,
                None,
                source[0] if source else None,
                None if text is None else len(text),
            )
            for doc_id, text, *source in rows
        ),
    )
    return with_conflicting_columns(df.repartition(3))


def read_document_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Arrow", "Pandas"))
