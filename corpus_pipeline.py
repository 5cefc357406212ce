"""Turn raw documents into a tokenized training mix.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the previous stage's output. All but the last return the ``documents`` schema and
drop any extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.llm.bpe import encode_documents, load_tokenizer
from staylake.llm.corpus import DOCUMENT_COLUMNS, WORD_PATTERN
from staylake.llm.jaccard_join import cluster_near_duplicates
from staylake.llm.line_dedup import delete_repeated_lines
from staylake.llm.mixing import apply_mix
from staylake.llm.queries import plan_production_mix, fit_production_toxicity_model
from staylake.llm.toxicity import drop_toxic
from staylake.session import build_session, resolve_output_dir
from staylake.sources.tables import read_raw


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a model trained on ``labels``. Null text is scored as empty."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_toxic(docs, fit_production_toxicity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words.

    Documents with no removed lines pass through unchanged, even if their text is null or empty.
    """
    has_removed_lines = F.size("removed_lines") > 0
    n_chars = F.when(has_removed_lines, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    return (
        delete_repeated_lines(docs.select(*DOCUMENT_COLUMNS), single_lines=True)
        .where(~has_removed_lines | F.col("text").rlike(WORD_PATTERN))
        .select(
            "doc_id", "text", "others.lang", "others.source", n_chars.alias("n_chars")
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Texts without words form singleton clusters. Keeps one row per id and drops null ids.
    """
    kept_ids = (
        cluster_near_duplicates(docs, count_links=False).where("kept").select("doc_id")
    )
    longest_first = Window.partitionBy("doc_id").orderBy(
        F.desc(F.octet_length("text")), "text"
    )
    return (
        docs.select(*DOCUMENT_COLUMNS)
        .join(kept_ids.hint("merge"), "doc_id", "semi")
        .withColumn("copy", F.row_number().over(longest_first))
        .where(F.col("copy") == 1)
        .drop("copy")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source meets its target word count.

    Upsampled copies keep their id. Texts without words contribute nothing and are dropped.
    """
    return apply_mix(docs, plan_production_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` for every row. Null text yields no tokens."""
    encoded = encode_documents(docs, load_tokenizer())
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids"
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing a new Parquet table per stage."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_raw(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the table of each stage")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir, options.output_dir)
