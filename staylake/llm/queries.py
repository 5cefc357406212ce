"""Queries that run the corpus operators with production parameters on a directory of tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.bpe import encode_documents, load_tokenizer
from staylake.llm.corpus import normalize_whitespace
from staylake.llm.embedding_dedup import cluster_embeddings
from staylake.llm.jaccard_join import cluster_near_duplicates
from staylake.llm.licences import fit_licence_model, scan_licences
from staylake.llm.line_dedup import delete_repeated_lines
from staylake.llm.mixing import MixPlan, plan_mix, count_sampled_words
from staylake.llm.substring_dedup import remove_repeated_passages
from staylake.llm.toxicity import ToxicityModel, fit_toxicity, score_documents
from staylake.sources.tables import read_raw


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report its token count and a digest of both results."""
    docs = read_raw(spark, data_dir, "documents")
    ids_as_text = F.replace(
        F.btrim(F.to_json("ids"), F.lit("[]")), F.lit(","), F.lit(" ")
    )
    return encode_documents(docs, load_tokenizer(), decode=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_as_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.9 and keep one per cluster."""
    return cluster_embeddings(read_raw(spark, data_dir, "embeddings"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; report word counts and a text digest."""
    return remove_repeated_passages(read_raw(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence notices in every document, by family."""
    docs = read_raw(spark, data_dir, "documents")
    return scan_licences(docs, fit_licence_model(docs))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.8 over five-word shingles; count edges."""
    return cluster_near_duplicates(read_raw(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, then individual lines, and return the remaining text."""
    n_removed = F.size("removed_lines").cast("bigint").alias("n_removed")
    return delete_repeated_lines(
        read_raw(spark, data_dir, "documents"), single_lines=True
    ).select("doc_id", "n_lines", n_removed, "text", "n_in_runs")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights, and report the sampled word count per document."""
    return count_sampled_words(
        plan_production_mix(read_raw(spark, data_dir, "documents"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    docs = read_raw(spark, data_dir, "documents")
    return score_documents(docs, fit_production_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with source weights cycling 3, 1, 2, a 150% word budget and at most two epochs."""
    return plan_mix(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def fit_production_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit on 80% of the labels, holding out the rest for evaluation."""
    return fit_toxicity(
        docs, read_raw(docs.sparkSession, data_dir, "labels").where(~_is_held_out())
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
