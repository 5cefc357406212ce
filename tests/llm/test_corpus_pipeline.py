"""Tests that each pipeline stage applies its transformation to the previous stage's output."""

import pyarrow.parquet as pq

import corpus_pipeline
from staylake.llm.bpe import load_tokenizer
from staylake.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support import create_df, collect_sorted_tuples


def run_corpus_pipeline(spark, data_dir, rows, labels) -> dict[str, list[dict]]:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    tables = {
        name: pq.read_table(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    assert [table.column_names for table in tables.values()][:-1] == [
        DOCUMENT_COLUMNS
    ] * 4
    assert len(collect_sorted_tuples(result_df)) == len(tables["bpe_encoding"])
    return {name: table.to_pylist() for name, table in tables.items()}


def test_drops_bad_documents_at_expected_stage_and_keeps_clean_ones(spark, tmp_path):
    # "zorp" is a synthetic toxic word.
    texts = {
        doc_id: prose(doc_id, 60) + " zorp" * (doc_id % 5 == 0) for doc_id in range(100)
    }
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(80)]
    footer = "Home\nAbout\nContact"
    texts |= {101: f"first\n{footer}", 102: f"second\n{footer}", 103: footer}
    texts |= {104: f"{texts[1]} again"}
    rows = [
        (doc_id, text, f"source {doc_id % 3}") for doc_id, text in texts.items()
    ] + EDGE_CASE_ROWS

    outputs = run_corpus_pipeline(spark, tmp_path, rows, labels)
    doc_ids = {
        name: {row["doc_id"] for row in stage_rows}
        for name, stage_rows in outputs.items()
    }
    assert {row[0] for row in rows} - doc_ids["toxicity"] == set(range(0, 100, 5))
    assert doc_ids["toxicity"] - doc_ids["line_dedup"] == {103}
    line_deduped = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in outputs["line_dedup"]
    }
    assert line_deduped[102] == ("second", 6)
    assert doc_ids["line_dedup"] - doc_ids["ngram_jaccard_join"] == {104, None}
    assert len(outputs["ngram_jaccard_join"]) == len(doc_ids["ngram_jaccard_join"])

    def count_words(stage: str) -> int:
        return sum(len((row["text"] or "").encode().split()) for row in outputs[stage])

    assert (
        abs(count_words("source_mixing") - 1.5 * count_words("ngram_jaccard_join")) <= 2
    )
    tokenizer = load_tokenizer()
    assert sorted(
        (row["doc_id"], row["ids"]) for row in outputs["bpe_encoding"]
    ) == sorted(
        (row["doc_id"], tokenizer.encode(row["text"]).ids)
        for row in outputs["source_mixing"]
    )


def test_empty_input_produces_empty_stage_outputs(spark, tmp_path):
    assert not any(run_corpus_pipeline(spark, tmp_path, [], []).values())
