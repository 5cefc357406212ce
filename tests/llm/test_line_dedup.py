"""Test winnowing-based line deduplication against a brute-force reference."""

import pytest

from corpus_pipeline import remove_repeated_lines
from staylake.llm.line_dedup import delete_repeated_lines
from staylake.llm.queries import line_dedup
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_words,
    prose,
    read_document_texts,
)
from tests.support import assert_same_rows, collect_rows, collect_sorted_tuples


def brute_force_line_dedup(texts: dict[int, str], min_run: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank_indices) - min_run + 1):
            run_indices = non_blank_indices[start : start + min_run]
            run = tuple(lines[i].strip() for i in run_indices)
            if run in seen:
                removed_indices.update(run_indices)
            seen.add(run)
        for prev_index, next_index in zip(non_blank_indices, non_blank_indices[1:]):
            if {prev_index, next_index} <= removed_indices:
                removed_indices.update(range(prev_index, next_index))
        results.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
            )
        )
    return results


@pytest.mark.parametrize(("min_run", "vocabulary"), [(1, 900), (2, 30), (3, 9), (7, 3)])
def test_overlapping_duplicates_match_brute_force(spark, min_run, vocabulary):
    texts = {
        doc_id: "\n".join(generate_random_words(doc_id, doc_id, vocabulary)).replace(
            "w0", " "
        )
        for doc_id in range(60)
    }
    cleaned = delete_repeated_lines(documents(spark, texts.items()), min_run)
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == brute_force_line_dedup(
        texts, min_run
    )


def test_removes_expected_lines_from_small_corpus(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "a\nb\nnew\nc\nd"),
        (3, "top\n\n  b\r\n\nc\nd\n\nend"),
        (4, "x\ny\nz\nx\ny\nz"),
        (None, "a\nb\nc"),
    ]
    cleaned = delete_repeated_lines(documents(spark, rows))
    assert collect_sorted_tuples(
        cleaned, "doc_id", "text", "n_lines", "removed_lines"
    ) == [
        (None, "", 3, [0, 1, 2]),
        (1, "a\nb\nc\nd", 4, []),
        (2, "a\nb\nnew\nc\nd", 5, []),
        (3, "top\n\n\nend", 8, [2, 3, 4, 5]),
        (4, "x\ny\nz", 6, [3, 4, 5]),
    ]


@pytest.mark.parametrize("vocabulary", [9, 900])
def test_removes_duplicate_single_lines_after_runs(spark, vocabulary):
    texts = {
        doc_id: "\n".join(generate_random_words(doc_id, doc_id, vocabulary)).replace(
            "w0", " "
        )
        for doc_id in range(60)
    }
    cleaned = delete_repeated_lines(documents(spark, texts.items()), single_lines=True)
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == brute_force_line_dedup(
        texts, 1
    )


def test_report_distinguishes_duplicate_runs_from_single_lines(spark, tmp_path):
    rows = [(1, "a\nb\nc\nd"), (2, "b\nc\n\nd\nnew\na"), (3, "d\nc\nb"), (4, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = line_dedup(spark, str(tmp_path))
    assert collect_sorted_tuples(
        report, "doc_id", "text", "n_removed", "n_in_runs"
    ) == [
        (1, "a\nb\nc\nd", 0, 0),
        (2, "new", 5, 3),
        (3, "", 3, 0),
        (4, None, 0, 0),
    ]


def test_removes_very_long_duplicate_run_entirely(spark):
    long_text = "\n".join(map(str, range(50_000)))
    cleaned = delete_repeated_lines(
        documents(spark, [(1, long_text), (2, f"{long_text}\nafterword")])
    )
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == [
        (1, long_text),
        (2, "afterword"),
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "a\nb\nc"), (1, "a\nb\nc")])
    cleaned = delete_repeated_lines(docs).select("doc_id", "text", "others.*")
    assert_same_rows(collect_rows(cleaned), collect_rows(docs))


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(delete_repeated_lines(documents(spark, [])), "doc_id")
        == []
    )


def test_line_dedup_matches_brute_force_on_sample_dataset(spark, datasets):
    cleaned = line_dedup(spark, datasets["sample"])
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == brute_force_line_dedup(
        read_document_texts(datasets["sample"]), 1
    )


def test_run_dedup_matches_brute_force_on_sample_dataset(spark, datasets):
    texts = read_document_texts(datasets["sample"])
    cleaned = delete_repeated_lines(documents(spark, texts.items()))
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == brute_force_line_dedup(
        texts, 3
    )


def test_report_and_pipeline_stage_remove_duplicates_of_any_length(spark, tmp_path):
    # Synthetic test data.
    paragraph = prose(1, 60)
    footer = "Sign up for our newsletter"
    rows = [
        (1, f"{paragraph}\n{footer}\nShare"),
        (2, f"above\n{footer}\nbetween\nShare\nbelow"),
        (3, paragraph),
        (4, f"{paragraph}\n{footer}\nnew"),
        (5, "echo\n echo"),
    ]
    expected = [rows[0], (2, "above\nbetween\nbelow"), (3, ""), (4, "new"), (5, "echo")]
    docs = documents(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_sorted_tuples(line_dedup(spark, str(tmp_path)), "doc_id", "text")
        == expected
    )
    stage_output = remove_repeated_lines(spark, docs, str(tmp_path))
    assert collect_sorted_tuples(stage_output, "doc_id", "text") == [
        row for row in expected if row[1]
    ]
