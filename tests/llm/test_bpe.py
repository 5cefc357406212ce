"""Tests that per-word BPE encoding and piecewise decoding match the tokenizer's output."""

import random
from hashlib import sha256

import pytest

from staylake.llm.bpe import (
    decode_documents,
    encode_documents,
    load_tokenizer,
    build_word_table,
)
from staylake.llm.queries import bpe_round_trip
from tests.llm.support import EDGE_CASE_ROWS, documents, prose, read_document_texts
from tests.support import (
    assert_same_rows,
    collect_rows,
    create_df,
    collect_sorted_tuples,
)

# Fragments that exercise pre-tokenization boundaries when concatenated.
FRAGMENTS = [
    *"aZé9.,!'  \n\t\r\u00a0\u2003\u0085\x1c\u0301İΣςß😀語\u0958",
    *("'s", "'LL", "...", "word", "<|endoftext|>", "<|startoftext|>", "<|endoftext"),
]


@pytest.mark.parametrize(
    ("name", "common_words"),
    [
        ("word_bpe_49k.json", 1 << 20),
        ("word_bpe_49k.json", 0),
        ("byte_bpe_50k.json", 200),
    ],
)
def test_token_ids_and_decoded_text_match_tokenizer(spark, name, common_words):
    tokenizer = load_tokenizer(name)
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(FRAGMENTS, k=25))) for i in range(400)]
    rows += [
        (500, prose(1, 60_000, vocabulary=40_000)),
        (501, "x" * 20_000),
        *EDGE_CASE_ROWS,
    ]

    expected = []
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append({"doc_id": doc_id, "ids": token_ids, "decoded": decoded})
    encoded_df = encode_documents(documents(spark, rows), tokenizer, True, common_words)
    assert_same_rows(collect_rows(encoded_df), expected)


def test_byte_level_encoding_round_trips_exactly(spark):
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    rows = [(1, "  Größe:\n\n3 m²  😀 "), (2, "")]
    encoded_df = encode_documents(documents(spark, rows), tokenizer)
    assert collect_sorted_tuples(decode_documents(encoded_df, tokenizer)) == rows


def test_decoding_skips_invalid_token_ids(spark):
    tokenizer = load_tokenizer()
    rows = [(1, [320, None, -4, 10**6, 49407]), (2, None), (None, [])]
    decoded_df = decode_documents(
        create_df(spark, "doc_id bigint, ids array<int>", rows), tokenizer
    )
    assert collect_sorted_tuples(decoded_df) == [
        (None, ""),
        (1, "a</w> <|endoftext|>"),
        (2, ""),
    ]


def test_each_distinct_word_is_encoded_once(spark):
    words_df = create_df(spark, "word string", [("a",), ("b",), ("a",)]).repartition(3)
    assert collect_sorted_tuples(build_word_table(words_df, load_tokenizer())) == [
        ("a", 2, [320]),
        ("b", 1, [321]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            encode_documents(documents(spark, []), load_tokenizer(), decode=True)
        )
        == []
    )


def test_report_has_token_count_and_hashes_for_every_document(spark, datasets):
    tokenizer, expected = load_tokenizer(), []
    for doc_id, text in sorted(read_document_texts(datasets["sample"]).items()):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        results = (
            " ".join(map(str, token_ids)),
            tokenizer.decode(token_ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(sha256(result.encode()).hexdigest() for result in results),
            )
        )
    assert collect_sorted_tuples(bpe_round_trip(spark, datasets["sample"])) == expected
