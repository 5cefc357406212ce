"""Test that scanning flat token files for separators recovers document boundaries."""

import numpy as np
import pytest

from staylake.llm.token_counts import count_tokens
from tests.support import collect_sorted_tuples

SEPARATOR_TOKEN_ID = 50256
COLUMNS = ("document", "start", "n_tokens", "terminated")


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 10**6)]
)
def test_reassembles_documents_across_blocks_and_bands(
    any_size, tmp_path, dtype, block_tokens
):
    lengths = [0, 6, 0, 0, 7, 2500, 1, 13, 0]
    token_ids = np.concatenate(
        [[*range(length), SEPARATOR_TOKEN_ID] for length in lengths]
    )
    token_ids.astype(dtype).tofile(tmp_path / "tokens.bin")
    start_offsets = np.cumsum([0, *lengths[:-1]]) + np.arange(len(lengths))

    token_counts = count_tokens(
        any_size, str(tmp_path), SEPARATOR_TOKEN_ID, dtype, block_tokens
    )
    assert collect_sorted_tuples(token_counts, *COLUMNS) == [
        (i, start, length, True)
        for i, (start, length) in enumerate(zip(start_offsets, lengths))
    ]


def test_scans_files_independently_including_empty_and_truncated_files(spark, tmp_path):
    (tmp_path / "empty.bin").touch()
    np.array([1, SEPARATOR_TOKEN_ID, 2, 3], "<u2").tofile(tmp_path / "a 100% open.bin")
    (tmp_path / "cut.bin").write_bytes(
        np.array([4, 5, 6, SEPARATOR_TOKEN_ID], "<u2").tobytes() + b"\x07"
    )
    token_counts = count_tokens(
        spark, str(tmp_path), SEPARATOR_TOKEN_ID, block_tokens=2
    )
    assert collect_sorted_tuples(token_counts, *COLUMNS) == [
        (0, 0, 1, True),
        (0, 0, 3, True),
        (1, 2, 2, False),
    ]


def test_ignores_separator_bytes_spanning_two_tokens(spark, tmp_path):
    (tmp_path / "tokens.bin").write_bytes(
        b"\x00" + SEPARATOR_TOKEN_ID.to_bytes(2, "little") + b"\x00"
    )
    assert collect_sorted_tuples(
        count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID), *COLUMNS
    ) == [(0, 0, 2, False)]


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert (
        collect_sorted_tuples(count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID))
        == []
    )
