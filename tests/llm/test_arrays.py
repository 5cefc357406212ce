"""Tests that the vectorised array operations match pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylake.llm.arrays import row_ranges, rolling_hashes, shingle_sets, split_words

text_lists = st.lists(
    st.none() | st.text("abAB \n\té\x00\u00a0", max_size=40), max_size=8
)


@given(text_lists)
@settings(deadline=None, database=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = split_words(pa.array(texts, pa.string())).hashes()
    word_lists = [(text or "").encode().split() for text in texts]
    assert hashes.sizes().tolist() == [len(words) for words in word_lists]
    pairs = set(zip(sum(word_lists, []), hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


@given(text_lists, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_shingle_set_sizes_and_overlaps_match_reference(texts, shingle_size):
    def reference_shingles(text: str | None) -> set[tuple]:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    hashed_shingles = (
        shingle_sets(pa.array(texts, pa.string()), shingle_size).to_arrow().to_pylist()
    )
    for text, hashes in zip(texts, hashed_shingles):
        assert len(hashes) == len(reference_shingles(text))
        assert len(set(hashes) & set(hashed_shingles[0])) == len(
            reference_shingles(text) & reference_shingles(texts[0])
        )


@pytest.mark.parametrize("length", [1, 2, 5, 17, 50])
def test_rolling_hash_depends_on_exactly_the_values_in_its_window(length):
    values = np.arange(200, dtype=np.uint64)
    modified = values.copy()
    modified[100] = 7
    changed_indices = np.flatnonzero(
        rolling_hashes(values, length) != rolling_hashes(modified, length)
    )
    assert changed_indices.tolist() == list(range(101 - length, 101))
    assert len(rolling_hashes(values[: length - 1], length)) == 0


def test_row_ranges_cover_all_rows_and_split_after_oversized_row():
    ranges = row_ranges(pa.array([4, None, 5, 30, 1, 1]), budget=10)
    assert [(row_range.start, row_range.stop) for row_range in ranges] == [
        (0, 4),
        (4, 5),
        (5, 6),
    ]
