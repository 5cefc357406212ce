"""Vectorised helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staylake.llm.corpus import WHITESPACE_CHARS

# Intermediate arrays are about 20 times the size of the text, so batches are processed in chunks.
CHUNK_BYTES = 1 << 19

IS_NON_WHITESPACE_BYTE = ~np.isin(np.arange(256), list(WHITESPACE_CHARS.encode()))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_ONE = 0xBF58476D1CE4E5B9
MIX_TWO = 0x94D049BB133111EB

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Lists(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def where(self, mask: np.ndarray) -> "Lists":
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per row. The terms must be aligned with ``values``."""
        totals = np.zeros((len(self.offsets) - 1, *terms.shape[1:]), terms.dtype)
        is_nonempty = self.sizes() > 0
        totals[is_nonempty] = np.add.reduceat(terms, self.offsets[:-1][is_nonempty])
        return totals

    def distinct(self) -> "Lists":
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Lists(values, self.offsets).where(is_first[:-1])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


class WordSpans(NamedTuple):
    """Words stored as byte ranges into ``data``; ``offsets`` groups them by source text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Lists:
        """Compute a 64-bit hash of each word, reading it in 8-byte lanes."""
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix_hash64(lanes[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        extra_lanes = (lengths[long_idx] - 1) // 8
        word_idx, lane_idx = explode_indices(extra_lanes)
        word_idx = long_idx[word_idx]
        byte_offsets = 8 * (lane_idx + 1)
        tail = lanes[self.starts[word_idx] + byte_offsets]
        tail &= LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        hashes[long_idx] += np.add.reduceat(
            mix_hash64(tail + mix_hash64(byte_offsets)),
            sizes_to_offsets(extra_lanes)[:-1],
        )
        return Lists(mix_hash64(hashes + lengths.view(np.uint64)), self.offsets)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def explode_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row sizes."""
    row_idx = np.repeat(np.arange(len(sizes)), sizes)
    return row_idx, np.arange(len(row_idx)) - sizes_to_offsets(sizes)[row_idx]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.view(np.uint64) + np.uint64(GOLDEN)
    for shift, multiplier in ((30, MIX_ONE), (27, MIX_TWO)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def row_ranges(sizes: pa.Array, budget: int = CHUNK_BYTES) -> Iterator[slice]:
    """Group rows into slices with a total size of about ``budget``, never splitting a row."""
    chunk_ids = sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // budget
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the texts in consecutive chunks of about ``CHUNK_BYTES``."""
    return (texts[row_slice] for row_slice in row_ranges(pc.binary_length(texts)))


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into consecutive chunks with about ``CHUNK_BYTES`` in the ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in row_ranges(pc.binary_length(batch["text"]))
        )


def split_words(
    texts: pa.Array, is_word_byte: np.ndarray = IS_NON_WHITESPACE_BYTE
) -> WordSpans:
    """Split each text into maximal runs of word bytes. Null text yields no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = np.frombuffer(b" ".join([*encoded, b" " * 8]), np.uint8)
    boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = sizes_to_offsets([len(text) + 1 for text in encoded])
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_starts))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` hashes by repeatedly doubling the width."""
    windows, width = hashes, 1
    for bit in f"{window_size:b}"[1:]:
        windows = (
            windows[:-width] * np.uint64(pow(GOLDEN, width, 2**64)) + windows[width:]
        )
        width *= 2
        if bit == "1":
            windows = windows[:-1] * np.uint64(GOLDEN) + hashes[width:]
            width += 1
    return mix_hash64(windows).view(np.int64)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Lists:
    """Return the sorted, distinct word shingle hashes of each text after ASCII lowercasing.

    A text shorter than ``shingle_words`` yields one shingle, and a text without words yields none.
    """
    word_hashes = split_words(pc.ascii_lower(texts)).hashes()
    sizes = word_hashes.sizes()
    pad = shingle_words - 1
    padded = np.zeros(len(word_hashes.values) + pad * len(sizes), np.uint64)
    padded[np.arange(len(word_hashes.values)) + pad * word_hashes.rows()] = (
        word_hashes.values
    )
    shingle_counts = np.maximum(sizes - pad, np.minimum(sizes, 1))
    row, position = explode_indices(shingle_counts)
    shingles = rolling_hashes(padded, shingle_words)[
        word_hashes.offsets[row] + pad * row + position
    ]
    return Lists(shingles, sizes_to_offsets(shingle_counts)).distinct()
