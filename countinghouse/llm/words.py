"""Word splitting and shingling. A word is a sequence of characters other than ASCII whitespace."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from countinghouse.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    flatten_bytes,
    from_bytes,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


class Words:
    """Word boundaries for a batch of texts.

    `starts` and `ends` hold each word's byte range in `data`. `bounds` holds each text's offsets into those arrays.
    """

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = flatten_bytes(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        self.bounds = np.searchsorted(self.starts, text_offsets)

    def eight_bytes(self, positions: np.ndarray) -> np.ndarray:
        """Read a little-endian uint64 from `data` at each of the given byte positions."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=1)[positions]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        chunk_offsets = sizes_to_offsets((self.ends - self.starts + 7) >> 3)
        word_indices = offsets_to_row_indices(chunk_offsets)
        positions = (self.starts - 8 * chunk_offsets[:-1])[
            word_indices
        ] + 8 * np.arange(len(word_indices))
        remaining = (self.ends[word_indices] - positions).view(np.uint64)
        chunks = self.eight_bytes(positions) << (64 - 8 * np.minimum(remaining, 8))
        return row_sums(mix64(mix64(chunks) + remaining * GOLDEN_GAMMA), chunk_offsets)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by `mask` with single spaces, returning one string per text."""
        segment_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        selected = from_bytes(self.data, segment_offsets, pa.string()).take(
            2 * np.flatnonzero(mask)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                sizes_to_offsets(row_sums(mask, self.bounds)), selected
            ),
            " ",
        )


def window_hashes(
    word_hashes: np.ndarray, width: int, multiplier: np.uint64 = GOLDEN_GAMMA
) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` word hashes.

    Each odd `multiplier` gives a different hash function.
    """
    hashes, current_width = word_hashes, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * multiplier
        combined ^= combined >> 29
        combined *= multiplier
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and per-text offsets of all `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    pad_positions = np.repeat(words.bounds[1:], np.maximum(width - word_counts, 0))
    text_starts = sizes_to_offsets(np.maximum(word_counts, width))[:-1]
    hashes = window_hashes(np.insert(words.hashes(), pad_positions, 0), width)
    return mix64(hashes[concat_ranges(text_starts, shingle_counts)]), sizes_to_offsets(
        shingle_counts
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets from `shingles`, deduplicated within each text."""
    hashes, offsets = shingles(texts, width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], sizes_to_offsets(row_sums(is_first[:-1], offsets))
