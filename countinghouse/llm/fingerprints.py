"""Compact one-permutation MinHash fingerprints for estimating text similarity.

Each shingle is hashed once and assigned to one of `bins`, each of which keeps its minimum hash (Li, Owen and Zhang,
NIPS 2012). Optimal densification fills each empty bin from the first non-empty bin in its own random probe
sequence (Shrivastava, ICML 2017). Only the lowest bits of each bin are stored (Li and König, WWW 2010).
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from countinghouse.llm.arrays import (
    sizes_to_offsets,
    from_bytes,
    generate_odd_constants,
    offsets_to_row_indices,
    mix64,
    apply_text_udf,
)
from countinghouse.llm.words import shingles

_EMPTY_BIN = np.iinfo(np.uint64).max


def minhash_fingerprint(
    text: Column | str, *, shingle_words: int = 5, bins: int = 256, bits: int = 4
) -> Column:
    """Compute a deterministic MinHash fingerprint of a text's word shingles, as `bins * bits / 8` bytes.

    Texts are never truncated. A text with fewer than `shingle_words` words forms a single shingle, and a null or
    wordless text gets an empty fingerprint. The expression does not depend on any other column or row.
    """
    _validate_layout(bins, bits)

    def make_sketcher():
        probe_order = np.argsort(
            generate_odd_constants(bins * bins).reshape(bins, bins), axis=1
        )
        return lambda texts: _build_sketches(
            *shingles(texts, shingle_words), probe_order, bits
        )

    return apply_text_udf(make_sketcher, "binary", text)


def estimate_jaccard(
    first: Column | str, second: Column | str, *, bins: int = 256, bits: int = 4
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints.

    The estimate is corrected for random collisions in the lowest bits. Two empty fingerprints score 1, and an empty
    one scores 0 against any other. Returns null if either input is null.
    """
    _validate_layout(bins, bits)
    first, second = (
        F.col(value) if isinstance(value, str) else value for value in (first, second)
    )
    low_bit_mask = sum(1 << shift for shift in range(0, 32, bits))

    def xor_words_at(pos: Column) -> Column:
        left, right = (
            F.conv(F.hex(value.substr(pos, F.lit(4))), 16, 10).cast("long")
            for value in (first, second)
        )
        return left.bitwiseXOR(right)

    def add_differing_bins(total: Column, word: Column) -> Column:
        any_bit = reduce(
            lambda acc, shift: acc.bitwiseOR(F.shiftright(word, shift)),
            range(1, bits),
            word,
        )
        return total + F.bit_count(any_bit.bitwiseAND(low_bit_mask))

    xor_words = F.transform(
        F.sequence(F.lit(1), F.lit(bins * bits // 8), F.lit(4)), xor_words_at
    )
    estimate = 1 - F.aggregate(xor_words, F.lit(0), add_differing_bins) / (
        bins * (1 - 0.5**bits)
    )
    both_non_empty = (F.length(first) > 0) & (F.length(second) > 0)
    return F.when(both_non_empty, F.greatest(estimate, F.lit(0.0))).otherwise(
        (first == second).cast("double")
    )


def _validate_layout(bins: int, bits: int) -> None:
    if bits not in (1, 2, 4, 8) or bins < 1 or bins * bits % 32:
        raise ValueError(
            f"bins of 1, 2, 4 or 8 bits must fill whole 32-bit words, which {bins} of {bits} do not"
        )


def _build_sketches(
    hashes: np.ndarray, offsets: np.ndarray, probe_order: np.ndarray, bits: int
) -> pa.Array:
    bins = len(probe_order)
    has_words = np.diff(offsets) > 0
    min_hashes = np.full((len(has_words), bins), _EMPTY_BIN)
    np.minimum.at(
        min_hashes.ravel(),
        offsets_to_row_indices(offsets) * bins
        + ((hashes >> 32) * bins >> 32).view(np.int64),
        hashes,
    )
    # Rehash per bin so that random collisions stay independent across bins densified from the same value.
    values = mix64(
        _densify(min_hashes[has_words], probe_order) + generate_odd_constants(bins)
    ).astype(np.uint8)
    packed = np.packbits(np.unpackbits(values.reshape(-1, 1), axis=1)[:, -bits:])
    return from_bytes(
        packed, sizes_to_offsets(has_words * (bins * bits // 8)), pa.binary()
    )


def _densify(min_hashes: np.ndarray, probe_order: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its `probe_order`, doubling the probes on each pass."""
    is_filled = min_hashes != _EMPTY_BIN
    rows, empty_bins = np.nonzero(~is_filled)
    num_probed = 0
    while len(rows):
        probe_bins = probe_order[empty_bins, num_probed : 2 * num_probed + 1]
        hits = is_filled[rows[:, None], probe_bins]
        found = hits.any(axis=1)
        source_bins = probe_bins[found, hits[found].argmax(axis=1)]
        min_hashes[rows[found], empty_bins[found]] = min_hashes[
            rows[found], source_bins
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
        num_probed = 2 * num_probed + 1
    return min_hashes
