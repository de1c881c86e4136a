"""Binary text classification by comparing how well windows compress with each class's Zstandard dictionary.

Raw text is a poor input when only one word in fifty is discriminative, because accidental substring matches dominate.
Texts are therefore encoded as terms, with an 8-byte code for each word and each of its stems, so a match is
always a whole term. Each dictionary is trained on the discriminative terms of its class.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from countinghouse.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    from_bytes,
    concat_ranges,
    row_sums,
    mix64,
)
from countinghouse.llm.words import Words

# Stem lengths in bytes. A stem is a proper prefix of a word, encoded differently from an identical whole word.
SHORTEST_STEM, LONGEST_STEM = 4, 8
WINDOW_TERMS = 96
DICTIONARY_BYTES = 64 << 10
# A term is discriminative only if it is at least this many times as frequent in one class as in the other.
MIN_RATE_RATIO = 10
# Padding keeps each window compressible. Zstandard would otherwise store it raw and hide a small saving.
# The padding value differs from the zeros that separate texts in a dictionary, so it matches neither dictionary.
_BLANK = np.iinfo(np.uint64).max
_PADDING_TERMS = 8
_ASCII_LETTERS = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return terms (each word's stems, then the word) and per-text offsets. Words are lower-cased letters and marks."""
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " ")
    )
    words = Words(
        from_bytes(
            np.frombuffer(data.tobytes().translate(_ASCII_LETTERS), np.uint8),
            offsets,
            pa.string(),
        )
    )
    counts = (
        np.clip(words.ends - words.starts, SHORTEST_STEM, LONGEST_STEM + 1)
        - SHORTEST_STEM
        + 1
    )
    stem_bytes = np.minimum(
        concat_ranges(np.full_like(counts, SHORTEST_STEM), counts), LONGEST_STEM
    ).view(np.uint64)
    terms = mix64(
        np.repeat(words.eight_bytes(words.starts), counts) << (64 - 8 * stem_bytes)
    )
    word_offsets = sizes_to_offsets(counts)
    terms[word_offsets[1:] - 1] = words.hashes()
    return terms, word_offsets[words.bounds]


def select_discriminative_terms(
    positive_sets: list[np.ndarray], negative_sets: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return terms far more frequent in positive than negative sets, and their log-likelihood ratios, highest first."""
    empty = np.empty(0, np.uint64)
    terms, pos_counts = np.unique(
        np.concatenate([empty, *positive_sets]), return_counts=True
    )
    neg_terms = np.sort(np.concatenate([empty, *negative_sets]))
    neg_counts = np.searchsorted(neg_terms, terms, "right") - np.searchsorted(
        neg_terms, terms
    )
    pos_prior = (pos_counts.sum() + 1) / (pos_counts.sum() + len(neg_terms) + 2)
    is_discriminative = (pos_counts > 1) & (
        pos_counts * (1 - pos_prior) >= MIN_RATE_RATIO * neg_counts * pos_prior
    )
    pos_counts = pos_counts[is_discriminative]
    neg_counts = neg_counts[is_discriminative]
    llr = pos_counts * np.log(pos_counts / (pos_counts + neg_counts) / pos_prior)
    llr += neg_counts * np.log(
        np.maximum(neg_counts, 1) / (pos_counts + neg_counts) / (1 - pos_prior)
    )
    sort_order = np.argsort(-llr, kind="stable")
    return terms[is_discriminative][sort_order], llr[sort_order]


def train_dictionary(term_sets: list[np.ndarray], vocabulary: np.ndarray) -> bytes:
    """Train a Zstandard dictionary on each text's `vocabulary` terms, falling back to the raw terms if too few."""
    all_terms = pa.chunked_array(term_sets, pa.uint64())
    in_vocabulary = pc.is_in(all_terms, pa.array(vocabulary)).to_numpy()
    counts = row_sums(
        in_vocabulary, sizes_to_offsets([len(terms) for terms in term_sets])
    )
    terms_per_text = np.split(
        all_terms.filter(in_vocabulary).to_numpy(), np.cumsum(counts)
    )
    samples = [terms.tobytes() + bytes(8) for terms in terms_per_text if len(terms)]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=16, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        return bytes(8) + vocabulary.tobytes() + bytes(8)


@dataclass(frozen=True)
class DictionaryPair:
    """Zstandard dictionaries for the `target` class and for `ordinary` (background) text."""

    target: bytes
    ordinary: bytes

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """Build a compressor per dictionary, ignoring entropy tables, which would bias sizes even with no matches."""
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            window_log=18,
            hash_log=14,
            chain_log=14,
            search_log=4,
            min_match=6,
        )
        make_raw_dict = partial(
            zstandard.ZstdCompressionDict, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionaries = map(make_raw_dict, (self.target, self.ordinary))
        return [
            zstandard.ZstdCompressor(dict_data=dict_data, compression_params=params)
            for dict_data in dictionaries
        ]


def compute_window_savings(
    compressors: list[zstandard.ZstdCompressor], terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes saved per window by the target versus the ordinary dictionary, and per-text window offsets."""
    sizes = np.diff(offsets)
    window_offsets = sizes_to_offsets(np.maximum(-(-sizes // WINDOW_TERMS), 1))
    windows = np.full((window_offsets[-1], WINDOW_TERMS), _BLANK, np.uint64)
    windows.ravel()[concat_ranges(window_offsets[:-1] * WINDOW_TERMS, sizes)] = terms
    windows = list(
        np.pad(windows, [(0, 0), (0, _PADDING_TERMS)], constant_values=_BLANK)
    )
    target_sizes, ordinary_sizes = (
        np.array([len(compressor.compress(window)) for window in windows], np.int64)
        for compressor in compressors
    )
    return ordinary_sizes - target_sizes, window_offsets
