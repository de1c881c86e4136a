"""Recompression (Jeż, JACM 2016): each round replaces runs of symbols, then pairs of symbols, with new symbols.

A new symbol's id is a hash of the symbols it replaces, so ids are globally consistent: every task assigns the same id
to the same run or pair, and no dictionary needs to be shuffled between rounds. Whether a symbol is created depends
only on a few surrounding words, its context. Identical passages therefore contain the same symbols wherever that
context falls within the passage.
"""

from typing import NamedTuple

import numpy as np

from countinghouse.llm.arrays import (
    GOLDEN_GAMMA,
    generate_odd_constants,
    find_run_starts,
    mix64,
)
from countinghouse.llm.words import window_hashes


class Symbols(NamedTuple):
    """Symbols in text order: their hash ids (`name`), lengths in words (`words`) and context word ranges."""

    name: np.ndarray
    words: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return self._make(column[indices] for column in self)


def compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Replace each run of identical symbols with one symbol. Return the result and the indices of the new symbols."""
    run_starts = find_run_starts(symbols.name)
    run_ends = np.append(run_starts[1:], len(symbols.name))
    run_lengths = run_ends - run_starts
    new_idx = np.flatnonzero(run_lengths > 1)
    ids = symbols.name[run_starts]
    ids[new_idx] = mix64(
        ids[new_idx] + run_lengths[new_idx].view(np.uint64) * GOLDEN_GAMMA
    )
    return (
        _with_context(
            symbols,
            ids,
            symbols.words[run_starts] * run_lengths,
            run_starts - 1,
            run_ends,
        ),
        new_idx,
    )


def compress_pairs(
    symbols: Symbols, multiplier: np.uint64
) -> tuple[Symbols, np.ndarray]:
    """Hash symbols into left and right sets using `multiplier`, and replace each left-right pair with one symbol.

    Returns the result and the indices of the new symbols.
    """
    is_left = (symbols.name * multiplier).view(np.int64) < 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    new_idx = np.flatnonzero(is_pair_start[starts])
    ids = symbols.name[starts]
    lengths = symbols.words[starts]
    right_idx = starts[new_idx] + 1
    ids[new_idx] = mix64(ids[new_idx] * GOLDEN_GAMMA + symbols.name[right_idx])
    lengths[new_idx] += symbols.words[right_idx]
    # Pairing depends on the next symbol for a left symbol, and on the previous symbol for a right symbol.
    last_context_idx = starts + is_left[starts]
    return (
        _with_context(symbols, ids, lengths, last_context_idx - 1, last_context_idx),
        new_idx,
    )


def _with_context(
    source: Symbols,
    ids: np.ndarray,
    lengths: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> Symbols:
    """Build symbols whose contexts cover `source` indices `first` to `last`, which may lie just outside the text."""
    starts = np.append(source.context_start, -1)
    ends = np.append(source.context_end, source.context_end[-1] + 1)
    return Symbols(ids, lengths, starts[first], ends[last])


def find_window_anchors(
    word_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select an anchor for each window of `width` words: its longest symbol whose context covers about a third of it.

    Returns the start of each span of consecutive windows with the same anchor, and a hash of that anchor and its
    context. Selection depends only on a window's own words, so identical windows fall in spans with the same anchor
    hash.
    """
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(
        word_hashes, np.ones(len(word_hashes), np.int32), positions, positions + 1
    )
    candidates = [symbols]
    # Contexts grow by at least a third per round, so further rounds would not produce eligible anchors.
    for multiplier in generate_odd_constants(max(width.bit_length() - 2, 1)):
        symbols, new_idx = compress_runs(symbols)
        candidates.append(symbols.take(new_idx))
        symbols, new_idx = compress_pairs(symbols, multiplier)
        candidates.append(symbols.take(new_idx))
    ids, lengths, starts, ends = map(np.concatenate, zip(*candidates, strict=True))

    # A context of a quarter window rarely matches by chance, while one longer than a third fits in too few windows.
    min_context = max(width // 4, 1)
    max_context = max(width // 3, 1)
    penalty = np.abs(ends - starts - np.clip(ends - starts, min_context, max_context))
    score = (127 - np.minimum(penalty, 127)) << 5 | np.minimum(lengths, 31)
    rank_keys = (
        score.astype(np.uint64) << 52
        | ids >> 44 << 32
        | np.arange(len(ids), dtype=np.uint64)
    )
    num_windows = len(word_hashes) - width + 1
    best_keys = _max_over_covering_ranges(
        rank_keys,
        np.maximum(ends - width, 0),
        np.minimum(starts + 1, num_windows),
        num_windows,
    )
    span_starts = find_run_starts(best_keys)
    anchor_idx = (best_keys[span_starts] & 0xFFFFFFFF).view(np.int64)
    with_context_idx = np.flatnonzero(
        ends[anchor_idx] - starts[anchor_idx] >= min_context
    )
    anchors = ids[anchor_idx]
    anchors[with_context_idx] += window_hashes(word_hashes, min_context)[
        starts[anchor_idx[with_context_idx]]
    ]
    return span_starts, anchors


def _max_over_covering_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each of `size` positions, the maximum value among the ranges that cover it.

    Uses a reverse sparse table: each range is stored as two ranges of power-of-two length, and their maxima are
    propagated down level by level to individual positions.
    """
    non_empty_idx = np.flatnonzero(ends > starts)
    values = values[non_empty_idx]
    starts = starts[non_empty_idx]
    ends = ends[non_empty_idx]
    level = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.zeros((level.max() + 1, size), np.uint64)
    np.maximum.at(table.ravel(), level * size + starts, values)
    np.maximum.at(table.ravel(), level * size + ends - (1 << level), values)
    for upper_level in range(len(table) - 1, 0, -1):
        half = 1 << (upper_level - 1)
        lower_row = table[upper_level - 1]
        np.maximum(lower_row, table[upper_level], out=lower_row)
        np.maximum(lower_row[half:], table[upper_level, :-half], out=lower_row[half:])
    return table[0]
