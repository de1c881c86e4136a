"""Remove passages that occur more than once in a corpus.

1. Recompression assigns each sliding window of words an anchor, a symbol shared by all identical windows. Adjacent
   windows usually have the same anchor, so the shuffle has one row per span of windows rather than per word. A span
   with a unique anchor cannot be a duplicate.
2. Spans with shared anchors are hashed as a whole. A matching hash confirms all of a span's windows as duplicates.
3. This leaves partial matches at the edges of duplicate passages. One span per hash is compared window by window.

Each step needs only one location per key, which the aggregation provides. Partial aggregation therefore reduces a
passage with millions of copies to one row per task before the shuffle, and nothing is joined back on that key.
Steps 2 and 3 use 96-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.llm.arrays import (
    range_coverage_mask,
    flatten_lists,
    generate_odd_constants,
    row_sums,
    offsets_to_row_indices,
    mix64,
    split_batches,
)
from countinghouse.llm.recompression import find_window_anchors
from countinghouse.llm.words import Words, window_hashes

# Long texts are recompressed in overlapping chunks. A split can make an anchor look shared but never hides a duplicate.
WINDOW_BATCH_SIZE = 1 << 15
# The `stretch` column packs a span into one integer: its start within the document, then its length in these low bits.
_LENGTH_BITS = 16
_LOCATION_SCHEMA = "occurrences long, text_key long, stretch long"
_KEYED_LOCATION_SCHEMA = f"high long, low int, {_LOCATION_SCHEMA}"

Batches = Iterator[pa.RecordBatch]


def remove_repeated_passages(docs: DataFrame, *, window_words: int = 50) -> DataFrame:
    """Remove duplicate passages from `docs` (`doc_id`, `text`).

    Returns `doc_id`, `n_words`, `n_removed` and the remaining `text` for each input row. A word is removed if it is in
    a window of `window_words` consecutive words that also occurs at another position, in the same document or another.
    All occurrences are removed. Words are compared without normalization and rejoined with single spaces.

    Null text is treated as empty, and text shorter than a window keeps all its words. Duplicate rows count as
    duplicate text. Rows are keyed by a hash of id and text, so rows with a shared or null id are each evaluated on
    their own text. Text is never truncated, other columns are ignored, and empty input returns an empty result.
    """
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, not {window_words}")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.xxhash64("doc_id", "text").alias("text_key"),
    )
    anchors = texts.mapInArrow(
        partial(_emit_anchors, window_words), f"anchor long, {_LOCATION_SCHEMA}"
    )
    # Every consumer of these joins reads all columns, so Spark shuffles each side only once.
    texts = texts.join(
        _collect_spans_by_document(anchors, ["anchor"], lone="lone_anchors"),
        "text_key",
        "left",
    )
    spans = texts.mapInArrow(
        partial(_emit_span_hashes, window_words), _KEYED_LOCATION_SCHEMA
    )
    distinct_spans = _collect_spans_by_document(
        spans, ["high", "low"], lone="lone_stretches", shared="samples"
    )
    windows = texts.join(distinct_spans, "text_key", "left").mapInArrow(
        partial(_emit_window_hashes, window_words), _KEYED_LOCATION_SCHEMA
    )
    verified_df = texts.join(
        _collect_spans_by_document(windows, ["high", "low"], lone="lone_windows"),
        "text_key",
        "left",
    )
    return verified_df.mapInArrow(
        partial(_remove_repeated_windows, window_words),
        "doc_id long, n_words long, n_removed long, text string",
    )


def _collect_spans_by_document(
    spans: DataFrame, key_columns: list[str], lone: str, shared: str | None = None
) -> DataFrame:
    """Collect each document's spans with a unique key into the column named by `lone`.

    If `shared` is given, also collect one representative span per duplicate key into that column.
    """
    locations = spans.groupBy(*key_columns).agg(
        (F.sum("occurrences") == 1).alias("is_lone"),
        F.min("text_key").alias("text_key"),
        F.min_by("stretch", "text_key").alias("stretch"),
    )
    agg_exprs = [F.collect_list(F.when(F.col("is_lone"), F.col("stretch"))).alias(lone)]
    if shared:
        agg_exprs.append(
            F.collect_list(F.when(~F.col("is_lone"), F.col("stretch"))).alias(shared)
        )
    # A document's spans are spread across all partitions, so partial aggregation before the shuffle would not help.
    return (
        (locations if shared else locations.filter("is_lone"))
        .repartition("text_key")
        .groupBy("text_key")
        .agg(*agg_exprs)
    )


class _Windows:
    """Sliding windows over a batch of documents, each indexed by the offset of its first word in the batch."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.batch = batch
        self.width = width
        self.words = Words(batch["text"])
        self.size, self._firsts = self.words.bounds[-1], self.words.bounds[:-1]
        self._ends = self._firsts + np.maximum(
            np.diff(self.words.bounds) - width + 1, 0
        )

    def existing(self) -> np.ndarray:
        """Return a mask of the words that start a complete window."""
        return range_coverage_mask(self.size, self._firsts, self._ends)

    def listed(self, column: str) -> np.ndarray:
        """Return a mask of the words that start a window in one of the spans in `column`."""
        spans, offsets = flatten_lists(self.batch[column])
        row_idx = offsets_to_row_indices(offsets)
        relative_starts, lengths = np.divmod(spans, 1 << _LENGTH_BITS)
        starts = self._firsts[row_idx] + relative_starts
        limits = self._ends[row_idx]
        return range_coverage_mask(
            self.size, np.minimum(starts, limits), np.minimum(starts + lengths, limits)
        )

    def stretches(
        self, word_hashes: np.ndarray, window_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Group the windows selected by `window_mask` into spans and yield their anchors, starts and ends."""
        for offset in range(0, self.size - self.width + 1, WINDOW_BATCH_SIZE):
            span_starts, anchors = find_window_anchors(
                word_hashes[offset : offset + WINDOW_BATCH_SIZE + self.width - 1],
                self.width,
            )
            is_selected = np.append(
                window_mask[offset : offset + WINDOW_BATCH_SIZE], False
            )
            is_boundary = np.diff(is_selected, prepend=False)
            is_boundary[span_starts] = True
            boundaries = np.flatnonzero(is_boundary)
            selected_idx = np.flatnonzero(is_selected[boundaries])
            starts = boundaries[selected_idx]
            ends = boundaries[selected_idx + 1]
            yield anchors[
                np.searchsorted(span_starts, starts, "right") - 1
            ], offset + starts, offset + ends

    def rows(
        self,
        key_columns: dict,
        starts: np.ndarray,
        ends: np.ndarray,
        occurrences: np.ndarray | int = 1,
    ) -> pa.RecordBatch:
        """Build a record batch with one row per span: `key_columns`, `occurrences`, `text_key` and `stretch`."""
        row_idx = np.searchsorted(self.words.bounds, starts, "right") - 1
        packed_spans = (starts - self._firsts[row_idx]) << _LENGTH_BITS | (
            ends - starts
        )
        counts = np.full(len(starts), occurrences, np.int64)
        text_keys = self.batch["text_key"].take(row_idx)
        return pa.record_batch(
            key_columns
            | {"occurrences": counts, "text_key": text_keys, "stretch": packed_spans}
        )


def _to_hash_columns(high: np.ndarray, low: np.ndarray) -> dict:
    return {"high": high.view(np.int64), "low": low.astype(np.int32)}


def _emit_anchors(width: int, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        windows = _Windows(batch, width)
        for anchors, starts, ends in windows.stretches(
            windows.words.hashes(), windows.existing()
        ):
            yield windows.rows({"anchor": anchors.view(np.int64)}, starts, ends)


def _emit_span_hashes(width: int, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        windows = _Windows(batch, width)
        word_hashes = windows.words.hashes()
        hash_parts = (
            mix64(window_hashes(word_hashes, width, multiplier))
            for multiplier in generate_odd_constants(2)
        )
        prefix_sums = [
            np.cumulative_sum(hash_part, include_initial=True)
            for hash_part in hash_parts
        ]
        for _, starts, ends in windows.stretches(
            word_hashes, windows.existing() & ~windows.listed("lone_anchors")
        ):
            yield windows.rows(
                _to_hash_columns(*(sums[ends] - sums[starts] for sums in prefix_sums)),
                starts,
                ends,
            )


def _emit_window_hashes(width: int, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        windows = _Windows(batch, width)
        word_hashes, is_duplicate = windows.words.hashes(), windows.listed("samples")
        starts = np.flatnonzero(is_duplicate | windows.listed("lone_stretches"))
        hash_columns = _to_hash_columns(
            *(
                window_hashes(word_hashes, width, multiplier)[starts]
                for multiplier in generate_odd_constants(2)
            )
        )
        yield windows.rows(
            hash_columns, starts, starts + 1, occurrences=1 + is_duplicate[starts]
        )


def _remove_repeated_windows(width: int, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        windows = _Windows(batch, width)
        is_unique = windows.listed("lone_anchors") | windows.listed("lone_windows")
        duplicate_starts = np.flatnonzero(windows.existing() & ~is_unique)
        is_removed = range_coverage_mask(
            windows.size, duplicate_starts, duplicate_starts + width
        )
        words = windows.words
        counts = {
            "n_words": np.diff(words.bounds),
            "n_removed": row_sums(is_removed, words.bounds),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **counts, "text": words.joined(~is_removed)}
        )
