"""NumPy helpers for vectorised processing of Arrow text batches.

Variable-length rows are stored as a flat array plus `offsets`: row `i` is `flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SLICE_BYTES = 1 << 18
ROW_BYTES = 256
# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def generate_odd_constants(count: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit constants that are stable across machines and releases."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | np.uint64(1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive rows with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row. Unsigned sums wrap on overflow."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by any `[start, end)` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array, treating nulls as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Build an Arrow string or binary array from flat bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def iter_slices(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of at most `max_bytes` of text, not counting each slice's last row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // max_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def release_memory() -> None:
    """Release freed memory to the OS. The allocators would otherwise retain it for the life of the Python worker."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by `text` size using `iter_slices`, so task memory does not depend on Spark's batch size."""
    # After a large block is freed, the C allocator reuses memory for NumPy temporaries instead of mmapping each one.
    np.empty(24 << 20, np.uint8)
    # Arrow's default allocator retains much freed memory. Sharing NumPy's lets both reuse it and release it fully.
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield from (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], max_bytes)
        )
    finally:
        pa.set_memory_pool(original_pool)
        release_memory()


def apply_text_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    text: Column | str,
) -> Column:
    """Apply an Arrow UDF to `text`. Each task calls `make_transform` once and maps the result over `split_batches`."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in split_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield transform(batch["text"])

    return F.arrow_udf(apply, return_type)(text)
