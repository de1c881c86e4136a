"""Shuffle the rows of a large table as small Parquet blocks.

A row-based shuffle takes several times the space of the table's source files. Blocks retain most of the file
compression. Catalyst cannot prune columns through them, so they suit jobs that write every input column.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from countinghouse.operators.aggregate import prepend_literal_columns

# Pickle this module's helpers by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Integer column holding each row's zero-based target partition ID.
PARTITION_COLUMN = "_part"
# Approximate number of bytes a task buffers at a time, regardless of its input size.
BUFFER_BYTES = 64 << 20
# Maximum number of rows per batch returned to Spark.
BATCH_ROWS = 10_000
# Above this partition count, a buffer's blocks are too small to justify their header overhead.
MAX_PARTITIONS = 4096
_DICTIONARY_ENCODING = "RLE_DICTIONARY"


def repartition_packed(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition `rows` into `num_partitions` partitions, using `PARTITION_COLUMN` as the partition ID."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from _read_block(block).to_batches(BATCH_ROWS)

    return (
        _blocks(rows)
        .repartitionById(num_partitions, PARTITION_COLUMN)
        .mapInArrow(unpack, rows.schema.toNullable())
    )


def join_packed(
    rows: DataFrame, table: DataFrame, key: str, how: str, num_partitions: int
) -> DataFrame:
    """Join `rows` ("left" or "inner") to `table` on `key` and `PARTITION_COLUMN`, which must be unique together in `table`.

    Each task holds one partition of `table` (the build side) in memory and streams `rows`. Output is clustered by key.
    """
    lookup_fields = [
        field for field in table.schema if field.name not in (key, PARTITION_COLUMN)
    ]
    schema = StructType([*rows.schema, *lookup_fields]).toNullable()
    empty_table = to_arrow_schema(table.schema).empty_table()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            pair
            for batch in batches
            for pair in zip(batch["side"].to_pylist(), batch["block"], strict=True)
        )
        build_table = empty_table
        for side, pairs in groupby(blocks, itemgetter(0)):
            chunks = (_read_block(block) for _, block in pairs)
            if side == "held":
                build_table = pa.concat_tables(chunks).combine_chunks()
                continue
            for probe_table in _buffer_batches(chunks):
                match_indices = pc.index_in(
                    probe_table[key], build_table[key], skip_nulls=True
                )
                # Unmatched rows sort last.
                sort_indices = pc.sort_indices(match_indices)[
                    : len(match_indices)
                    - (match_indices.null_count if how == "inner" else 0)
                ]
                lookup_values = build_table.select(
                    [field.name for field in lookup_fields]
                ).take(match_indices.take(sort_indices))
                yield from pa.table(
                    [*probe_table.take(sort_indices).columns, *lookup_values.columns],
                    schema.names,
                ).to_batches(BATCH_ROWS)

    tagged_blocks = prepend_literal_columns(_blocks(table), side="held").union(
        prepend_literal_columns(_blocks(rows), side="streamed")
    )
    return (
        tagged_blocks.repartitionById(num_partitions, PARTITION_COLUMN)
        .sortWithinPartitions("side")
        .mapInArrow(join, schema)
    )


def _blocks(rows: DataFrame) -> DataFrame:
    """Serialize each buffer of rows into one Parquet `block` per `PARTITION_COLUMN` value."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer in _buffer_batches(map(pa.table, filter(len, batches))):
            buffer = buffer.sort_by(PARTITION_COLUMN)
            offset = 0
            counts = pc.value_counts(buffer[PARTITION_COLUMN]).to_pylist()
            encodings = _select_smallest_encodings(
                buffer.slice(0, min(len(buffer) // len(counts), BATCH_ROWS))
            )
            for partition_id, count in (entry.values() for entry in counts):
                block = _write(buffer.slice(offset, count), encodings)
                yield pa.record_batch(
                    {
                        PARTITION_COLUMN: pa.array([partition_id], pa.int32()),
                        "block": [block],
                    }
                )
                offset += count

    return rows.mapInArrow(pack, f"{PARTITION_COLUMN} int, block binary")


def _buffer_batches(chunks: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate `chunks` into tables of about `BUFFER_BYTES` each."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _select_smallest_encodings(sample: pa.Table) -> dict[str, str]:
    """Return the most compact encoding for each column, measured on a `sample` block. All encodings are lossless."""

    def select_encoding(name: str) -> str:
        column = sample.select([name])
        return min(
            _candidate_encodings(column[name].type),
            key=lambda encoding: len(_write(column, {name: encoding})),
        )

    return {
        field.name: select_encoding(field.name)
        for field in sample.schema
        if _candidate_encodings(field.type)
    }


def _candidate_encodings(kind: pa.DataType) -> list[str]:
    """Return the encodings to try for string and integer-backed types. Other types use plain encoding."""
    if pa.types.is_string(kind) or pa.types.is_large_string(kind):
        return ["PLAIN", _DICTIONARY_ENCODING, "DELTA_BYTE_ARRAY"]
    if (
        pa.types.is_integer(kind)
        or pa.types.is_date(kind)
        or (pa.types.is_decimal(kind) and kind.precision <= 18)
    ):
        return [
            "PLAIN",
            _DICTIONARY_ENCODING,
            "DELTA_BINARY_PACKED",
            "BYTE_STREAM_SPLIT",
        ]
    return []


def _write(rows: pa.Table, encodings: dict[str, str]) -> bytes:
    sink = pa.BufferOutputStream()
    write_options = {
        "use_dictionary": [
            name
            for name, encoding in encodings.items()
            if encoding == _DICTIONARY_ENCODING
        ],
        "column_encoding": {
            name: encoding
            for name, encoding in encodings.items()
            if encoding != _DICTIONARY_ENCODING
        },
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        rows, sink, compression="zstd", store_decimal_as_integer=True, **write_options
    )
    return sink.getvalue().to_pybytes()


def _read_block(block: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(block.as_buffer())).read(use_threads=False)
