"""Pack documents into training sequences by concatenating all tokens and splitting the stream at a fixed length.

The first pass tokenizes each partition and stores the token ids with a running token count. Prefix sums over the
partition totals then give each document its global offset, so the second pass splits documents without a shuffle.
"""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.llm.arrays import sizes_to_offsets, split_batches
from countinghouse.llm.tokens import TOKEN_DTYPE, Encoder
from countinghouse.sources.scratch import materialize

# Larger batches contain more repeated words, which are only encoded once, but use more memory.
ENCODE_BATCH_BYTES = 8 << 20


def pack_documents(
    docs: DataFrame, tokenizer_file: str, *, end_token: int, sequence_tokens: int = 2048
) -> DataFrame:
    """Split `docs` (`doc_id`, `text`) into segments that fill sequences of `sequence_tokens` tokens.

    Each document is encoded as its token ids followed by `end_token`. Each segment has `doc_id`, its `start` and
    `length` within the document's `doc_tokens`, its `sequence_id` and `offset` in that sequence, and its `ids` as
    little-endian uint32 values. Documents are packed in input partition and row order. Only the last sequence can be
    incomplete.

    Null or empty text produces only the end token, and long text spans as many sequences as needed. Every row is
    packed, including duplicates and rows with a null id; `doc_position`, the global token offset, distinguishes them.
    Other columns are ignored, and empty input returns an empty result.
    """
    if sequence_tokens < 1:
        raise ValueError(f"a sequence needs at least one token, not {sequence_tokens}")
    encoded_df = materialize(
        _encode(
            docs.select(F.col("doc_id").cast("long"), "text"), tokenizer_file, end_token
        )
    )
    partition_totals = encoded_df.groupBy("part").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    partition_offset = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    # Safe to broadcast: one row per input partition, regardless of the documents.
    positioned_df = encoded_df.join(
        F.broadcast(
            partition_totals.select("part", partition_offset.alias("part_position"))
        ),
        "part",
    )
    positioned_df = positioned_df.withColumn(
        "doc_position", F.col("part_position") + F.col("position_in_part")
    )

    doc_start = F.col("doc_position")
    doc_end = F.col("doc_position") + F.col("doc_tokens")
    sequence_ids = F.sequence(
        *(
            F.call_function("div", position, F.lit(sequence_tokens))
            for position in (doc_start, doc_end - 1)
        )
    )
    sequence_start = F.col("sequence_id") * sequence_tokens
    segment_start = F.greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_tokens) - segment_start
    token_bytes = TOKEN_DTYPE.itemsize
    return positioned_df.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        "doc_position",
        "doc_tokens",
        start.alias("start"),
        length.alias("length"),
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        F.col("ids")
        .substr(
            (start * token_bytes + 1).cast("int"), (length * token_bytes).cast("int")
        )
        .alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, *, pad_token: int, sequence_tokens: int = 2048
) -> DataFrame:
    """Concatenate `pack_documents` segments into one row per `sequence_id`, with `length`, `ids` and `boundaries`.

    `boundaries` lists the segments in order, for attention masks. An incomplete sequence is padded with `pad_token`
    unless its length is a power of two.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_segments.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids",
        F.lit(b""),
        lambda acc, segment_tokens: F.concat(acc, segment_tokens),
    )
    padding = F.lit(pad_token.to_bytes(TOKEN_DTYPE.itemsize, "little"))
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        sequence_tokens
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.rpad(ids, (padded_length * TOKEN_DTYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode(docs: DataFrame, tokenizer_file: str, end_token: int) -> DataFrame:
    encoder = Encoder(Path(tokenizer_file).read_text("utf-8"), end_token)

    def encode_partition(batches):
        position = 0
        for batch in split_batches(batches, ENCODE_BATCH_BYTES):
            ids = encoder.encode(batch["text"])
            counts = (
                pc.binary_length(ids).cast("int64").to_numpy() // TOKEN_DTYPE.itemsize
            )
            positions = position + sizes_to_offsets(counts)
            position = positions[-1]
            columns = {
                "doc_id": batch["doc_id"],
                "doc_tokens": counts,
                "position_in_part": positions[:-1],
                "ids": ids,
            }
            yield from pa.table(columns).to_batches(max_chunksize=1000)
            del batch, ids, columns
        encoder.close()

    encoded_df = docs.mapInArrow(
        encode_partition,
        "doc_id long, doc_tokens long, position_in_part long, ids binary",
    )
    return encoded_df.withColumn("part", F.spark_partition_id())
