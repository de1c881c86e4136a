import os
import random
import zlib
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from countinghouse.llm import arrays, queries
from countinghouse.llm.packing import assemble_sequences, pack_documents
from countinghouse.llm.tokens import Encoder
from tests.llm.made_up import EDGE_CASE_TEXTS, corpus, prose

FRAGMENTS = [
    "a",
    "The",
    "é",
    "😀",
    "'s",
    "'",
    "12",
    ".",
    " ",
    "  ",
    "\n",
    *"\t\u00a0\u2003\x1c",
    "<|endoftext|>",
]


@cache
def encoders(name: str = "byte_bpe_50k.json") -> tuple[Tokenizer, Encoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer, Encoder(tokenizer_json, end_token=1)


def reference_token_ids(text: str | None, *name: str) -> bytes:
    return np.array(
        [*encoders(*name)[0].encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_batch_encoding_matches_reference_tokenizer(name, texts):
    assert encoders(name)[1].encode(pa.array(texts, pa.string())).tolist() == [
        reference_token_ids(text, name) for text in texts
    ]


def test_packing_round_trips_every_document(spark):
    rng = random.Random(3)
    rows = list(
        enumerate(
            [" ".join(prose(rng, rng.randrange(80))) for _ in range(40)]
            + EDGE_CASE_TEXTS
        )
    )
    rows += [rows[0], (None, "no id")]
    pieces_df = pack_documents(
        corpus(spark, rows), queries.tokenizer_file(), end_token=1, sequence_tokens=48
    )
    sequences = (
        assemble_sequences(pieces_df, pad_token=7, sequence_tokens=48)
        .orderBy("sequence_id")
        .collect()
    )
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {sequence.length for sequence in sequences[:-1]} == {48}
    unpacked = []
    for sequence in sequences:
        for piece in sequence.boundaries:
            prefix = unpacked.pop()[1] if piece.start else b""
            assert len(prefix) == 4 * piece.start
            unpacked.append(
                (
                    piece.doc_id,
                    prefix + sequence.ids[4 * piece.offset :][: 4 * piece.length],
                )
            )
    assert sorted(unpacked, key=repr) == sorted(
        ((doc_id, reference_token_ids(text)) for doc_id, text in rows), key=repr
    )


@pytest.mark.parametrize(
    ("documents", "ids"), [(3, [1, 1, 1, 7, 7, 7]), (4, [1, 1, 1, 1])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, documents, ids):
    pieces_df = pack_documents(
        corpus(spark, enumerate([""] * documents)),
        queries.tokenizer_file(),
        end_token=1,
    )
    (sequence,) = assemble_sequences(
        pieces_df, pad_token=7, sequence_tokens=6
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == ids


def test_sample_is_packed_without_gaps(spark, sample_dir, sample_texts):
    pieces = (
        queries.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    position, packed_doc_ids = 0, []
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        token_bytes = reference_token_ids(sample_texts[doc_id])
        start = 0
        for piece in doc_pieces:
            assert (piece.sequence_id, piece.offset, piece.start) == (
                *divmod(position, 2048),
                start,
            )
            assert piece.offset + piece.length <= 2048
            assert piece.ids_crc32 == zlib.crc32(
                token_bytes[4 * start : 4 * (start + piece.length)]
            )
            position = position + piece.length
            start = start + piece.length
        assert start == piece.doc_tokens == len(token_bytes) // 4
        packed_doc_ids.append(doc_id)
    assert sorted(packed_doc_ids) == sorted(sample_texts)


def test_empty_table(spark):
    assert (
        pack_documents(
            corpus(spark, []), queries.tokenizer_file(), end_token=1
        ).collect()
        == []
    )


def test_split_batches_uses_system_pool_then_restores_default_and_releases_memory(
    monkeypatch,
):
    default_backend = pa.default_memory_pool().backend_name
    backends_at_release = []
    monkeypatch.setattr(
        arrays,
        "release_memory",
        lambda: backends_at_release.append(pa.default_memory_pool().backend_name),
    )
    batches = arrays.split_batches([pa.record_batch({"text": ["a b"]})])
    assert [pa.default_memory_pool().backend_name for _ in batches] == ["system"]
    assert backends_at_release == [default_backend]


def test_encoder_returns_same_ids_after_close():
    encoder = encoders()[1]
    texts = pa.array(FRAGMENTS)
    ids = encoder.encode(texts)
    encoder.close()
    assert encoder.encode(texts) == ids
