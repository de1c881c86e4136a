"""Token ids of a batch of texts, by a tokenizer of the `tokenizers` library."""

import json
from collections.abc import Callable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from countinghouse.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    from_bytes,
    release_memory,
    iter_slices,
)

TOKEN_DTYPE = np.dtype("<u4")
# How byte-level tokenizers split a text before merging, and the bytes that their vocabularies spell as themselves.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Longer runs can exhaust the stack of tiktoken's pattern matcher, and are left to the tokenizer itself.
MAX_WORD_LENGTH = 1000


class Encoder:
    """Turns texts into their ids plus `end_token`, as little-endian unsigned 32-bit numbers. Null is empty.

    The strings of special tokens count as ordinary text. A plain byte-level BPE never merges across the space before a
    word. With one of those, each different word is encoded only once per call, and by tiktoken's faster merging.
    """

    def __init__(self, definition: str, end_token: int):
        self._definition = definition
        self._end = np.array(end_token, TOKEN_DTYPE).tobytes()
        self._ranks = _extract_merge_ranks(json.loads(definition))
        # Built on first use, in the task.
        self._tokenizer = self._merger = None

    def encode(self, texts: pa.Array) -> pa.Array:
        """One binary value per text."""
        ids = (
            self._by_word(texts)
            if self._ranks
            else _encode_texts(texts.fill_null(""), self._text_ids)
        )
        return pc.binary_join_element_wise(ids, self._end, b"")

    def close(self) -> None:
        """Free the tokenizer's tables. They are built again if more is encoded."""
        self._tokenizer = self._merger = None
        release_memory()

    def _text_ids(self, text: str) -> list[int]:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        return (
            self._merger.encode_ordinary(word)
            if len(word) <= MAX_WORD_LENGTH
            else self._text_ids(word)
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        if self._merger is None:
            self._merger = tiktoken.Encoding(
                "byte_level",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        parts = [_split_before_words(texts[rows]) for rows in iter_slices(texts)]
        words = (
            pa.chunked_array([part.values for part in parts])
            .dictionary_encode()
            .combine_chunks()
        )
        release_memory()
        ids_of = _encode_texts(words.dictionary, self._word_ids)
        joined, first = [], 0
        for part in parts:
            ids = ids_of.take(words.indices[first : first + len(part.values)])
            joined.append(
                pc.binary_join(pa.ListArray.from_arrays(part.offsets, ids), b"")
            )
            first += len(ids)
        return pa.concat_arrays(joined)


def _encode_texts(texts: pa.Array, ids_of: Callable[[str], list[int]]) -> pa.Array:
    parts = []
    for rows in iter_slices(texts):
        ids = list(map(ids_of, texts[rows].to_numpy(zero_copy_only=False)))
        bounds = sizes_to_offsets(list(map(len, ids))) * TOKEN_DTYPE.itemsize
        parts.append(
            from_bytes(
                np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), bounds, pa.binary()
            )
        )
    return pa.chunked_array(parts, pa.binary()).combine_chunks()


def _extract_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """The id of each token's bytes, if the tokenizer is a plain byte-level BPE whose ids are in merge order."""
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    is_byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and "merges" in model
    )
    extras = [definition["normalizer"], splitter.get("add_prefix_space")]
    extras += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        not is_byte_level
        or any(extras)
        or not all(token["special"] for token in definition["added_tokens"])
    ):
        return None
    stand_ins = {
        0x100 + place: byte
        for place, byte in enumerate(
            sorted({*range(0x100)}.difference(PRINTABLE_BYTES))
        )
    }
    merged = [
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    tokens = [*map(chr, [*PRINTABLE_BYTES, *stand_ins]), *merged]
    ids = model["vocab"]
    if not ids.keys() >= set(tokens) or any(
        ids[one] >= ids[other] for one, other in pairwise(merged)
    ):
        return None
    return {
        token.translate(stand_ins).encode("latin-1"): ids[token] for token in tokens
    }


def _split_before_words(texts: pa.Array) -> pa.ListArray:
    """Each text as a list of parts, cut before every space that touches a visible ASCII character."""
    data, bounds = flatten_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[bounds] = True
    is_cut[1:-2] |= (data[1:-1] == 0x20) & (
        is_visible[:-2] | is_visible[2:] & ~is_cut[2:-1]
    )
    cuts = np.flatnonzero(is_cut)
    return pa.ListArray.from_arrays(
        np.searchsorted(cuts, bounds), from_bytes(data, cuts, pa.string())
    )
