"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks a text's most frequent character n-grams. A document is assigned the language with the smallest
out-of-place distance: the sum of its n-grams' rank differences between the document and language profiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    split_batches,
    apply_text_udf,
)
from countinghouse.operators.dedupe import keep_first

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# N-grams are hashed to this many bits, which bounds the distinct keys per language regardless of corpus size.
NGRAM_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageProfiles:
    """A rank matrix of `grams` by `languages`. Missing n-grams and the trailing sentinel row have rank `size`."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def train_language_profiles(
    labelled_docs: DataFrame, *, profile_size: int = 1000
) -> LanguageProfiles:
    """Build a profile of each language's most frequent n-grams from the full texts in `labelled_docs` (`text`, `lang`).

    Rows with no language or no letters are skipped, and duplicate rows are all counted. Frequency ties are broken by
    n-gram hash. Other columns are ignored, and empty input returns profiles with no languages.
    """
    counts = (
        labelled_docs.select("lang", "text")
        .dropna()
        .mapInArrow(_count_ngrams, "lang string, gram int, n long")
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top_ngrams = keep_first(
        totals, ["lang"], F.struct(-F.col("n"), "gram"), rows=profile_size
    ).toArrow()
    top_ngrams = top_ngrams.sort_by(
        [("lang", "ascending"), ("n", "descending"), ("gram", "ascending")]
    )
    languages, language_indices, sizes = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True, return_counts=True
    )
    ngrams, ngram_indices = np.unique(
        top_ngrams["gram"].to_numpy(), return_inverse=True
    )
    ranks = np.full((len(ngrams) + 1, len(languages)), profile_size, np.int32)
    ranks[ngram_indices, language_indices] = concat_ranges(np.zeros_like(sizes), sizes)
    return LanguageProfiles(languages.tolist(), ngrams, ranks, profile_size)


def identify_language(
    text: Column | str, profiles: LanguageProfiles, *, document_profile_size: int = 300
) -> Column:
    """Return a struct of the closest `lang` for the full text and a `score` from 0 (no overlap) to 1 (equal ranks).

    Ties are broken by language name. The result is `und` with score 0 if the text is null or has no letters, or if
    `profiles` has no languages. The expression does not depend on any other column or row.
    """

    def make_identifier():
        is_letter = _build_letter_table()
        ngram_to_row = np.full(1 << NGRAM_HASH_BITS, len(profiles.grams), np.int32)
        ngram_to_row[profiles.grams] = np.arange(len(profiles.grams))
        labels = pa.array([*profiles.languages, UNDETERMINED])

        def identify(texts: pa.Array) -> pa.Array:
            ngrams, sizes = _build_document_profiles(
                texts, is_letter, min(document_profile_size, profiles.size)
            )
            best_indices = np.full(len(texts), len(profiles.languages))
            scores = np.zeros(len(texts))
            if profiles.languages and len(ngrams):
                language_ranks = profiles.ranks[ngram_to_row[ngrams]]
                doc_ranks = concat_ranges(np.zeros_like(sizes), sizes)[:, None]
                rank_diffs = np.where(
                    language_ranks < profiles.size,
                    np.abs(language_ranks - doc_ranks),
                    profiles.size,
                )
                distances = np.add.reduceat(
                    rank_diffs, sizes_to_offsets(sizes[sizes > 0])[:-1]
                )
                best_indices[sizes > 0] = distances.argmin(axis=1)
                scores[sizes > 0] = 1 - distances.min(axis=1) / (
                    sizes[sizes > 0] * profiles.size
                )
            return pa.StructArray.from_arrays(
                [labels.take(best_indices), scores], ["lang", "score"]
            )

        return identify

    return apply_text_udf(make_identifier, "struct<lang: string, score: double>", text)


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, *, min_score: float = 0.1
) -> DataFrame:
    """Filter `docs` to rows whose `text` scores above `min_score` for a trained language, preserving all columns.

    The default rejects texts with no letters or in another script, but accepts even a single word of a known language.
    """
    return docs.filter(identify_language("text", profiles)["score"] > min_score)


def _build_letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))


def _hash_ngrams(
    texts: pa.Array, is_letter: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and n-gram hashes for each n-gram length. Words are lowercased and space-padded at both ends."""
    padded = [f" {(text or '').lower()} " for text in texts.tolist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    row_indices = np.repeat(
        np.arange(len(padded), dtype=np.uint32), [len(text) for text in padded]
    )
    in_word = is_letter[code_points]
    code_points = np.where(in_word, code_points, np.uint32(0x20))
    hashes = code_points * _HASH_MULTIPLIER
    yield row_indices[in_word], hashes[in_word] >> (32 - NGRAM_HASH_BITS)
    is_valid_ngram = in_word[:-1] | in_word[1:]
    for length in range(2, MAX_NGRAM_LENGTH + 1):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        yield row_indices[: len(hashes)][is_valid_ngram], hashes[is_valid_ngram] >> (
            32 - NGRAM_HASH_BITS
        )
        is_valid_ngram = is_valid_ngram[:-1] & in_word[length - 1 : -1]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_letter = _build_letter_table()
    language_batches = (
        batch.filter(pc.equal(batch["lang"], lang))
        for batch in batches
        for lang in batch["lang"].unique()
    )
    for batch in split_batches(language_batches, 1 << 20):
        hashes = np.concatenate(
            [hashes for _, hashes in _hash_ngrams(batch["text"], is_letter)]
        )
        ngrams, counts = np.unique(hashes, return_counts=True)
        yield pa.record_batch(
            {
                "lang": pa.repeat(batch["lang"][0], len(ngrams)),
                "gram": ngrams.view("i4"),
                "n": counts,
            }
        )


def _build_document_profiles(
    texts: pa.Array, is_letter: np.ndarray, profile_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's most frequent n-grams in rank order, and the number of n-grams per text."""
    key_type = np.promote_types(
        np.min_scalar_type(len(texts) << NGRAM_HASH_BITS), np.uint32
    )
    keys = np.concatenate(
        [
            row_indices.astype(key_type) << NGRAM_HASH_BITS | hashes
            for row_indices, hashes in _hash_ngrams(texts, is_letter)
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=key_type) << NGRAM_HASH_BITS
    )
    ngram_mask = (1 << NGRAM_HASH_BITS) - 1
    max_count = counts.max(initial=0)
    ranked = np.sort(
        (offsets_to_row_indices(offsets) * max_count + max_count - counts)
        << NGRAM_HASH_BITS
        | (keys & ngram_mask).astype(np.int64)
    )
    sizes = np.minimum(np.diff(offsets), profile_size)
    return ranked[concat_ranges(offsets[:-1], sizes)] & ngram_mask, sizes
