"""Find all pairs of strings within a small edit distance, without a full cross join.

Each string gets a set of signatures such that any two strings within the edit distance share one. An equi-join on
the signature generates candidates, which are verified by exact edit distance. There are no false negatives.

Long strings with a common substring all share it as a signature. These oversized buckets are subdivided using the
rarest n-grams of each string.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.operators.aggregate import union_by_name, aggregate_by
from countinghouse.operators.dedupe import keep_first
from countinghouse.operators.joins import lookup_join
from countinghouse.operators.pairs import cross_join_within_buckets
from countinghouse.sources.scratch import materialize

# Strings up to this length use character-deletion signatures. Longer strings use segment signatures.
SHORT_TEXT_LENGTH = 128
# Up to this block size, pairwise comparison is cheaper than computing signatures.
SMALL_BLOCK_SIZE = 64
CHUNK_LENGTH = 4


def _segments(text: Column, edits: int) -> Column:
    """Return every substring of `text` that could be one of the `edits` + 1 segments of a matching string.

    The edits must leave at least one segment intact, and can shift it by at most `edits` positions.
    """
    num_segments = edits + 1
    offsets = range(-edits, edits + 1)
    segment_specs = ", ".join(
        f"array{spec}" for spec in product(range(num_segments), offsets, offsets)
    )

    def extract_segment(spec: Column) -> Column:
        index = spec[0]
        other_length = F.length(text) + spec[1]
        shift = spec[2]
        start = F.floor(other_length * index / num_segments)
        end = F.floor(other_length * (index + 1) / num_segments)
        return F.substr(text, F.greatest(start + shift + 1, F.lit(1)), end - start)

    return F.array_distinct(
        F.transform(F.expr(f"array({segment_specs})"), extract_segment)
    )


def _same_bucket_pairs(signatures: DataFrame) -> DataFrame:
    """Return the ID pairs `a` < `b` that share a bucket."""
    return (
        signatures.toDF("bucket", "a")
        .join(signatures.toDF("bucket", "b"), "bucket")
        .filter("a < b")
        .select("a", "b")
    )


def _short_candidates(texts: DataFrame, edits: int) -> DataFrame:
    """Return pairs that are equal after deleting up to `edits` characters from each. Only similar strings share a bucket."""
    variants = texts.withColumns({"signature": F.col("text"), "earliest": F.lit(1)})
    # Characters are deleted from left to right. Deleting one position past the end is a no-op.
    signature = F.col("signature")
    min_position = F.col("earliest")
    position = F.col("at")
    is_run_start = (position == min_position) | (
        F.substring(signature, position, 1) != F.substring(signature, position - 1, 1)
    )
    for _ in range(edits):
        variants = variants.withColumn(
            "at", F.explode(F.sequence(min_position, F.length(signature) + 1))
        ).filter(is_run_start)
        variants = variants.withColumns(
            {
                "signature": F.overlay(signature, F.lit(""), position, 1),
                "earliest": position,
            }
        )
    return _same_bucket_pairs(variants.select(F.xxhash64("block", "signature"), "id"))


def _long_candidates(texts: DataFrame, edits: int) -> DataFrame:
    """Return pairs that share an infrequent segment or, for oversized buckets, one of the first string's rarest n-grams."""
    segments = texts.withColumn("segment", F.explode(_segments(F.col("text"), edits)))
    signatures = materialize(
        segments.select(F.xxhash64("block", "segment").alias("bucket"), "id")
    )
    large_buckets = aggregate_by(
        signatures, "bucket", crowded=F.count("*") > SMALL_BLOCK_SIZE
    ).filter("crowded")
    flagged_df = lookup_join(signatures, large_buckets, ["bucket"], spread_by="id")
    large_bucket_texts = texts.join(flagged_df.filter("crowded"), "id", "left_semi")
    return _same_bucket_pairs(
        flagged_df.filter("crowded IS NULL").select("bucket", "id")
    ).union(_rare_chunk_candidates(large_bucket_texts, edits))


def _rare_chunk_candidates(texts: DataFrame, edits: int) -> DataFrame:
    """Return candidate pairs based on the `edits` + 1 rarest non-overlapping n-grams of each string.

    A matching string must contain one of them intact, shifted by at most `edits` positions.
    """
    starts = F.explode(
        F.sequence(
            F.lit(1), F.length("text") - CHUNK_LENGTH + 1 + edits, F.lit(CHUNK_LENGTH)
        )
    )
    shifted_df = texts.withColumn("start", starts).withColumn(
        "shift", F.explode(F.lit(list(range(-edits, edits + 1))))
    )
    position = F.col("start") + F.col("shift")
    bucket = F.xxhash64(
        "block", "start", F.substring("text", position, CHUNK_LENGTH)
    ).alias("bucket")
    ngrams = materialize(
        shifted_df.filter(
            position.between(1, F.length("text") - CHUNK_LENGTH + 1)
        ).select(bucket, "id", "shift")
    )
    unshifted_ngrams = lookup_join(
        ngrams.filter("shift = 0"),
        aggregate_by(ngrams, "bucket", holders=F.count("*")),
        ["bucket"],
        spread_by="id",
    )
    rarest_ngrams = materialize(
        keep_first(
            unshifted_ngrams, ["id"], F.struct("holders", "bucket"), rows=edits + 1
        )
    )
    return cross_join_within_buckets(
        rarest_ngrams.selectExpr("bucket", "id AS a"),
        ngrams.selectExpr("bucket", "id AS b"),
    ).filter("a < b")


def find_candidate_pairs(texts: DataFrame, edits: int) -> DataFrame:
    """Return candidate ID pairs `a` < `b`, including every pair in the same block within edit distance `edits`.

    `texts` has columns `block`, `id` and `text`. Strings near `SHORT_TEXT_LENGTH` are treated as both short and long.
    """
    pairs = _short_candidates(
        texts.filter(F.length("text") <= SHORT_TEXT_LENGTH + edits), edits
    )
    long_texts = texts.filter(F.length("text") > SHORT_TEXT_LENGTH)
    return (
        pairs
        if long_texts.isEmpty()
        else pairs.union(_long_candidates(long_texts, edits))
    ).distinct()


def _signature_candidates(df: DataFrame, text_column: str, edits: int) -> DataFrame:
    """Return candidate row pairs. A string has hundreds of signatures, so join only hashes and fetch the rows afterwards."""
    df = materialize(df)
    id_pairs = find_candidate_pairs(
        df.select("block", "id", F.col("row")[text_column].alias("text")), edits
    )
    symmetric_pairs = id_pairs.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    row_pairs = symmetric_pairs.join(df.toDF("block_a", "a", "one"), "a").join(
        df.toDF("block_b", "b", "other"), "b"
    )
    return row_pairs.filter("block_a = block_b")


def find_fuzzy_matches(
    texts: DataFrame, text_column: str, max_edits: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return every ordered pair of distinct rows whose `text_column` values are within edit distance `max_edits`.

    `texts` must be unique on `within` and `text_column`. Only rows with the same blocking key `within` are paired.
    The result holds the two rows as the structs `one` and `other`, and their Levenshtein `distance`.
    """
    blocking_key = F.struct(*within) if within else F.lit(0)
    keyed_df = texts.select(
        blocking_key.alias("block"),
        F.xxhash64(*within, text_column).alias("id"),
        F.struct("*").alias("row"),
    )
    if within:
        large_blocks = aggregate_by(
            keyed_df, "block", crowded=F.count("*") > SMALL_BLOCK_SIZE
        ).filter("crowded")
        flagged_df = lookup_join(keyed_df, large_blocks, ["block"], spread_by="id")
        large_block_rows = flagged_df.filter("crowded").drop("crowded")
        small_block_rows = flagged_df.filter("crowded IS NULL").select("block", "row")
        small_block_pairs = small_block_rows.toDF("block", "one").join(
            small_block_rows.toDF("block", "other"), "block"
        )
        candidates = union_by_name(
            [
                small_block_pairs,
                _signature_candidates(large_block_rows, text_column, max_edits),
            ]
        )
    else:
        candidates = _signature_candidates(keyed_df, text_column, max_edits)
    distance = F.levenshtein(f"one.{text_column}", f"other.{text_column}", max_edits)
    return candidates.select("one", "other", distance.alias("distance")).filter(
        F.col("distance") > 0
    )
