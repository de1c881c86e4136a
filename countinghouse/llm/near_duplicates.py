"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative is indexed by every (coordinate, value) pair of its signature, and posting list lengths are
   computed.
3. Two signatures that collide in `needed` of `n` coordinates must share one of the `n - needed + 1` shortest posting
   lists of either: its prefix. Only prefix lists are merged. Long lists, caused by boilerplate, are skipped, and their
   collisions are counted only for candidates that pass the prefix filter (Li, Lu and Lu, ICDE 2008).
4. Candidates with enough collisions are verified on their full shingle sets, and the confirmed links are grouped into
   connected components.
"""

from fractions import Fraction
from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    generate_odd_constants,
    row_sums,
    mix64,
    split_batches,
)
from countinghouse.llm.linking import make_overlap_counter, split_groups_into_components
from countinghouse.llm.words import shingle_sets
from countinghouse.operators.aggregate import aggregate_by
from countinghouse.operators.components import connected_components
from countinghouse.operators.dedupe import keep_first
from countinghouse.operators.joins import lookup_join, bloom_prefilter
from countinghouse.sources.scratch import materialize

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    coordinates: int = 64,
    miss_rate: float = 1e-5,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row of `docs` (`doc_id`, `text`).

    Documents are linked if the Jaccard similarity of their word shingle sets is at least `similarity`. `component_id`
    is the smallest id in the connected component, and that document is kept. There are no false positives. A pair
    exactly at the threshold is missed with probability at most `miss_rate`, and more similar pairs far less often.
    `block_bytes` controls the size of each comparison task and does not affect this guarantee.

    Null texts and texts with no words have no shingles, are never linked and are always kept. Rows with a null id are
    also kept unlinked, with a null `component_id`. Rows that share an id are treated as one document and get the same
    component. Texts are never truncated, other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signatures = materialize(_compute_signatures(texts, shingle_words, coordinates))
    valid_signatures = signatures.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )

    min_collisions = compute_collision_threshold(coordinates, similarity, miss_rate)
    shared_postings = materialize(
        _find_shared_postings(
            keep_first(valid_signatures, _DIGEST_COLUMNS, "doc_id"), min_collisions
        )
    )
    postings = shared_postings.select(
        "doc_id",
        F.col("postings").alias("content"),
        (8 * F.size("postings")).alias("bytes"),
    )
    collision_predicate_factory = partial(_make_collision_predicate, min_collisions)
    candidates = materialize(
        split_groups_into_components(
            _build_prefix_groups(shared_postings, min_collisions),
            postings,
            collision_predicate_factory,
            block_bytes,
        )
    )

    full_texts = texts.select(
        "doc_id", F.col("text").alias("content"), F.octet_length("text").alias("bytes")
    )
    jaccard_predicate_factory = partial(
        _make_jaccard_predicate,
        shingle_words,
        Fraction(similarity).limit_denominator(10**6),
    )
    links = split_groups_into_components(
        candidates,
        bloom_prefilter(full_texts, "doc_id", candidates),
        jaccard_predicate_factory,
        block_bytes,
    )

    representatives = valid_signatures.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("node")
    )
    representatives = representatives.join(_assign_component_ids(links), "node", "left")
    representatives = representatives.select(
        *_DIGEST_COLUMNS, F.coalesce("smallest", "node").alias("smallest")
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
    return lookup_join(
        signatures, representatives, _DIGEST_COLUMNS, spread_by="doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicate_groups` marks as kept, preserving all columns.

    Rows that share an id are deduplicated to the one whose text sorts first. Rows with a null id are all kept.
    """
    duplicate_ids = materialize(
        find_near_duplicate_groups(docs, **options)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    keyed_docs = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    deduplicated = keep_first(
        keyed_docs, ["doc_id"], F.asc_nulls_last("row.text")
    ).join(duplicate_ids, "doc_id", "left_anti")
    return deduplicated.select("row.*").union(docs.filter(F.col("doc_id").isNull()))


def compute_collision_threshold(
    coordinates: int, similarity: float, miss_rate: float
) -> int:
    """Return the highest collision threshold whose false negative rate at `similarity` is at most `miss_rate`."""
    binomial_pmf = (
        comb(coordinates, n) * similarity**n * (1 - similarity) ** (coordinates - n)
        for n in range(coordinates)
    )
    min_collisions = sum(
        cumulative_prob <= miss_rate for cumulative_prob in accumulate(binomial_pmf)
    )
    if not min_collisions:
        raise ValueError(
            f"{coordinates} coordinates are too few to find pairs of similarity {similarity}"
        )
    return min_collisions


def _compute_signatures(
    texts: DataFrame, shingle_words: int, coordinates: int
) -> DataFrame:
    """Compute each shingle set's size, 128-bit digest and MinHash signature of hashed (coordinate, value) pairs."""

    def minhash_batches(batches):
        permutations = generate_odd_constants(coordinates)
        for batch in split_batches(batches):
            hashes, offsets = shingle_sets(batch["text"], shingle_words)
            sizes = np.diff(offsets)
            start_offsets = offsets[:-1][sizes > 0]
            min_hashes = np.column_stack(
                [
                    np.minimum.reduceat(hashes * factor, start_offsets)
                    for factor in permutations
                ]
            )
            postings = mix64(min_hashes + permutations).view(np.int64).ravel()
            signatures = pa.ListArray.from_arrays(
                sizes_to_offsets((sizes > 0) * coordinates), postings
            )
            digest = [
                row_sums(values, offsets).view(np.int64)
                for values in (hashes, mix64(hashes))
            ]
            yield pa.record_batch(
                [batch["doc_id"], sizes, *digest, signatures], column_names
            )

    column_names = ["doc_id", "n_shingles", *_DIGEST_COLUMNS, "signature"]
    schema = "doc_id long, n_shingles long, digest_high long, digest_low long, signature array<long>"
    return texts.mapInArrow(minhash_batches, schema)


def _find_shared_postings(signatures: DataFrame, needed: int) -> DataFrame:
    """Return documents with at least `needed` shared postings, with those `postings` sorted by posting list length.

    `typicality` is the total length of those lists, which is highest at the centre of a near-duplicate cluster.
    """
    doc_postings = signatures.select("doc_id", F.explode("signature").alias("posting"))
    list_lengths = materialize(
        doc_postings.groupBy("posting")
        .agg(F.count("*").alias("length"))
        .filter(F.col("length") > 1)
    )
    sorted_postings = F.sort_array(F.collect_list(F.struct("length", "posting")))
    return (
        lookup_join(
            doc_postings, list_lengths, ["posting"], spread_by="doc_id", how="inner"
        )
        .groupBy("doc_id")
        .agg(
            sorted_postings["posting"].alias("postings"),
            F.sum("length").alias("typicality"),
        )
        .filter(F.size("postings") >= needed)
    )


def _build_prefix_groups(shared_postings: DataFrame, needed: int) -> DataFrame:
    """Merge prefix posting lists into candidate groups keyed by `anchor`, each list's highest-typicality document."""
    prefix = F.slice("postings", 1, F.size("postings") - needed + 1)
    prefix_postings = shared_postings.select(
        "doc_id", "typicality", F.explode(prefix).alias("posting")
    )
    list_stats = aggregate_by(
        prefix_postings,
        "posting",
        best=F.max(F.struct("typicality", "doc_id")),
        length=F.count("*"),
    )
    anchors = list_stats.filter(F.col("length") > 1).select(
        "posting", F.col("best.doc_id").alias("anchor")
    )
    members = lookup_join(
        prefix_postings, anchors, ["posting"], spread_by="doc_id", how="inner"
    )
    return members.select("anchor", "doc_id", "typicality").distinct()


def _make_collision_predicate(needed: int, postings: pa.Array):
    count_collisions = make_overlap_counter(*flatten_lists(postings))
    return lambda row, candidate_rows: count_collisions(row, candidate_rows) >= needed


def _make_jaccard_predicate(shingle_words: int, similarity: Fraction, texts: pa.Array):
    hashes, offsets = shingle_sets(texts, shingle_words)
    count_overlap = make_overlap_counter(hashes, offsets)
    sizes = np.diff(offsets)

    def is_linked(row: int, candidate_rows: np.ndarray) -> np.ndarray:
        intersection = count_overlap(row, candidate_rows)
        union = sizes[row] + sizes[candidate_rows] - intersection
        return (intersection > 0) & (
            intersection * similarity.denominator >= union * similarity.numerator
        )

    return is_linked


def _assign_component_ids(links: DataFrame) -> DataFrame:
    """Return each linked document as `node`, with the `smallest` id in its connected component."""
    nodes = materialize(
        connected_components(
            links.select(F.col("anchor").alias("a"), F.col("doc_id").alias("b"))
        )
    )
    min_ids = nodes.groupBy("leader").agg(F.min("node").alias("smallest"))
    return lookup_join(nodes, min_ids, ["leader"], spread_by="node").select(
        "node", "smallest"
    )
