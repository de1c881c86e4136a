"""Find connected components within candidate groups without enumerating pairs or loading a large group into one task.

Each group is keyed by its anchor, the member with the highest typicality. A group too large for one task is split
into blocks, and the anchor is replicated to each. Members connected to the anchor are marked `settled` and need not
be compared with each other, so a group of near-duplicates takes linear time. The remaining unmatched members are
then compared with every member, one pair of blocks per task, so no link is missed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.llm.arrays import offsets_to_row_indices
from countinghouse.operators.aggregate import aggregate_by
from countinghouse.operators.joins import lookup_join
from countinghouse.sources.scratch import materialize

# Takes a block's contents and returns a predicate over row indices: which candidate rows are linked to a given row.
LinkPredicateFactory = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]
# Per-member overhead added to the content size, which caps a block's row count when members are small.
MEMBER_BYTES = 2048
# First-pass blocks are smaller by this factor, since an extra block only costs one more copy of the anchor.
FIRST_SPLIT = 4


def make_overlap_counter(
    values: np.ndarray, offsets: np.ndarray
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Given sets stored in a flat array, return a function that computes one set's intersection sizes with others."""
    _, value_indices, value_counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_shared = value_counts > 1
    shared_mask = is_shared[value_indices]
    bit_indices = (np.cumsum(is_shared) - 1)[value_indices[shared_mask]].astype(
        np.uint64
    )
    bitmaps = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (offsets_to_row_indices(offsets)[shared_mask], bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63),
    )
    return lambda row, candidate_rows: np.bitwise_count(
        bitmaps[candidate_rows] & bitmaps[row]
    ).sum(axis=1, dtype=np.int64)


def split_groups_into_components(
    members: DataFrame,
    contents: DataFrame,
    make_predicate: LinkPredicateFactory,
    block_bytes: int,
) -> DataFrame:
    """Split groups into connected components using the link predicate built by `make_predicate`.

    `members` has `anchor`, `doc_id` and `typicality`, and every anchor must be a member of its own group. `contents`
    has `doc_id`, the `content` to compare, and its size in `bytes`. The result has the same columns as `members`.
    Any two linked members of an input group share an output group, and every output group is connected.
    """
    size_in_blocks = F.sum(F.col("bytes") + MEMBER_BYTES) / block_bytes
    rows = materialize(members.join(contents, "doc_id"))
    large_groups = materialize(
        aggregate_by(
            rows, "anchor", blocks=F.ceil(size_in_blocks * FIRST_SPLIT)
        ).filter(F.col("blocks") > 1)
    )
    rows = lookup_join(rows, large_groups, ["anchor"], spread_by="doc_id").fillna(
        {"blocks": 1}
    )

    is_anchor = F.col("doc_id") == F.col("anchor")
    tile_ids = F.when(is_anchor, _index_sequence(F.col("blocks"))).otherwise(
        F.array(_hash_block_id("blocks"))
    )
    linked = _link_tiles(
        rows.withColumn("settled", is_anchor).withColumn("tile", F.explode(tile_ids)),
        make_predicate,
    )
    if not large_groups.isEmpty():
        matched = (
            linked.filter(F.col("leader") == F.col("anchor"))
            .select("anchor", "doc_id")
            .distinct()
        )
        rows = rows.filter(F.col("blocks") > 1).join(
            matched.withColumn("settled", F.lit(True)), matched.columns, "left"
        )
        rows = rows.withColumn("settled", F.coalesce("settled", is_anchor))
        unmatched_block_counts = materialize(
            aggregate_by(
                rows.filter(~F.col("settled")),
                "anchor",
                stray_blocks=F.ceil(size_in_blocks),
            )
        )
        rows = lookup_join(
            rows, unmatched_block_counts, ["anchor"], spread_by="doc_id", how="inner"
        )
        rows = rows.withColumn("blocks", F.ceil(F.col("blocks") / FIRST_SPLIT))
        linked = linked.unionByName(
            _link_tiles(_build_unmatched_tiles(rows), make_predicate)
        )
    return linked.select(
        F.col("leader").alias("anchor"), "doc_id", "typicality"
    ).distinct()


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _hash_block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(block_count_col))


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Replicate members so each unmatched block is paired with every block once. Unmatched blocks get the lower ids."""
    num_unmatched_blocks = F.col("stray_blocks")
    block_id = F.when(
        F.col("settled"), num_unmatched_blocks + _hash_block_id("blocks")
    ).otherwise(_hash_block_id("stray_blocks"))
    num_replicas = F.when(F.col("settled"), num_unmatched_blocks).otherwise(
        num_unmatched_blocks + F.col("blocks")
    )
    replicated = members.withColumn("other", F.explode(_index_sequence(num_replicas)))
    return replicated.withColumn(
        "tile",
        F.greatest(block_id, "other") * num_unmatched_blocks
        + F.least(block_id, "other"),
    )


def _link_tiles(members: DataFrame, make_predicate: LinkPredicateFactory) -> DataFrame:
    """Return each tile's newly linked members with their `leader`: the anchor or the component's most typical member."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("typicality", "descending"), ("doc_id", "descending")])
        doc_ids, anchors, is_matched = (
            tile[name].to_numpy() for name in ("doc_id", "anchor", "settled")
        )
        labels = _label_components(
            is_matched, make_predicate(tile["content"].combine_chunks())
        )
        is_newly_linked = ~is_matched & (
            (labels < 0) | (np.bincount(labels + 1)[labels + 1] > 1)
        )
        is_newly_linked |= (doc_ids == anchors) & (is_newly_linked & (labels < 0)).any()
        leaders = pa.array(np.where(labels < 0, anchors, doc_ids[labels]))
        return (
            tile.select(["anchor", "doc_id", "typicality"])
            .append_column("leader", leaders)
            .filter(is_newly_linked)
        )

    tiles = members.select(
        "anchor", "tile", "doc_id", "typicality", "settled", "content"
    ).groupBy("anchor", "tile")
    return materialize(
        tiles.applyInArrow(
            link_tile, "anchor long, doc_id long, typicality long, leader long"
        )
    )


def _label_components(
    is_matched: np.ndarray, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each row with its component's first row index, or -1 if the component has a row matched to the anchor.

    Visited rows are excluded from later candidate sets.
    """
    labels = np.full(len(is_matched), -1)
    unvisited = np.flatnonzero(~is_matched)
    frontier = np.flatnonzero(is_matched)[::-1].tolist()
    root = -1
    while len(unvisited):
        if not frontier:
            root, unvisited = unvisited[0], unvisited[1:]
            labels[root], frontier = root, [root]
        is_adjacent = is_linked(frontier.pop(), unvisited)
        labels[unvisited[is_adjacent]] = root
        frontier += unvisited[is_adjacent].tolist()
        unvisited = unvisited[~is_adjacent]
    return labels
