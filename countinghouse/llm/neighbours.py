"""Approximate maximum inner product search using shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

1. An extra coordinate gives all candidates the same norm, reducing the problem to nearest neighbour search.
2. Each curve has its own random projection and shift. Candidates and queries are sorted along it by range
   partitioning and split into equal-sized blocks.
3. On every curve, a query probes the blocks within the search radius of its own block. The results are merged and
   ranked by the exact inner product of the original vectors.

The radius is calibrated by brute-force search on a bounded sample of queries: it is the smallest value that achieves
the target recall on that sample. It is small for clustered vectors and large for unstructured ones.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    from_bytes,
    concat_ranges,
    offsets_to_row_indices,
)
from countinghouse.llm.hilbert import hilbert_keys
from countinghouse.operators.dedupe import keep_first
from countinghouse.operators.joins import lookup_join
from countinghouse.operators.keys import with_ordered_key
from countinghouse.sources.scratch import materialize

GRID_BITS = 6
# Maximum number of query blocks grouped with one candidate block, and the number of queries scored per batch.
BLOCKS_PER_TILE, QUERIES_AT_ONCE = 32, 256
# Neighbour lists store negated scores, so an ascending sort orders by highest score, then smallest id.
_NEIGHBOURS_SCHEMA = (
    "search_id long, found array<struct<negated: double, vec_id: long>>"
)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    *,
    k: int = 20,
    recall: float = 0.96,
    curves: int = 4,
    curve_dimensions: int = 16,
    block_rows: int = 512,
    calibration_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find `k` approximate nearest neighbours for each row of `vectors` (`vec_id`, `embedding`) matching `is_query`.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision inner product. Self-matches are
    excluded and ties are broken by smallest id. `recall` is the approximate fraction of true neighbours returned, as
    measured on a sample of up to `calibration_queries` queries.

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite component. Shorter
    vectors are zero-padded. Rows are deduplicated, and each distinct query vector is searched only once. Other columns
    are ignored, and empty input returns an empty result.
    """
    valid_df = _filter_valid_vectors(vectors, is_query)
    queries = (
        valid_df.filter("is_query")
        .select(F.col("vec_id").alias("query_id"), "vector")
        .distinct()
    )
    unique_queries = materialize(
        queries.groupBy("vector").agg(F.min("query_id").alias("vec_id"))
    )
    # Fetch one extra neighbour to allow for a self-match. Duplicates of a vector beyond this limit can never rank.
    top_k = k + 1
    candidates = materialize(
        keep_first(
            valid_df.select("vector", "vec_id").distinct(),
            ["vector"],
            "vec_id",
            rows=top_k,
        )
    )
    points = candidates.withColumn("is_query", F.lit(False)).union(
        unique_queries.withColumn("is_query", F.lit(True))
    )

    norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, component: F.hypot(acc, component)
    )
    num_points, dimensions, max_norm = points.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    add_curve_keys = partial(
        _compute_curve_keys,
        _CurveProjections(curves, curve_dimensions, dimensions or 1, max_norm, seed),
    )
    indexed_df = with_ordered_key(
        points.mapInArrow(
            add_curve_keys, f"{_nullable_schema_ddl(points)}, curve int, key binary"
        ),
        "position",
        "key",
    )
    indexed_df = indexed_df.withColumn(
        "block", F.expr(f"(position - 1 - curve * {num_points}L) DIV {block_rows}")
    )

    sample = (
        unique_queries.orderBy(F.xxhash64("vec_id", F.lit(seed)))
        .limit(calibration_queries)
        .toArrow()
    )
    radius = _calibrate_search_radius(
        recall, _brute_force_search(sample, candidates, top_k), indexed_df
    )
    block_results = _search_windows(
        indexed_df, radius, (num_points - 1) // block_rows, top_k
    )

    vector_results = unique_queries.join(
        _merge_top_k(block_results, top_k, curves),
        F.col("vec_id") == F.col("search_id"),
    )
    query_results = lookup_join(
        queries,
        materialize(vector_results.select("vector", "found")),
        ["vector"],
        spread_by="query_id",
    )
    neighbours = F.slice(
        F.filter("found", lambda neighbour: neighbour["vec_id"] != F.col("query_id")),
        1,
        k,
    )
    return query_results.select("query_id", F.posexplode(neighbours)).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        (0.0 - F.col("col.negated")).alias("score"),
    )


def _nullable_schema_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()


def _filter_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").alias("vector"),
        is_query.alias("is_query"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    return df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_columns: int = 0
) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded to the longest vector and at least `min_columns`."""
    values, offsets = flatten_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max(initial=min_columns)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


class _CurveProjections:
    """Random projections and shifts that map vectors to the grid cells of each curve."""

    def __init__(
        self,
        curves: int,
        curve_dimensions: int,
        dimensions: int,
        max_norm: float,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        self._dimensions = dimensions
        self._longest = max_norm
        bases = np.linalg.qr(
            rng.normal(size=(curves, dimensions + 1, curve_dimensions))
        ).Q
        # Scale so that each projected coordinate of a unit vector has a standard deviation of 1/8 of the grid width.
        self._projections = bases * np.sqrt(dimensions + 1) / 8
        self._shifts = rng.uniform(7 / 16, 9 / 16, (curves, 1, bases.shape[2]))

    def cells(self, vectors: pa.Array, is_query: np.ndarray) -> np.ndarray:
        scaled = _to_padded_matrix(vectors, self._dimensions) / self._longest
        scaled[is_query] /= np.maximum(
            np.linalg.norm(scaled[is_query], axis=1, keepdims=True), 1e-300
        )
        extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        projected = (
            np.column_stack([scaled, extra_coord]) @ self._projections + self._shifts
        )
        return np.clip(projected * 2**GRID_BITS, 0, 2**GRID_BITS - 1).astype(np.uint8)


def _compute_curve_keys(
    curves: _CurveProjections, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each point once per `curve` with a sort `key`, suffixed with the id so that skewed cells can be split."""
    for batch in batches:
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        id_bytes = (
            batch["vec_id"].to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8)
        )
        for curve, cells in enumerate(curves.cells(batch["vector"], is_query)):
            curve_ids = np.full(len(batch), curve, np.uint8)
            keys = np.column_stack(
                [curve_ids, hilbert_keys(cells, GRID_BITS), id_bytes, is_query]
            )
            keys = from_bytes(
                keys, np.arange(len(batch) + 1) * keys.shape[1], pa.binary()
            )
            yield batch.append_column(
                "curve", pa.array(curve_ids, pa.int32())
            ).append_column("key", keys)


def _select_top_k(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, top_k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the `top_k` nearest candidates for each query.

    Candidates are shortlisted by matrix multiplication. Its rounding error depends on a vector's position in the
    matrix, so shortlisted scores are recomputed in component order to give a pair the same score in every block.
    """
    ids = candidates["vec_id"].to_numpy()
    candidate_matrix = _to_padded_matrix(candidates["vector"]).T.copy()
    for batch in queries.to_batches(QUERIES_AT_ONCE) if len(ids) else []:
        query_matrix = _to_padded_matrix(batch["vector"], len(candidate_matrix))[
            :, : len(candidate_matrix)
        ]
        approx_scores = query_matrix @ candidate_matrix
        kth = max(len(ids) - top_k, 0)
        tolerance = (
            1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(candidate_matrix).max()
        )
        query_idx, candidate_idx = np.nonzero(
            approx_scores
            >= (np.partition(approx_scores, kth)[:, kth] - tolerance)[:, None]
        )
        neg_scores = np.zeros(len(query_idx))
        for query_values, candidate_values in zip(
            query_matrix.T, candidate_matrix, strict=True
        ):
            neg_scores -= query_values[query_idx] * candidate_values[candidate_idx]
        offsets = np.searchsorted(query_idx, np.arange(len(query_matrix) + 1))
        sizes = np.minimum(np.diff(offsets), top_k)
        top_idx = np.lexsort(
            [ids[candidate_idx], neg_scores, offsets_to_row_indices(offsets)]
        )[concat_ranges(offsets[:-1], sizes)]
        neighbours = pa.StructArray.from_arrays(
            [neg_scores[top_idx], ids[candidate_idx[top_idx]]], ["negated", "vec_id"]
        )
        neighbour_lists = pa.ListArray.from_arrays(sizes_to_offsets(sizes), neighbours)
        yield pa.record_batch({"search_id": batch["vec_id"], "found": neighbour_lists})


def _merge_top_k(partial_results: DataFrame, top_k: int, curves: int) -> DataFrame:
    """Merge neighbour lists per query. A curve's lists are disjoint, so only the `top_k` by first entry can matter."""
    top_lists = keep_first(
        partial_results.filter(F.size("found") > 0),
        ["search_id", "curve"],
        F.col("found")[0],
        rows=top_k,
    )
    nearest = F.slice(
        F.sort_array(F.flatten(F.collect_list("found"))), 1, top_k * curves
    )
    return top_lists.groupBy("search_id").agg(
        F.slice(F.array_distinct(nearest), 1, top_k).alias("found")
    )


def _brute_force_search(
    sample: pa.Table, candidates: DataFrame, top_k: int
) -> DataFrame:
    """Return the exact neighbours of a small query sample as (`search_id`, `vec_id`) pairs."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _select_top_k(sample, batch, top_k)

    neighbours = _merge_top_k(
        candidates.mapInArrow(search_partition, _NEIGHBOURS_SCHEMA).withColumn(
            "curve", F.lit(0)
        ),
        top_k,
        curves=1,
    )
    return neighbours.select(
        "search_id", F.explode("found.vec_id").alias("vec_id")
    ).filter("search_id <> vec_id")


def _calibrate_search_radius(
    recall: float, ground_truth: DataFrame, indexed_df: DataFrame
) -> int:
    """Return the smallest radius, in blocks, that covers `recall` of the true neighbours on at least one curve."""
    query_blocks = indexed_df.filter("is_query").select(
        F.col("vec_id").alias("search_id"), "curve", F.col("block").alias("home")
    )
    # Broadcast size is bounded by the sample: one row per true neighbour per curve.
    true_neighbours = query_blocks.join(F.broadcast(ground_truth), "search_id")
    pairs = indexed_df.filter("NOT is_query").join(
        F.broadcast(true_neighbours), ["vec_id", "curve"]
    )
    block_distances = pairs.groupBy("search_id", "vec_id").agg(
        F.min(F.abs(F.col("block") - F.col("home"))).alias("gap")
    )
    return block_distances.agg(F.ceil(F.percentile("gap", recall))).first()[0] or 0


def _search_windows(
    indexed_df: DataFrame, radius: int, last_block: int, top_k: int
) -> DataFrame:
    """Return the nearest candidates for each query, `curve` and block within `radius`."""

    def search_tile(key: tuple, tile: pa.Table) -> pa.Table:
        result_batches = list(
            _select_top_k(
                tile.filter(tile["is_query"]),
                tile.filter(pc.invert(tile["is_query"])),
                top_k,
            )
        )
        if not result_batches:
            return pa.table({})
        table = pa.Table.from_batches(result_batches)
        return table.append_column("curve", pa.repeat(key[0], len(table)))

    probe_blocks = F.sequence(
        F.greatest(F.col("home") - radius, F.lit(0)),
        F.least(F.col("home") + radius, F.lit(last_block)),
    )
    probes = (
        indexed_df.filter("is_query")
        .withColumnRenamed("block", "home")
        .withColumn("block", F.explode(probe_blocks))
    )
    probes = probes.withColumn(
        "tile", F.expr(f"(home - block + {radius}) DIV {BLOCKS_PER_TILE}")
    )
    tiles = F.sequence(F.lit(0), F.lit(2 * radius // BLOCKS_PER_TILE))
    candidates = indexed_df.filter("NOT is_query").withColumn("tile", F.explode(tiles))
    columns = ["curve", "block", "tile", "is_query", "vec_id", "vector"]
    combined_df = candidates.select(columns).union(probes.select(columns))
    return combined_df.groupBy("curve", "block", "tile").applyInArrow(
        search_tile, f"{_NEIGHBOURS_SCHEMA}, curve int"
    )
