from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from countinghouse.llm import queries
from countinghouse.llm.hilbert import hilbert_keys
from countinghouse.llm.neighbours import nearest_neighbours
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import corpus

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
EVERY_TWENTIETH = "vec_id % 20 = 0"


def compute_recall(result_df, vectors: np.ndarray, k: int = 20) -> float:
    """Return recall@k against an exact search. Also assert that the scores and ranking are correct."""
    neighbours_by_query, hits = defaultdict(list), 0
    for row in result_df.orderBy("query_id", "rank").collect():
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == list(range(0, len(vectors), 20))
    for query_id, rows in neighbours_by_query.items():
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(neighbours_by_query))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_consecutive_cells_in_hilbert_order_are_adjacent(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    sorted_cells = cells[np.lexsort(hilbert_keys(cells, bits).T[::-1])]
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    result_df = queries.nearest_embeddings(spark, str(data_dir / "sf0.1"))
    assert compute_recall(result_df, np.array(table["embedding"].to_pylist())) >= 0.9


def test_recall_with_clusters_unequal_norms_and_heavily_duplicated_vector(
    shuffling_spark,
):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(30, 24))[rng.integers(30, size=4000)] + 0.3 * rng.normal(
        size=(4000, 24)
    )
    vectors = (vectors * rng.uniform(0.5, 2, (4000, 1))).astype(np.float32)
    vectors[::3] = 3 * vectors[0]
    vectors_df = corpus(shuffling_spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert (
        compute_recall(
            nearest_neighbours(vectors_df, F.expr(EVERY_TWENTIETH), block_rows=32),
            vectors,
        )
        >= 0.9
    )


def test_skips_invalid_rows_and_breaks_ties_by_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (4, [-1.0]),
        (5, [0.0, 1.0, 7.0]),
    ]
    invalid_rows = [
        (20, None),
        (40, [0.0, -0.0]),
        (60, []),
        (6, [9.0, None]),
        (7, [9.0, np.nan]),
        (8, [np.inf, 1.0]),
    ]
    vectors_df = corpus(
        spark, [*valid_rows, *invalid_rows, (None, [9.0, 9.0])], VECTORS_SCHEMA
    )
    result_df = nearest_neighbours(vectors_df, F.expr(EVERY_TWENTIETH))
    assert collect_sorted_rows(result_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 5, 0.0),
        (0, 4, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0])]])
def test_returns_empty_without_queries_or_candidates(spark, rows):
    assert (
        nearest_neighbours(
            corpus(spark, rows, VECTORS_SCHEMA), F.expr(EVERY_TWENTIETH)
        ).collect()
        == []
    )
