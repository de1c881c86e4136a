"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node selects the lowest-hash node in its neighbourhood as its leader, and edges between
nodes with the same leader are dropped. The graph shrinks by a constant factor each time, so the iteration count is
logarithmic in path length, and no component needs to be collected on a single machine.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.operators.aggregate import aggregate_by
from countinghouse.operators.joins import lookup_join
from countinghouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its component ID, `leader`. The edge endpoints `a` and `b` must be non-null."""
    mappings = []
    for seed in count():
        edges = materialize(edges)
        if mappings and edges.isEmpty():
            break
        edges = materialize(_contract_local_components(edges, seed))
        mappings.append(materialize(_choose_leaders(edges, seed)))
        mapped = _map_to_leaders(
            _map_to_leaders(edges, "a", mappings[-1], spread_by="b"),
            "b",
            mappings[-1],
            spread_by="_a",
        )
        edges = (
            mapped.filter("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )

    leaders = mappings.pop()
    while mappings:
        leaders = _map_to_leaders(
            mappings.pop(), "leader", leaders, spread_by="node"
        ).select("node", "leader")
    return leaders


def _contract_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Within each Arrow batch, link every node directly to the lowest-hash node in its local component.

    Connectivity is preserved, and a component contained in one batch contracts in a single iteration.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hash_order = np.argsort(
                np.concatenate([batch["hash_a"], batch["hash_b"]]), kind="stable"
            )
            nodes = (
                pa.concat_arrays([batch["a"], batch["b"]])
                .take(hash_order)
                .dictionary_encode()
            )
            a, b = np.split(nodes.indices.to_numpy()[np.argsort(hash_order)], 2)
            root = np.arange(len(nodes.dictionary))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                {"a": nodes.dictionary, "b": nodes.dictionary.take(root)}
            )

    hashes = [
        F.xxhash64(endpoint, F.lit(seed)).alias(f"hash_{endpoint}") for endpoint in "ab"
    ]
    return edges.select("a", "b", *hashes).mapInArrow(
        contract_batches, edges.select("a", "b").schema.toNullable()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(col, F.lit(seed)).alias("hash"), F.col(col).alias("name"))
        for col in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*endpoints).alias("lower_end"),
    )
    return aggregate_by(candidates, "node", leader=F.min("lower_end")["name"])


def _map_to_leaders(
    df: DataFrame, column: str, leaders: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in `column` with its leader, if any, keeping the original value in `_<column>`."""
    joined = lookup_join(
        df, leaders.toDF(column, "_next"), [column], spread_by=spread_by
    )
    return joined.withColumns(
        {f"_{column}": F.col(column), column: F.coalesce("_next", column)}
    ).drop("_next")
