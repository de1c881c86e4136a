"""K-means with multiple initialisations, since a single run often converges to a poor local optimum."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.operators.aggregate import aggregate_by
from countinghouse.session import run_in_parallel
from countinghouse.sources.scratch import materialize

NUM_INITS = 10
# Each run continues, with no iteration limit, until no centre moves by more than this.
CONVERGENCE_TOLERANCE = 0.003
_UNLIMITED = 2**31 - 1


def nearest_centre(feature_cols: list[str], centres: np.ndarray) -> Column:
    """Return a struct of the squared `distance` to the nearest centre and its 1-based `cluster` number."""
    candidates = []
    for cluster, centre in enumerate(centres.tolist(), start=1):
        distance = " + ".join(
            f"pow({name} - ({coord:.17e}), 2)"
            for name, coord in zip(feature_cols, centre, strict=True)
        )
        candidates.append(f"struct({distance} AS distance, {cluster} AS cluster)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def fit_centres(points: DataFrame, feature_cols: list[str], k: int) -> np.ndarray:
    """Return the sorted centres of the best run with `k` non-empty clusters, or all distinct points if at most `k`."""
    distinct_points = materialize(
        aggregate_by(points, *feature_cols, weight=F.count("*"))
    )
    first_points = distinct_points.select(feature_cols).take(k + 1)
    if len(first_points) <= k:
        return np.array(sorted(first_points))
    vectors = distinct_points.select(
        array_to_vector(F.array(*feature_cols)).alias("features"), "weight"
    )

    def fit_model(seed: int) -> KMeansModel:
        # Only random initialisation guarantees k distinct centres, which matters with barely more than k points.
        init_mode = "k-means||" if seed else "random"
        kmeans = KMeans(
            k=k,
            seed=seed,
            initMode=init_mode,
            weightCol="weight",
            tol=CONVERGENCE_TOLERANCE,
            maxIter=_UNLIMITED,
        )
        return kmeans.fit(vectors)

    for model in sorted(
        run_in_parallel(points.sparkSession, fit_model, range(NUM_INITS)),
        key=lambda m: m.summary.trainingCost,
    ):
        if all(model.summary.clusterSizes):
            return np.array(
                sorted(centre.tolist() for centre in model.clusterCenters())
            )
    raise RuntimeError(f"none of {NUM_INITS} k-means runs made use of {k} clusters")
