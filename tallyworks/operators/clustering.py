"""Weighted k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, lit, struct


def fit_cluster_centres(
    points: DataFrame,
    feature_columns: Sequence[str],
    weight_column: str,
    num_clusters: int,
    seed: int = 1,
    max_steps: int = 1000,
) -> list[list[float]]:
    """Fit MLlib k-means and return the sorted cluster centres.

    Returns fewer than ``num_clusters`` centres if there are fewer distinct points. Raises
    ``RuntimeError`` if the fit does not converge in fewer than ``max_steps`` iterations.
    """
    if points.isEmpty():
        return []
    vectors = points.select(
        array_to_vector(array(*feature_columns)).alias("features"), weight_column
    )
    kmeans = KMeans(
        k=num_clusters, weightCol=weight_column, seed=seed, tol=1e-6, maxIter=max_steps
    )
    model = kmeans.fit(vectors)
    if model.summary.numIter >= max_steps:
        raise RuntimeError(f"k-means has not settled after {max_steps} steps")
    return sorted(centre.tolist() for centre in model.clusterCenters())


def nearest_centre(
    feature_columns: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    """Return a struct with the index (``number``) and ``centre`` of each row's nearest cluster."""
    candidates = []
    for index, centre in enumerate(centres):
        deltas = [
            col(name) - value
            for name, value in zip(feature_columns, centre, strict=True)
        ]
        squared_distance = sum(delta * delta for delta in deltas)
        candidates.append(
            struct(
                squared_distance,
                lit(index).alias("number"),
                lit(list(centre)).alias("centre"),
            )
        )
    return array_min(array(*candidates))
