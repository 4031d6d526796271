"""Weighted k-means that is robust to initialization."""

import numpy as np
from pyspark.ml.clustering import BisectingKMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_from_arrays

from panelwise.runtime.scratch import materialize_with_metrics

_MIN_FINE_CLUSTERS = 64
_FINE_CLUSTER_FACTOR = 3


def with_clusters(points: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Cluster ``features`` weighted by ``weight``, adding a ``cluster_no`` below ``k``; 0 has the largest total weight.

    With few centroids, k-means often converges to a poor local optimum. To avoid this, bisecting k-means first
    produces many more clusters than needed, and their weighted centroids are then merged.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    distinct_points, metrics = materialize_with_metrics(
        points.groupBy("features")
        .agg(F.sum("weight").alias("weight"))
        .sortWithinPartitions("features"),
        n_points=count("*"),
    )
    if metrics["n_points"] < 2:
        return points.withColumn("cluster_no", lit(0))

    n_fine_clusters = min(
        max(_MIN_FINE_CLUSTERS, _FINE_CLUSTER_FACTOR * k), metrics["n_points"]
    )
    model = BisectingKMeans(
        k=n_fine_clusters, weightCol="weight", maxIter=4, seed=seed
    ).fit(distinct_points)
    weights = dict(
        model.transform(distinct_points)
        .groupBy("prediction")
        .agg(F.sum("weight"))
        .collect()
    )
    fine_ids = sorted(weights)
    merged_ids = merge_clusters(
        np.array(model.clusterCenters())[fine_ids],
        np.array([weights[i] for i in fine_ids]),
        k,
    )
    cluster_map = map_from_arrays(lit(fine_ids), lit(merged_ids.tolist()))
    return (
        model.transform(points)
        .withColumn("cluster_no", cluster_map[col("prediction")])
        .drop("prediction")
    )


def merge_clusters(centroids: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the merged cluster ID of each centroid, with IDs assigned in descending order of weight.

    The pair that least increases the within-cluster sum of squares is merged (Ward, 1963) until ``k`` remain.
    """
    centroids, weights, labels = (
        centroids.astype(float),
        weights.astype(float),
        np.arange(len(centroids)),
    )
    while len(centroids) > k:
        gram_matrix = centroids @ centroids.T
        squared_distances = (
            np.add.outer(gram_matrix.diagonal(), gram_matrix.diagonal())
            - 2 * gram_matrix
        )
        cost = (
            squared_distances
            * np.outer(weights, weights)
            / np.add.outer(weights, weights)
        )
        np.fill_diagonal(cost, np.inf)
        target, source = sorted(np.unravel_index(cost.argmin(), cost.shape))
        centroids[target] = np.average(
            centroids[[target, source]], axis=0, weights=weights[[target, source]]
        )
        weights[target] += weights[source]
        centroids = np.delete(centroids, source, axis=0)
        weights = np.delete(weights, source)
        labels = np.where(labels == source, target, labels - (labels > source))
    return np.argsort(np.argsort(-weights, kind="stable"))[labels]
