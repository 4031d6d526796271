"""Cluster orders into a few types based on the items they contain."""

from typing import NamedTuple

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelwise.learning.clustering import with_clusters
from panelwise.operators.patterns import Patterns, count_orders_by_item
from panelwise.runtime.joins import Lookup


class OrderTypes(NamedTuple):
    """The baskets with their ``cluster_no``, and each cluster's size and item shares."""

    baskets: DataFrame
    contents: DataFrame


def cluster_baskets(
    baskets: DataFrame, k: int = 8, n_features: int = 2**12, seed: int = 0
) -> OrderTypes:
    """Cluster materialized baskets using k-means on their binary item vectors.

    Every item, however rare, is hashed to one of ``n_features`` dimensions, so no vocabulary is needed.
    Baskets are deduplicated before the model is fitted and applied.
    """
    hashing_tf = HashingTF(
        inputCol="items", outputCol="features", numFeatures=n_features, binary=True
    )
    points = with_clusters(hashing_tf.transform(Patterns.of(baskets).rows), k, seed)
    clusters = Lookup(points.select("items", "weight", "cluster_no"), ["items"])
    return OrderTypes(
        clusters.join(baskets).drop("weight"), _summarize_clusters(clusters.rows)
    )


def _summarize_clusters(patterns: DataFrame) -> DataFrame:
    sizes = patterns.groupBy("cluster_no").agg(F.sum("weight").alias("cluster_size"))
    share = (col("n_orders") / col("cluster_size")).alias("share")
    counts = count_orders_by_item(patterns, ["cluster_no"]).join(sizes, "cluster_no")
    return counts.select("cluster_no", "cluster_size", "item", "n_orders", share)
