"""Co-occurrence metrics for item pairs, including rare ones, and clustering of strongly associated items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
)

from panelwise.operators.components import connected_components
from panelwise.operators.patterns import Patterns, count_orders_by_item
from panelwise.runtime.parallel import spread
from panelwise.runtime.scratch import materialize

_STRIPE_SIZE = 64


def count_item_pairs(patterns: Patterns) -> DataFrame:
    """Count co-occurrences (``n_both``) for every pair ``item_a`` < ``item_b`` that shares a basket.

    Pairs are generated once per distinct basket and partially aggregated map-side. Wide baskets are
    first split into stripes of leading items, which are distributed across tasks.
    """
    stripes = (
        patterns.rows.filter(size("items") > 1)
        .withColumn(
            "start", explode(sequence(lit(1), size("items"), lit(_STRIPE_SIZE)))
        )
        .select(F.slice("items", "start", size("items")).alias("tail"), "weight")
    )
    return (
        spread(stripes)
        .select(
            "*",
            posexplode(F.slice("tail", 1, _STRIPE_SIZE)).alias("position", "item_a"),
        )
        .withColumn(
            "item_b", explode(F.slice("tail", col("position") + 2, size("tail")))
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("n_both"))
    )


def compute_pair_affinity(patterns: Patterns) -> DataFrame:
    """Compute counts, lift, Jaccard similarity and phi correlation for all co-occurring item pairs."""
    item_counts = materialize(count_orders_by_item(patterns.rows))
    n_a, n_b, n_both, total = (
        col(name).cast("double") for name in ("n_a", "n_b", "n_both", "n_baskets")
    )
    return (
        count_item_pairs(patterns)
        .join(item_counts.toDF("item_a", "n_a"), "item_a", "left")
        .join(item_counts.toDF("item_b", "n_b"), "item_b", "left")
        .select("item_a", "item_b", "n_a", "n_b", "n_both", patterns.total)
        .withColumns(
            {
                "lift": total * n_both / (n_a * n_b),
                "jaccard": n_both / (n_a + n_b - n_both),
                "phi": try_divide(
                    total * n_both - n_a * n_b,
                    sqrt(n_a * n_b * (total - n_a) * (total - n_b)),
                ),
            }
        )
    )


def build_directed_pairs(patterns: Patterns) -> DataFrame:
    """Return each pair in both directions: ``item``, ``other``, their counts, ``n_both``, ``n_baskets`` and ``phi``."""
    directions = [
        struct(
            col(f"item_{src}").alias("item"),
            col(f"item_{dst}").alias("other"),
            col(f"n_{src}").alias("n_item"),
            col(f"n_{dst}").alias("n_other"),
        )
        for src, dst in ("ab", "ba")
    ]
    return compute_pair_affinity(patterns).select(
        inline(array(*directions)), "n_both", "n_baskets", "phi"
    )


def cluster_items(
    patterns: Patterns, min_pair_count: int = 3, min_jaccard: float = 0.25
) -> DataFrame:
    """Cluster all items into connected components of high-affinity pairs; ``family`` is the cluster's smallest item."""
    edges = compute_pair_affinity(patterns).filter(
        (col("n_both") >= min_pair_count) & (col("jaccard") >= min_jaccard)
    )
    clusters = connected_components(
        count_orders_by_item(patterns.rows).select("item"),
        edges.select("item_a", "item_b"),
    )
    return clusters.toDF("item", "family", "family_size")
