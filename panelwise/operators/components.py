"""Connected components of an undirected graph, by repeated contraction (Bögeholz et al., 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from panelwise.kernels.forest import label_nodes
from panelwise.runtime.joins import Lookup, lookup_join
from panelwise.runtime.scratch import materialize_with_metrics
from panelwise.runtime.settings import TASK_LIMIT


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node of its ``component`` and with the component's ``size``.

    ``nodes`` has one column of distinct scalars or flat structs, and ``edges`` has two columns of that type.

    Each iteration contracts every node into the minimum of itself and its neighbours. The first uses the
    natural node ordering, which collapses a star centred on its smallest node in one step. Later iterations use a
    new pseudo-random ordering, which shrinks any graph, including long chains, by a constant factor. Once the
    remaining edges fit within ``TASK_LIMIT``, a single task processes them, avoiding many small final iterations.
    """
    nodes = nodes.toDF("node")
    edges, n_directed_edges = _symmetrize_edges(edges.toDF("node", "other"))
    mappings = []
    while not mappings or n_directed_edges > TASK_LIMIT.get(nodes.sparkSession):
        iteration = len(mappings)
        representative = least(
            _random_priority("node", iteration),
            F.min(_random_priority("other", iteration)),
        )
        mapping = Lookup(
            edges.groupBy("node").agg(representative["node"].alias("label")), ["node"]
        )
        mappings.append(mapping)
        half_relabelled = mapping.join(edges).select(
            col("other").alias("node"), col("label").alias("other")
        )
        edges, n_directed_edges = _symmetrize_edges(
            mapping.join(half_relabelled).select(col("label").alias("node"), "other")
        )
    if n_directed_edges:
        remaining_edges = edges.filter(col("node") < col("other")).groupBy(lit(True))
        mappings.append(
            Lookup(
                remaining_edges.applyInArrow(
                    label_nodes, edges.toDF("node", "label").schema
                ),
                ["node"],
            )
        )

    labels = _resolve_component_labels(mappings)
    summaries = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return nodes.join(lookup_join(labels, summaries, ["label"]), "node", "left").select(
        "node",
        coalesce("component", "node").alias("component"),
        coalesce("size", lit(1)).alias("size"),
    )


def _random_priority(node_col: str, iteration: int) -> Column:
    priority = xxhash64(lit(iteration), node_col) if iteration else lit(0)
    return struct(priority.alias("lot"), col(node_col).alias("node"))


def _symmetrize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops, add reverse edges and deduplicate. Return the materialized edges and their count."""
    reverse = struct(col("other").alias("node"), col("node").alias("other"))
    symmetric = edges.filter(col("node") != col("other")).select(
        inline(array(struct("node", "other"), reverse))
    )
    materialized, metrics = materialize_with_metrics(
        symmetric.distinct(), n_ends=count("*")
    )
    return materialized, metrics["n_ends"]


def _resolve_component_labels(mappings: list[Lookup]) -> DataFrame:
    """Resolve each non-isolated node's final label by composing the mappings, starting with the last (smallest)."""
    final_labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        parents = mapping.rows.select(
            col("node").alias("origin"), col("label").alias("node")
        )
        resolved = final_labels.join(parents, "left").select(
            col("origin"), coalesce("label", "node")
        )
        final_labels = Lookup(resolved.toDF("node", "label"), ["node"])
    return final_labels.rows
