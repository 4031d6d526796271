"""Score orders for audit by how improbable their combination of items is.

Normal ordering is modelled as a dependency tree (based on Chow and Liu, 1968): each item depends on its
*parent*, the more frequent item it is most correlated with. An order gets a high anomaly score if it contains
a rare item, an item without its usual parent, or a parent without an item that nearly always co-occurs with it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc,
    explode,
    lit,
    log2,
    struct,
    when,
)

from panelwise.operators.affinity import build_directed_pairs
from panelwise.operators.patterns import Patterns, count_orders_by_item
from panelwise.runtime.joins import lookup_join
from panelwise.runtime.ranking import with_running_total
from panelwise.runtime.scratch import materialize


def fit_dependencies(patterns: Patterns) -> DataFrame:
    """Return each item's ``parent`` and its probability with (``p_with``) and without (``p_without``) that parent.

    A pseudocount of 0.5 is added to each outcome to avoid zero probabilities.
    """
    is_more_frequent = struct("n_other", "other") > struct("n_item", "item")
    abs_correlation = coalesce(F.abs("phi"), lit(0.0))
    parents = (
        build_directed_pairs(patterns)
        .filter(is_more_frequent)
        .groupBy("item")
        .agg(F.max(struct(abs_correlation, "other", "n_other", "n_both")).alias("best"))
        .select(
            "item", col("best.other").alias("parent"), "best.n_other", "best.n_both"
        )
    )
    n_both = col("n_both")
    n_parent = col("n_other")
    return (
        count_orders_by_item(patterns.rows)
        .join(parents, "item", "left")
        .fillna(0, ["n_other", "n_both"])
        .select(
            "item",
            "parent",
            ((n_both + 0.5) / (n_parent + 1)).alias("p_with"),
            ((col("n_orders") - n_both + 0.5) / (patterns.total - n_parent + 1)).alias(
                "p_without"
            ),
        )
    )


def _bits(probability: Column) -> Column:
    return -log2(probability)


def score_patterns(patterns: Patterns, model: DataFrame) -> DataFrame:
    """Add each pattern's negative log-likelihood in bits (``surprise``) and least likely item (``oddest_item``).

    The sum over all known items is computed as the score of the empty basket plus a correction for each
    item present, so the cost of scoring a basket is proportional to its own size.
    """
    absent_bits_with = _bits(1 - col("p_with"))
    absent_bits_without = _bits(1 - col("p_without"))
    empty_basket_bits = model.agg(F.sum(absent_bits_without)).scalar()
    parent_terms = model.groupBy(col("parent").alias("item")).agg(
        F.sum(absent_bits_with - absent_bits_without).alias("as_parent")
    )
    item_terms = model.join(parent_terms, "item", "left").fillna(0.0, ["as_parent"])

    probability = when(array_contains("items", col("parent")), col("p_with")).otherwise(
        col("p_without")
    )
    return (
        lookup_join(
            patterns.rows.withColumn("item", explode("items")), item_terms, ["item"]
        )
        .groupBy("items", "weight")
        .agg(
            F.sum(_bits(probability) - _bits(1 - probability) + col("as_parent")).alias(
                "correction"
            ),
            F.min(struct(probability, "item"))["item"].alias("oddest_item"),
        )
        .select(
            "items",
            "weight",
            F.round(empty_basket_bits + col("correction"), 6).alias("surprise"),
            "oddest_item",
        )
    )


def score_baskets(baskets: DataFrame) -> DataFrame:
    """Fit the model on materialized baskets and score them; ``tail_share`` is the fraction scoring at least as high."""
    patterns = Patterns.of(baskets)
    scored = score_patterns(patterns, materialize(fit_dependencies(patterns)))
    ranked = with_running_total(
        scored, "n_as_surprising", col("weight"), [desc("surprise")]
    )
    tail_share = (col("n_as_surprising") / patterns.total).alias("tail_share")
    return lookup_join(
        baskets,
        ranked.select("items", "surprise", tail_share, "oddest_item"),
        ["items"],
    )
