"""Propose new panels: itemsets that could be ordered with one entry instead of several."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, from_json, lit, size, when

from panelwise.functions.sets import format_set
from panelwise.functions.vocabulary import Vocabulary
from panelwise.operators.containment import ItemsetIndex
from panelwise.operators.itemsets import MIN_SUPPORT, frequent_itemsets
from panelwise.operators.patterns import Patterns
from panelwise.runtime.scratch import create_literal_df, materialize

_PROPOSAL_SCHEMA = (
    "round_no bigint, panel string, n_orders bigint, entries_saved bigint"
)


def propose_panels(
    baskets: DataFrame, n_panels: int = 10, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Greedily select up to ``n_panels`` frequent itemsets, each saving the most remaining order entries.

    A selected panel's items are removed from baskets that contain all of them, so savings are not double-counted.
    Each iteration is one job that recounts all candidates on the distinct bitmasks; only the top row is collected
    to the driver.
    """
    if n_panels < 1:
        raise ValueError(f"n_panels must be at least 1, got {n_panels}")
    patterns = Patterns.of(baskets)
    candidates = ItemsetIndex(
        frequent_itemsets(patterns, min_support)
        .filter(size("items") > 1)
        .select("items"),
        "items",
    )
    masks = materialize(candidates.masks(patterns.rows))

    proposals, selected_masks = [], []
    while len(proposals) < n_panels:
        remaining = masks.withColumn(
            "mask",
            _remove_panel_items(col("mask"), selected_masks, candidates.vocabulary),
        )
        best = (
            candidates.match(remaining)
            .groupBy("required")
            .agg(F.sum("weight").alias("n_orders"))
            .withColumn("items", candidates.vocabulary.members(col("required")))
            .withColumns(
                {
                    "panel": format_set("items"),
                    "entries_saved": col("n_orders") * (size("items") - 1),
                }
            )
            .orderBy(desc("entries_saved"), "panel")
            .first()
        )
        if best is None:
            break
        selected_masks.append(best.required)
        proposals.append(
            (len(selected_masks), best.panel, best.n_orders, best.entries_saved)
        )
    return create_literal_df(masks.sparkSession, proposals, _PROPOSAL_SCHEMA)


def _remove_panel_items(
    mask: Column, panel_masks: list[list[int]], vocabulary: Vocabulary
) -> Column:
    """Clear each panel's bits from ``mask`` in order, skipping panels whose bits are not all still set."""

    def remove_panel(acc: Column, panel_mask: Column) -> Column:
        return when(
            vocabulary.covers(acc, panel_mask), vocabulary.without(acc, panel_mask)
        ).otherwise(acc)

    return aggregate(
        from_json(lit(str(panel_masks)), "array<array<bigint>>"), mask, remove_panel
    )
