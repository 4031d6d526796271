"""Patterns: deduplicated baskets, each with its order count as ``weight``.

Orders are repetitive, so there are far fewer patterns than orders and their number grows more slowly than the data.
Computations that depend only on a basket's items run on patterns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, try_divide

from panelwise.functions.sets import explode_items
from panelwise.functions.vocabulary import Vocabulary
from panelwise.runtime.scratch import materialize_with_metrics


def _weight(baskets: DataFrame) -> Column:
    return col("weight") if "weight" in baskets.columns else lit(1)


def deduplicate_baskets(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one weighted row per distinct set of ``items``, summing ``weight`` if it already exists."""
    return baskets.groupBy(*by, "items").agg(F.sum(_weight(baskets)).alias("weight"))


def count_orders_by_item(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_orders`` per item from weighted or unweighted baskets."""
    exploded = baskets.withColumn("item", explode_items("items"))
    return (
        exploded.groupBy(*by, "item")
        .agg(F.sum(_weight(baskets)).alias("n_orders"))
        .filter(col("item").isNotNull())
    )


@dataclass(frozen=True)
class Patterns:
    """Materialized patterns, with the original basket count and the total number of items across patterns."""

    rows: DataFrame
    n_baskets: int
    n_entries: int

    @classmethod
    def of(cls, baskets: "DataFrame | Patterns", by: Sequence[str] = ()) -> "Patterns":
        """Deduplicate baskets within each ``by`` group and materialize them in one scan. Null baskets are ignored."""
        if isinstance(baskets, cls):
            return baskets
        rows, metrics = materialize_with_metrics(
            deduplicate_baskets(baskets.filter(col("items").isNotNull()), by),
            n_baskets=F.sum("weight"),
            n_entries=F.sum(size("items")),
        )
        return cls(rows, metrics["n_baskets"] or 0, metrics["n_entries"] or 0)

    @property
    def total(self) -> Column:
        """The basket count as a literal column named ``n_baskets``."""
        return lit(self.n_baskets).cast("long").alias("n_baskets")

    def item_frequencies(self) -> DataFrame:
        """Return each item's ``n_orders`` and its ``support`` relative to ``n_baskets``."""
        counts = count_orders_by_item(self.rows).select("*", self.total)
        return counts.withColumn("support", col("n_orders") / col("n_baskets"))

    def common_items(self, min_support: float) -> Vocabulary:
        """Return the items that meet ``min_support``, most frequent first."""
        return common_items(self.rows, self.n_baskets, min_support)


def common_items(baskets: DataFrame, n_baskets: int, min_support: float) -> Vocabulary:
    """Return the items that meet ``min_support``, most frequent first.

    Item supports sum to the mean basket size, so at most ``mean size / min_support`` items are
    collected to the driver, regardless of the number of orders and distinct items.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must lie above 0 and at most at 1, got {min_support}"
        )
    frequent = count_orders_by_item(baskets).filter(
        try_divide("n_orders", lit(n_baskets)) >= min_support
    )
    ranked = sorted(frequent.collect(), key=lambda row: (-row.n_orders, row.item))
    return Vocabulary(
        [row.item for row in ranked], baskets.schema["items"].dataType.simpleString()
    )
