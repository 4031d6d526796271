"""Mine itemsets that distinguish one group's orders from all others (emerging patterns; Dong and Li, 1999)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from panelwise.operators.containment import ItemsetIndex
from panelwise.operators.itemsets import MIN_SUPPORT, frequent_itemsets
from panelwise.operators.patterns import Patterns


def mine_contrast_itemsets(
    baskets: DataFrame,
    by: Sequence[str],
    min_ratio: float = 2.0,
    min_support: float = MIN_SUPPORT,
    min_count: int = 10,
) -> DataFrame:
    """Return each group's frequent itemsets whose support is at least ``min_ratio`` times that outside the group.

    ``support_elsewhere`` is exact even below the support threshold, because each itemset is recounted over all baskets.
    """
    patterns = Patterns.of(baskets, by)
    group_itemsets = frequent_itemsets(
        patterns, min_support, min_count=min_count, by=by
    )
    index = ItemsetIndex(group_itemsets.select("items").distinct(), "items")
    global_counts = (
        index.match(index.masks(patterns.rows))
        .groupBy("set_no")
        .agg(F.sum("weight").alias("freq_overall"))
    )
    support_elsewhere = try_divide(
        col("freq_overall") - col("freq"), patterns.n_baskets - col("n_baskets")
    )
    return (
        group_itemsets.join(index.rows.join(global_counts, "set_no"), "items")
        .select(*group_itemsets.columns, support_elsewhere.alias("support_elsewhere"))
        .filter(col("support") >= min_ratio * col("support_elsewhere"))
    )
