"""Incrementally maintain exact counts of small frequent itemsets as baskets are added and updated.

Every single item is counted, along with the empty itemset, whose count is the number of baskets. Larger
itemsets are counted only among *tracked* items: those with at least half the minimum support when they were
last selected. A batch normally just adds its delta to these counts. Only when an untracked item becomes
frequent are the tracked items reselected and their itemsets recounted from the stored baskets.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    explode,
    lit,
    size,
    transform,
    try_divide,
)
from pyspark.sql.streaming import DataStreamWriter

from panelwise.functions.vocabulary import Vocabulary
from panelwise.operators.itemsets import MIN_SUPPORT, extend_prefixes
from panelwise.operators.patterns import deduplicate_baskets
from panelwise.runtime.parallel import spread, run_concurrently
from panelwise.runtime.scratch import materialize
from panelwise.sources.store import Store
from panelwise.streaming.orders import BasketDelta
from panelwise.streaming.runner import for_each_batch


def maintain_frequent_itemsets(
    results: DataFrame,
    store: Store,
    min_support: float = MIN_SUPPORT,
    max_size: int = 3,
) -> DataStreamWriter:
    """Write the frequent itemsets of up to ``max_size`` items to ``store.frequent_itemsets`` after each batch."""
    if not 0 < min_support <= 1 or max_size < 2:
        raise ValueError(
            "min_support must lie above 0 and at most at 1, and max_size must be at least 2"
        )

    def write_itemsets(delta_df: DataFrame, batch_id: int) -> None:
        counts_df = _update_counts(
            store, materialize(delta_df), batch_id - 1, min_support, max_size
        )
        store.itemset_counts.write(counts_df, version=batch_id)
        support_df = _with_support(store.itemset_counts.read(version=batch_id))
        store.frequent_itemsets.write(
            support_df.filter(col("support") >= min_support), version=batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delta = BasketDelta(batch_df, store, batch_id)
        run_concurrently(
            store.spark, delta.store, lambda: write_itemsets(delta.change(), batch_id)
        )

    return for_each_batch(results, store, "frequent_itemsets", process_batch)


def _update_counts(
    store: Store,
    delta_df: DataFrame,
    previous_version: int,
    min_support: float,
    max_size: int,
) -> DataFrame:
    """Return the itemset counts of ``previous_version`` with a batch's delta applied."""
    previous_df = store.itemset_counts.read(version=previous_version)
    singletons_df = _merge_counts(
        previous_df.filter(size("items") <= 1), _explode_singletons(delta_df)
    )
    candidates = (
        _with_support(singletons_df)
        .filter(col("is_tracked") | (col("support") >= min_support / 2))
        .collect()
    )

    if any(row.support >= min_support and not row.is_tracked for row in candidates):
        tracked_rows = [row for row in candidates if row.support >= min_support / 2]
        stored_baskets_df = store.live_baskets.read(version=previous_version).select(
            "items", lit(1).alias("weight")
        )
        base_counts_df = singletons_df
        baskets_df = stored_baskets_df.unionByName(delta_df)
    else:
        tracked_rows = [row for row in candidates if row.is_tracked]
        base_counts_df = singletons_df.unionByName(
            previous_df.filter(size("items") > 1)
        )
        baskets_df = delta_df
    tracked_items = Vocabulary(sorted(row["items"][0] for row in tracked_rows))
    counts_df = _merge_counts(
        base_counts_df, _count_tracked_itemsets(baskets_df, tracked_items, max_size)
    )
    return counts_df.withColumn(
        "is_tracked", tracked_items.restrict("items") == col("items")
    )


def _with_support(counts_df: DataFrame) -> DataFrame:
    """Return the non-empty itemsets with a ``support`` column: their count divided by the empty itemset's count."""
    n_baskets = counts_df.filter(size("items") == 0).agg(F.max("freq")).scalar()
    return counts_df.filter(size("items") > 0).withColumn(
        "support", try_divide("freq", n_baskets)
    )


def _explode_singletons(baskets_df: DataFrame) -> DataFrame:
    singletons = transform("items", lambda item: array(item))
    return _as_counts(
        baskets_df, explode(array_append(singletons, F.slice("items", 1, 0)))
    )


def _count_tracked_itemsets(
    baskets_df: DataFrame, tracked_items: Vocabulary, max_size: int
) -> DataFrame:
    """Count the itemsets of two to ``max_size`` tracked items, enumerating them once per distinct basket."""
    distinct_df = spread(
        deduplicate_baskets(
            baskets_df.withColumn("items", tracked_items.codes("items"))
        )
    )
    empty_prefixes_df = distinct_df.select(
        F.slice("items", 1, 0).alias("prefix"), col("items").alias("rest"), "weight"
    )
    itemsets_by_size = [extend_prefixes(empty_prefixes_df)]
    while len(itemsets_by_size) < max_size:
        itemsets_by_size.append(extend_prefixes(itemsets_by_size[-1]))
    totals_df = (
        reduce(DataFrame.union, itemsets_by_size[1:])
        .groupBy("prefix")
        .agg(F.sum("weight").alias("weight"))
    )
    return _as_counts(totals_df, transform("prefix", tracked_items.item))


def _as_counts(weighted_df: DataFrame, itemset: Column) -> DataFrame:
    return weighted_df.select(
        itemset.alias("items"),
        col("weight").alias("freq"),
        lit(False).alias("is_tracked"),
    )


def _merge_counts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    grouped = left_df.unionByName(right_df).groupBy("items")
    return grouped.agg(
        F.sum("freq").alias("freq"), bool_or("is_tracked").alias("is_tracked")
    )
