"""Mine small itemsets over sparse, high-cardinality items, such as product or specimen numbers.

There can be too many frequent items to collect, and a single skewed basket can hold a large share of all
rows, so neither is ever collected in one place.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    least,
    lit,
    posexplode_outer,
    size,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from panelwise.functions.sets import collect_sorted_set
from panelwise.runtime.filters import filter_not_null
from panelwise.runtime.joins import Lookup, BloomFilter
from panelwise.runtime.parallel import estimate_partition_count
from panelwise.runtime.scratch import materialize, materialize_with_metrics
from panelwise.runtime.settings import TASK_ROWS


def mine_sparse_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    *,
    min_count: int,
    max_size: int,
    wide_above: int = 256,
) -> DataFrame:
    """Mine itemsets of up to ``max_size`` items found in at least ``min_count`` baskets, from one row per item.

    Each iteration extends only the frequent prefixes by one item. A wide basket (more than ``wide_above`` rows)
    enumerates only the items shared by at least ``min_count`` wide baskets. A frequent itemset with any of its
    other items must also occur in a narrow basket, so it is found there and then looked up in the wide
    baskets. Counts are exact in both cases.
    """
    if min_count < 1 or max_size < 1:
        raise ValueError("min_count and max_size must be at least 1")
    basket_items = filter_not_null(df, basket_col, item_col).select(
        col(basket_col).alias("basket"), col(item_col).alias("item")
    )
    basket_sizes, metrics = materialize_with_metrics(
        basket_items.groupBy("basket").count(),
        n_baskets=count("*"),
        n_wide=count_if(col("count") > wide_above),
        n_rows=zeroifnull(F.sum("count")),
    )
    wide_baskets = None
    if metrics["n_wide"]:
        wide_baskets = _WideBaskets(
            basket_items,
            basket_sizes.filter(col("count") > wide_above).select("basket"),
            min_count,
        )
        basket_items = wide_baskets.spelled_out
    spark = df.sparkSession
    basket_items = basket_items.repartition(
        estimate_partition_count(spark, metrics["n_rows"]), "basket"
    )
    projected_baskets = materialize(
        basket_items.groupBy("basket")
        .agg(collect_sorted_set("item").alias("rest"))
        .drop("basket")
    )

    prefix_cols, levels, hot_item_hashes = [], [], []
    hot_items_agg = collect_set(
        when(col("freq") > TASK_ROWS.get(spark), xxhash64("item_1"))
    )
    while True:
        prefix_cols = [*prefix_cols, f"item_{len(prefix_cols) + 1}"]
        candidates = _explode_next_item(projected_baskets, prefix_cols[-1])
        n_partitions = estimate_partition_count(
            spark, projected_baskets.agg(F.sum(size("rest"))).first()[0] or 0
        )
        counts = _count_itemsets(candidates, prefix_cols, n_partitions, hot_item_hashes)
        if wide_baskets:
            counts = wide_baskets.complete(
                materialize(counts), prefix_cols, n_partitions
            )
        frequent = Lookup(
            counts.filter(col("freq") >= min_count), prefix_cols, common=hot_items_agg
        )
        if len(prefix_cols) == 1:
            hot_item_hashes = frequent.measures["common"]
        levels.append(frequent.rows.select(array(*prefix_cols).alias("items"), "freq"))
        if frequent.is_empty or len(prefix_cols) == max_size:
            break
        # Bloom filter false positives only produce infrequent itemsets, which the next iteration drops.
        bloom_filter = BloomFilter(frequent.rows, prefix_cols)
        projected_baskets = (
            frequent.join(candidates, "semi")
            if bloom_filter.is_crowded
            else bloom_filter.passing(candidates)
        )
    itemsets = reduce(DataFrame.union, levels).withColumn(
        "n_baskets", lit(metrics["n_baskets"]).cast("long")
    )
    return itemsets.withColumn("support", try_divide("freq", "n_baskets"))


def _explode_next_item(df: DataFrame, output_col: str) -> DataFrame:
    """Explode ``rest`` into ``output_col``, keeping only the subsequent items in ``rest``."""
    exploded = df.select(
        "*", posexplode_outer("rest").alias("position", output_col)
    ).filter(col(output_col).isNotNull())
    return exploded.withColumn(
        "rest", F.slice("rest", col("position") + 2, size("rest"))
    ).drop("position")


def _count_itemsets(
    candidates: DataFrame,
    prefix_cols: list[str],
    n_partitions: int,
    hot_item_hashes: list[int],
) -> DataFrame:
    """Compute each itemset's ``freq``. ``hot_item_hashes`` identifies items that exceed the per-task row limit.

    Most multi-item sets occur once, so map-side aggregation would only waste memory and they are repartitioned
    first. Single items and sets of hot items do benefit from it, and repartitioning them would cause skew.
    """

    def count_by_prefix(df: DataFrame) -> DataFrame:
        return df.groupBy(*prefix_cols).agg(count("*").alias("freq"))

    if len(prefix_cols) == 1:
        return count_by_prefix(candidates)
    if not hot_item_hashes:
        return count_by_prefix(candidates.repartition(n_partitions, *prefix_cols))
    is_hot = least(*(xxhash64(name).isin(hot_item_hashes) for name in prefix_cols))
    return count_by_prefix(
        candidates.filter(~is_hot).repartition(n_partitions, *prefix_cols)
    ).union(count_by_prefix(candidates.filter(is_hot)))


class _WideBaskets:
    """The items of wide baskets, split into those enumerated as candidates and those counted by lookup."""

    def __init__(self, basket_items: DataFrame, wide_keys: DataFrame, min_count: int):
        wide_lookup = Lookup(wide_keys, ["basket"])
        self.members = materialize(wide_lookup.join(basket_items, "semi").distinct())
        shared_items = Lookup(
            self.members.groupBy("item").count().filter(col("count") >= min_count),
            ["item"],
        )
        self.spelled_out = wide_lookup.join(basket_items, "anti").unionByName(
            shared_items.join(self.members, "semi")
        )
        self.left_out = Lookup(shared_items.join(self.members, "anti"), ["item"])

    def complete(
        self, counts: DataFrame, prefix_cols: list[str], n_partitions: int
    ) -> DataFrame:
        """Add the wide-basket occurrences skipped during enumeration (fewer than ``min_count`` per item)."""
        exploded_item = explode(array(*prefix_cols))
        candidate_baskets = (
            self.left_out.join(counts.withColumn("item", exploded_item))
            .select(*prefix_cols, "basket")
            .distinct()
        )
        matches = (
            candidate_baskets.withColumn("item", exploded_item)
            .join(self.members, ["basket", "item"], "semi")
            .groupBy(*prefix_cols, "basket")
            .count()
            .filter(col("count") == len(prefix_cols))
            .select(*prefix_cols, lit(1).alias("freq"))
        )
        repartitioned = counts.unionByName(matches).repartition(
            n_partitions, *prefix_cols
        )
        return repartitioned.groupBy(*prefix_cols).agg(F.sum("freq").alias("freq"))
