"""Aggregate result rows into orders and baskets of distinct items.

A *basket* table has one row per order with a set ``items``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    desc,
    flatten,
    posexplode,
    size,
    sort_array,
    struct,
)

from panelwise.functions.items import battery_or_test
from panelwise.functions.sets import collect_sorted_set, format_set
from panelwise.operators.patterns import count_orders_by_item
from panelwise.runtime.filters import filter_not_null
from panelwise.sources.schemas import ORDER_KEY


def select_order_lines(results: DataFrame, key: Sequence[str] = ORDER_KEY) -> DataFrame:
    """Select the order key, battery and test from rows with no nulls in the order key."""
    return filter_not_null(results, *key).select(*key, "battery_name", "test_name")


def select_order_items(
    results: DataFrame, item: Column | None = None, key: Sequence[str] = ORDER_KEY
) -> DataFrame:
    """Add ``item`` (by default ``battery_or_test()``) and drop rows with a null item or order key column."""
    return filter_not_null(
        results.withColumn("item", battery_or_test() if item is None else item),
        *key,
        "item"
    )


def aggregate_by_order(
    df: DataFrame, key: Sequence[str] = ORDER_KEY, **aggregates: Column
) -> DataFrame:
    """Group by the order key and compute the named aggregates.

    Spark uses sort-based aggregation to collect rows into arrays. The input is nearly sorted by time, so
    putting the timestamp first in the grouping key makes that sort cheap.
    """
    group_cols = sorted(key, key=lambda column: column != "ordered_datetime")
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return df.groupBy(*group_cols).agg(*agg_exprs).select(*key, *aggregates)


def order_baskets(
    results: DataFrame,
    item: Column | None = None,
    key: Sequence[str] = ORDER_KEY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build one basket per order, or per order and ``by`` group. The ``by`` columns may contain nulls.

    Items are deduplicated before the shuffle, so even a very large order shuffles at most one
    copy of each item per task.
    """
    return aggregate_by_order(
        select_order_items(results, item, key),
        [*key, *by],
        items=collect_sorted_set("item"),
    )


def format_baskets(
    baskets: DataFrame, *extra_cols: str, key: Sequence[str] = ORDER_KEY
) -> DataFrame:
    """Format baskets for display, with the items as a ``basket`` string and their count as ``n_items``."""
    return baskets.select(
        *key,
        format_set("items").alias("basket"),
        size("items").cast("long").alias("n_items"),
        *extra_cols
    )


def group_orders(results: DataFrame, key: Sequence[str] = ORDER_KEY) -> DataFrame:
    """Collect each order's sorted (battery, test) ``lines``, preserving duplicates and nulls.

    Very large orders consist mostly of duplicates, so lines are shuffled as counts and only expanded
    in the final row. An order's counts span multiple partitions, so they are repartitioned by order key
    first; otherwise partial aggregation would build an array for almost every line.
    """
    line_counts = (
        select_order_lines(results, key)
        .groupBy(*key, "battery_name", "test_name")
        .count()
        .repartition(*key)
    )
    copies = array_repeat(struct("battery_name", "test_name"), col("count").cast("int"))
    return aggregate_by_order(
        line_counts,
        key,
        lines=flatten(sort_array(collect_list(copies))),
        n_lines=F.sum("count"),
    )


def order_count(baskets: DataFrame) -> DataFrame:
    """Return a single row with the total ``n_baskets``, including single-item baskets."""
    return baskets.agg(count("*").alias("n_baskets"))


def order_size_histogram(
    results: DataFrame, key: Sequence[str] = ORDER_KEY
) -> DataFrame:
    """Count orders by their number of result rows."""
    sizes = (
        select_order_lines(results, key).groupBy(*key).agg(count("*").alias("n_lines"))
    )
    return sizes.groupBy("n_lines").agg(count("*").alias("n_orders"))


def basket_size_histogram(baskets: DataFrame) -> DataFrame:
    """Count orders by their number of distinct items."""
    return baskets.groupBy(size("items").cast("long").alias("n_items")).agg(
        count("*").alias("n_orders")
    )


def top_items(baskets: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` items by order count with their rank as ``position``, breaking ties by name."""
    top_k = count_orders_by_item(baskets).orderBy(desc("n_orders"), "item").limit(k)
    ranking = sort_array(collect_list(struct(-col("n_orders"), "item", "n_orders")))
    return (
        top_k.agg(ranking.alias("ranking"))
        .select(posexplode("ranking").alias("index", "leader"))
        .select(
            "leader.item",
            "leader.n_orders",
            (col("index") + 1).cast("long").alias("position"),
        )
    )
