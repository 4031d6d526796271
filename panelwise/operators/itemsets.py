"""Frequent itemset mining.

An itemset table has the set ``items``, its count ``freq`` out of ``n_baskets``, and their ratio ``support``.

Mining uses parallel pattern growth (Han et al., 2000; Li et al., 2008). A *branch* is a row representing
``weight`` baskets that contain the set ``prefix`` and can extend it with the items in ``rest``. Branches are
partitioned by prefix, and a prefix within the task limit is mined in a single task. A larger one is
extended by another item and shuffled again, so per-task memory does not depend on the size of the data.

MLlib's ``FPGrowth`` finds the same itemsets, but it does not deduplicate baskets, holds an item's whole
tree in one task, and supports neither per-group mining nor a maximum itemset size.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from panelwise.functions.sets import to_sorted_set
from panelwise.kernels.extensions import Thresholds, mine_prefix_extensions
from panelwise.operators.patterns import Patterns, count_orders_by_item
from panelwise.runtime.joins import Lookup, equi_join
from panelwise.runtime.parallel import get_shuffle_partitions
from panelwise.runtime.scratch import materialize
from panelwise.runtime.settings import TASK_LIMIT

MIN_SUPPORT = 0.05

_log = logging.getLogger(__name__)


def validate_fraction(name: str, value: float) -> float:
    """Return ``value`` if it is in [0, 1]; otherwise raise ``ValueError``."""
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must lie between 0 and 1, got {value}")
    return value


def frequent_itemsets(
    baskets: DataFrame | Patterns,
    min_support: float = MIN_SUPPORT,
    *,
    min_count: int = 1,
    max_size: int | None = None,
    by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Mine all itemsets of up to ``max_size`` items that meet both ``min_support`` and ``min_count``.

    ``items`` holds distinct values of any orderable type. With ``by``, support is relative to each group's own
    basket count. ``num_partitions`` is the number of mining tasks and defaults to the shuffle partition count.
    Mining runs eagerly, and the result is materialized for reuse.
    """
    if min_count < 1 or (max_size is not None and max_size < 1):
        raise ValueError("min_count and max_size must be at least 1")
    thresholds = Thresholds(
        validate_fraction("min_support", min_support), min_count, max_size or math.inf
    )
    patterns = Patterns.of(baskets, by)
    _log.info("mining %d baskets at a support of %g", patterns.n_baskets, min_support)
    with_vocabulary = _make_vocabulary_transform(patterns, thresholds, by)

    codes = transform(
        "items", lambda item: array_position("vocabulary", item).cast("int")
    )
    roots = with_vocabulary(patterns.rows).select(
        *by,
        "n_baskets",
        array().cast("array<int>").alias("prefix"),
        to_sorted_set(F.filter(codes, lambda code: code > 0)).alias("rest"),
        "weight",
    )
    n_tasks = num_partitions or get_shuffle_partitions(roots.sparkSession)
    encoded_itemsets = reduce(
        DataFrame.unionByName,
        _mine_branches(roots, patterns.n_entries, thresholds, n_tasks),
    )

    items = transform(
        concat("prefix", "rest"), lambda code: element_at("vocabulary", code)
    )
    itemsets = with_vocabulary(encoded_itemsets.drop("n_baskets")).select(
        *by, sort_array(items).alias("items"), col("weight").alias("freq"), "n_baskets"
    )
    return materialize(itemsets).withColumn("support", col("freq") / col("n_baskets"))


def _make_vocabulary_transform(
    patterns: Patterns, thresholds: Thresholds, by: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds each group's ``n_baskets`` and ``vocabulary`` (frequent items, rarest first).

    A vocabulary has at most ``mean basket size / min_support`` items. Sorting rarest first reduces skew across
    prefixes: the most frequent item is in the most baskets, but has no items left to extend it.
    """
    counts = count_orders_by_item(patterns.rows, by)
    is_frequent = thresholds.reached(col("n_orders"), col("n_baskets"))
    rarest_first = sort_array(collect_list(struct("n_orders", "item")))["item"].alias(
        "vocabulary"
    )
    if by:
        totals = patterns.rows.groupBy(*by).agg(F.sum("weight").alias("n_baskets"))
        frequent = equi_join(counts, totals, by).filter(is_frequent)
        return Lookup(frequent.groupBy(*by, "n_baskets").agg(rarest_first), by).join
    vocabulary = (
        counts.select("*", patterns.total)
        .filter(is_frequent)
        .agg(rarest_first)
        .scalar()
    )
    return lambda df: df.select("*", patterns.total, vocabulary.alias("vocabulary"))


def _mine_branches(
    branches: DataFrame, n_entries: int, thresholds: Thresholds, n_tasks: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of frequent itemsets mined from branches with at most ``n_entries`` items per prefix."""
    group_keys = [name for name in branches.columns if name not in ("rest", "weight")]
    task_limit = TASK_LIMIT.get(branches.sparkSession)

    def mine_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from mine_prefix_extensions(pa.Table.from_batches(batches), thresholds)

    def mine_by_prefix(df: DataFrame) -> DataFrame:
        return (
            df.repartition(n_tasks, *group_keys)
            .groupBy(*group_keys)
            .applyInArrow(mine_group, df.schema)
        )

    while n_entries > task_limit:
        suffix = when(size("prefix") < thresholds.max_size, col("rest")).otherwise(
            F.slice("rest", 1, 0)
        )
        merged = materialize(
            extend_prefixes(branches)
            .groupBy(*group_keys, suffix.alias("rest"))
            .agg(F.sum("weight").alias("weight"))
        )
        prefix_stats = merged.groupBy(*group_keys).agg(
            F.sum("weight").alias("freq"), F.sum(size("rest")).alias("n_entries")
        )
        frequent_prefixes = Lookup(
            prefix_stats.filter(thresholds.reached(col("freq"), col("n_baskets"))),
            group_keys,
            largest=F.max("n_entries"),
        )
        exceeds_limit = col("n_entries") > task_limit
        branches_with_stats = frequent_prefixes.join(merged)
        yield mine_by_prefix(
            branches_with_stats.filter(~exceeds_limit).select(*merged.columns)
        )
        n_entries = frequent_prefixes.measures["largest"] or 0
        if n_entries <= task_limit:
            return
        yield frequent_prefixes.rows.filter(exceeds_limit).select(
            *group_keys, F.slice("prefix", 1, 0), "freq"
        ).toDF(*merged.columns)
        branches = branches_with_stats.filter(exceeds_limit).select(*merged.columns)
    yield mine_by_prefix(extend_prefixes(branches))


def extend_prefixes(branches: DataFrame) -> DataFrame:
    """Run one pattern growth step: append each item of ``rest`` to ``prefix`` in turn, keeping the items after it."""
    return (
        branches.select("*", posexplode_outer("rest").alias("position", "item"))
        .filter(col("position").isNotNull())
        .withColumns(
            {
                "prefix": concat("prefix", array("item")),
                "rest": F.slice("rest", col("position") + 2, size("rest")),
            }
        )
        .drop("position", "item")
    )


def find_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the itemsets with no superset of equal ``freq``, flagged ``is_maximal`` if no superset is frequent.

    Support is anti-monotone, so only supersets that are one item larger need to be checked.
    """
    supersets = (
        itemsets.withColumn("item", explode("items"))
        .groupBy(array_remove("items", col("item")).alias("items"))
        .agg(F.max("freq").alias("superset_freq"))
    )
    return (
        itemsets.join(supersets, "items", "left")
        .filter(~col("freq").eqNullSafe(col("superset_freq")))
        .withColumn("is_maximal", col("superset_freq").isNull())
        .drop("superset_freq")
    )
