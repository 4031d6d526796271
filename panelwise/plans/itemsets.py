"""Frequent itemset queries over co-ordered tests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from panelwise.functions.sets import format_set
from panelwise.operators import affinity, itemsets
from panelwise.operators.baskets import order_baskets
from panelwise.operators.contrasts import mine_contrast_itemsets
from panelwise.operators.itemsets import MIN_SUPPORT
from panelwise.operators.panels import propose_panels
from panelwise.operators.patterns import Patterns
from panelwise.operators.sampling import sample_orders, required_sample_size
from panelwise.plans.outputs import open_report_store
from panelwise.sources.datasets import read_results


def _load_baskets(
    spark: SparkSession, data_dir: str, item_expr: Column | None = None
) -> DataFrame:
    return order_baskets(read_results(spark, data_dir), item_expr)


def _format_itemsets(itemsets_df: DataFrame, *columns: Column | str) -> DataFrame:
    with_size = itemsets_df.withColumn("n_items", size("items").cast("long"))
    return with_size.select(format_set("items").alias("itemset"), *columns)


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine frequent itemsets of batteries and tests, with their order counts."""
    return _format_itemsets(
        itemsets.frequent_itemsets(_load_baskets(spark, data_dir), min_support),
        "n_items",
        "freq",
    )


def itemset_support(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return frequent itemsets with their support as a fraction of all orders."""
    itemsets_df = itemsets.frequent_itemsets(
        _load_baskets(spark, data_dir), min_support
    )
    return _format_itemsets(itemsets_df, "freq", "n_baskets", "support")


def itemset_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Write frequent itemsets and their support as a text report, and read it back."""
    reports = open_report_store(spark, data_dir, output_dir, "itemset_report")
    reports.write_itemsets(
        itemsets.frequent_itemsets(_load_baskets(spark, data_dir), min_support)
    )
    return reports.read_itemsets()


def low_support_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.002, min_count: int = 10
) -> DataFrame:
    """Mine itemsets at a very low support threshold to capture specialist ordering patterns."""
    itemsets_df = itemsets.frequent_itemsets(
        _load_baskets(spark, data_dir), min_support, min_count=min_count
    )
    return _format_itemsets(itemsets_df, "n_items", "freq", "support")


def test_level_itemsets(
    spark: SparkSession, data_dir: str, max_size: int = 4
) -> DataFrame:
    """Mine frequent itemsets of up to ``max_size`` individual tests, without rolling them up into batteries."""
    itemsets_df = itemsets.frequent_itemsets(
        _load_baskets(spark, data_dir, col("test_name")), max_size=max_size
    )
    return _format_itemsets(itemsets_df, "n_items", "freq", "support")


def closed_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Losslessly reduce frequent itemsets to closed itemsets and flag the maximal ones."""
    closed_df = itemsets.find_closed_itemsets(
        itemsets.frequent_itemsets(_load_baskets(spark, data_dir), min_support)
    )
    return _format_itemsets(closed_df, "freq", "support", "is_maximal")


def site_contrast_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_ratio: float = 2.0,
    min_support: float = MIN_SUPPORT,
    min_count: int = 10,
) -> DataFrame:
    """Find frequent itemsets whose support at a site is at least ``min_ratio`` times their support elsewhere."""
    site_cols = ["resulting_lab_location"]
    baskets = order_baskets(read_results(spark, data_dir), by=site_cols)
    itemsets_df = mine_contrast_itemsets(
        baskets, site_cols, min_ratio, min_support, min_count
    )
    return _format_itemsets(
        itemsets_df, *site_cols, "freq", "support", "support_elsewhere"
    )


def sampled_itemsets(
    spark: SparkSession, data_dir: str, max_error: float = 0.01
) -> DataFrame:
    """Estimate frequent itemsets from an order-level sample sized to meet the ``max_error`` bound."""
    sample = sample_orders(
        read_results(spark, data_dir), required_sample_size(max_error, risk=1e-8)
    )
    return _format_itemsets(
        itemsets.frequent_itemsets(order_baskets(sample)),
        col("support").alias("support_estimate"),
    )


def item_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift, Jaccard similarity and the phi coefficient for each co-occurring item pair."""
    return affinity.compute_pair_affinity(
        Patterns.of(_load_baskets(spark, data_dir))
    ).drop("n_baskets")


def item_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all items into families based on their co-occurrence in orders."""
    return affinity.cluster_items(Patterns.of(_load_baskets(spark, data_dir)))


def panel_proposals(
    spark: SparkSession, data_dir: str, n_panels: int = 10
) -> DataFrame:
    """Propose new panels, ranked by the number of order entries they would save."""
    return propose_panels(_load_baskets(spark, data_dir), n_panels)
