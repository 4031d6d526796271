"""Queries on orders: their lines, baskets, sizes, items and keys."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from panelwise.functions.items import (
    ALLOWED_BATTERIES,
    EXCLUDED_BATTERIES,
    allowed_battery_or_test,
    battery_or_test,
)
from panelwise.operators import baskets, order_keys, reach
from panelwise.operators.patterns import Patterns
from panelwise.plans.outputs import open_report_store
from panelwise.sources.datasets import read_results, read_table


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's battery and test with its order key (patient and order time)."""
    return baskets.select_order_lines(read_results(spark, data_dir))


def order_items(
    spark: SparkSession, data_dir: str, excluded: Collection[str] = EXCLUDED_BATTERIES
) -> DataFrame:
    """Map each order line to its battery, falling back to the test if the battery is missing or excluded."""
    return baskets.select_order_items(
        order_lines(spark, data_dir), battery_or_test(excluded)
    )


def order_items_allowlist(
    spark: SparkSession, data_dir: str, allowed: Collection[str] = ALLOWED_BATTERIES
) -> DataFrame:
    """Map each order line to its battery if allowlisted, and to its test otherwise."""
    return baskets.select_order_items(
        order_lines(spark, data_dir), allowed_battery_or_test(allowed)
    )


def group_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate battery and test lines into one row per order."""
    return baskets.group_orders(read_results(spark, data_dir))


def order_baskets(
    spark: SparkSession, data_dir: str, excluded: Collection[str] = EXCLUDED_BATTERIES
) -> DataFrame:
    """Build one basket of distinct batteries and tests per order."""
    return baskets.format_baskets(
        baskets.order_baskets(read_results(spark, data_dir), battery_or_test(excluded))
    )


def allowlist_baskets(
    spark: SparkSession, data_dir: str, allowed: Collection[str] = ALLOWED_BATTERIES
) -> DataFrame:
    """Build baskets that keep allowlisted batteries as single items and expand the rest into tests."""
    item_expr = allowed_battery_or_test(allowed)
    return baskets.format_baskets(
        baskets.order_baskets(read_results(spark, data_dir), item_expr)
    )


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.order_baskets(read_results(spark, data_dir))


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total basket count, which is the denominator for support."""
    return baskets.order_count(_load_baskets(spark, data_dir))


def order_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by number of result lines."""
    return baskets.order_size_histogram(read_results(spark, data_dir))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by number of distinct items."""
    return baskets.basket_size_histogram(_load_baskets(spark, data_dir))


def order_size_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the histogram of result lines per order as text, and read it back."""
    reports = open_report_store(spark, data_dir, output_dir, "order_size_report")
    return reports.write_histogram("order_sizes", order_size_histogram(spark, data_dir))


def basket_size_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the histogram of distinct items per order as text, and read it back."""
    reports = open_report_store(spark, data_dir, output_dir, "basket_size_report")
    return reports.write_histogram(
        "basket_sizes", basket_size_histogram(spark, data_dir)
    )


def count_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both size histograms and join them to show how much battery rollup reduces order size."""
    output_dir = open_report_store(
        spark, data_dir, output_dir, "count_report"
    ).output_dir
    line_histogram = order_size_report(spark, data_dir, output_dir).toDF(
        "size", "n_orders_by_lines"
    )
    item_histogram = basket_size_report(spark, data_dir, output_dir).toDF(
        "size", "n_orders_by_items"
    )
    return line_histogram.join(item_histogram, "size", "full").fillna(0)


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and fraction of orders containing each battery or test, including infrequent ones."""
    return Patterns.of(_load_baskets(spark, data_dir)).item_frequencies()


def top_items(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` batteries and tests by order count."""
    return baskets.top_items(_load_baskets(spark, data_dir), k)


def approx_item_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patients per item, by month and overall, from persisted monthly summaries."""
    reports = open_report_store(spark, data_dir, output_dir, "approx_item_reach")
    return reach.item_reach(
        reports.write_table(
            "item_reach", reach.build_monthly_summaries(read_results(spark, data_dir))
        )
    )


def order_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the composite order key (patient and order time) against the source order numbers."""
    return order_keys.audit_order_keys(read_results(spark, data_dir))


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order to a connected component of orders linked by shared order numbers."""
    return order_keys.linked_order_groups(read_results(spark, data_dir))


def battery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each battery's reported tests with its definition to find discrepancies hidden by battery rollup."""
    battery_members = read_table(spark, data_dir, "battery_members")
    return order_keys.battery_completeness(
        read_results(spark, data_dir), battery_members
    )
