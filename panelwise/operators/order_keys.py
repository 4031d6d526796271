"""Consistency audits: cardinality between orders and order numbers, and completeness of batteries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_divide

from panelwise.functions.sets import collect_sorted_set
from panelwise.operators.baskets import aggregate_by_order
from panelwise.operators.components import connected_components
from panelwise.operators.patterns import Patterns, count_orders_by_item
from panelwise.runtime.filters import filter_not_null
from panelwise.runtime.joins import lookup_join
from panelwise.runtime.scratch import materialize
from panelwise.sources.schemas import ORDER_KEY


def _distinct_order_numbers(results: DataFrame) -> DataFrame:
    return (
        filter_not_null(results, *ORDER_KEY)
        .select(*ORDER_KEY, "order_number")
        .distinct()
    )


def audit_order_keys(results: DataFrame) -> DataFrame:
    """Compute histograms of order numbers per order and orders per number. Both reuse one shuffle of the input."""
    links = _distinct_order_numbers(results.filter(col("order_number") != ""))

    def count_fan_out(direction: str, *group_keys: str) -> DataFrame:
        return (
            links.groupBy(*group_keys)
            .count()
            .select(lit(direction).alias("direction"), col("count").alias("fan_out"))
        )

    fan_outs = count_fan_out("numbers_per_order", *ORDER_KEY).union(
        count_fan_out("orders_per_number", "order_number")
    )
    return fan_outs.groupBy("direction", "fan_out").agg(count("*").alias("n"))


def linked_order_groups(results: DataFrame) -> DataFrame:
    """Group orders into connected components by shared order number, each identified by its earliest order.

    Orders that share a number are linked to the earliest one rather than pairwise, so the edge count is
    linear in the number of orders.
    """
    order = struct("ordered_datetime", "patient_mrn").alias("order")
    links = materialize(_distinct_order_numbers(results)).select(order, "order_number")
    numbered_orders = links.filter(col("order_number") != "")
    shared_numbers = (
        numbered_orders.groupBy("order_number")
        .agg(F.min("order").alias("earliest"), count("*").alias("n_orders"))
        .filter(col("n_orders") > 1)
    )
    edges = lookup_join(numbered_orders, shared_numbers, ["order_number"]).select(
        "order", "earliest"
    )
    return connected_components(links.select("order").distinct(), edges).select(
        "node.patient_mrn",
        "node.ordered_datetime",
        col("component.patient_mrn").alias("first_patient_mrn"),
        col("component.ordered_datetime").alias("first_datetime"),
        col("size").alias("group_size"),
    )


def battery_completeness(results: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the fraction of each battery's orders that include each test defined for it or reported under it."""
    join_keys = ["battery_code", "test_code"]
    order_lines = filter_not_null(results, *ORDER_KEY).withColumnRenamed(
        "battery_code_ordered", "battery_code"
    )
    battery_orders = aggregate_by_order(
        order_lines.filter(col("battery_code") != ""),
        [*ORDER_KEY, "battery_code"],
        items=collect_sorted_set("test_code_ordered"),
    )
    patterns = Patterns.of(battery_orders, ["battery_code"]).rows
    reported_tests = count_orders_by_item(patterns, ["battery_code"]).toDF(
        *join_keys, "n_with_test"
    )
    totals = patterns.groupBy("battery_code").agg(
        F.sum("weight").alias("n_battery_orders")
    )
    expected_tests = (
        members.select(*join_keys).distinct().withColumn("is_member", lit(True))
    )
    return (
        expected_tests.join(reported_tests, join_keys, "full")
        .join(totals, "battery_code", "left")
        .fillna({"is_member": False, "n_battery_orders": 0, "n_with_test": 0})
        .select(*join_keys, "is_member", "n_battery_orders", "n_with_test")
        .withColumn("share", try_divide("n_with_test", "n_battery_orders"))
    )
