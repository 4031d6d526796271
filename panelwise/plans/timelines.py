"""Queries over patient order histories."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from panelwise.functions.sets import format_set
from panelwise.operators import follow_ups, readings, timelines
from panelwise.operators.baskets import order_baskets
from panelwise.operators.sequences import mine_frequent_sequences
from panelwise.runtime.scratch import materialize
from panelwise.sources.datasets import read_results, read_table
from panelwise.sources.schemas import PLACEHOLDER_PATIENTS


def order_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each patient's orders, merging consecutive orders within ``gap_minutes`` into one basket."""
    sessions = timelines.order_sessions(
        order_baskets(read_results(spark, data_dir)), timedelta(minutes=gap_minutes)
    )
    return sessions.withColumn("basket", format_set("items")).drop("items")


def repeat_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each test is reordered for a patient sooner than the catalog's minimum repeat interval."""
    return timelines.repeat_testing(
        read_results(spark, data_dir), read_table(spark, data_dir, "test_catalog")
    )


def follow_up_rules(spark: SparkSession, data_dir: str, hours: int = 72) -> DataFrame:
    """Find item pairs where one is ordered after the other for the same patient within ``hours``."""
    return follow_ups.follow_up_rules(
        order_baskets(read_results(spark, data_dir)), timedelta(hours=hours)
    )


def order_sequences(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.05,
    min_patients: int = 10,
) -> DataFrame:
    """Mine frequent sequences of two or three items across patients."""
    return mine_frequent_sequences(
        materialize(order_baskets(read_results(spark, data_dir))),
        min_support,
        min_patients,
    )


def reflex_orders(
    spark: SparkSession,
    data_dir: str,
    hours: int = 72,
    min_ratio: float = 1.5,
    placeholders: Collection[str] = PLACEHOLDER_PATIENTS,
) -> DataFrame:
    """Find items prompted by a low or high result, using normal results of the same test as the baseline."""
    results = read_results(spark, data_dir)
    catalog = read_table(spark, data_dir, "test_catalog")
    return follow_ups.reflex_orders(
        results, catalog, timedelta(hours=hours), min_ratio, placeholders
    )


def abnormal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each patient's runs of consecutive low or high readings and whether they returned to normal."""
    return readings.abnormal_episodes(
        read_results(spark, data_dir), read_table(spark, data_dir, "test_catalog")
    )
