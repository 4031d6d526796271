"""Queries that replay a table through a streaming job and return the table that the job maintains.

Rerunning with the same ``output_dir`` resumes the stream where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from panelwise.functions.sets import format_set
from panelwise.operators.baskets import format_baskets
from panelwise.operators.rules import format_rules
from panelwise.plans.outputs import open_table_store
from panelwise.sources.datasets import read_results
from panelwise.sources.schemas import ORDER_KEY, RESULT_KEY
from panelwise.streaming import orders, results
from panelwise.streaming.itemsets import maintain_frequent_itemsets
from panelwise.streaming.runner import run_available_now, replay_table

_ORDER_LINE_COLUMNS = (*ORDER_KEY, "battery_name", "test_name")


def stream_result_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each site's result profile as results arrive."""
    store = open_table_store(spark, output_dir, "stream_result_profile")
    stream_df = replay_table(
        store, data_dir, "lab_results", ("result", "resulting_lab_location")
    )
    run_available_now(results.maintain_site_profile(stream_df, store))
    return store.site_profile.read()


def stream_daily_mentions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally count findings and their negations per test and day, including late-arriving results."""
    store = open_table_store(spark, output_dir, "stream_daily_mentions")
    stream_df = replay_table(
        store, data_dir, "lab_results", ("result", "test_name", "ordered_datetime")
    )
    run_available_now(results.maintain_daily_mentions(stream_df, store))
    return store.daily_mentions.read()


def stream_classified_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the feed's results on arrival, storing each message exactly once."""
    store = open_table_store(spark, output_dir, "stream_classified_results")
    run_available_now(
        results.maintain_classified_messages(
            replay_table(store, data_dir, "lab_feed"), store
        )
    )
    return store.classified_messages.read()


def stream_current_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest version of each result, handling out-of-order corrections and cancellations."""
    store = open_table_store(spark, output_dir, "stream_current_results")
    run_available_now(
        results.maintain_current_results(
            replay_table(store, data_dir, "lab_feed"), store
        )
    )
    columns = ("message_id", "patient_mrn", "test_name", "result", "n_messages")
    return store.current_results.read().select(*RESULT_KEY, *columns)


def stream_order_baskets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build order baskets from results that arrive hours or weeks apart."""
    store = open_table_store(spark, output_dir, "stream_order_baskets")
    run_available_now(
        orders.maintain_baskets(
            replay_table(store, data_dir, "lab_results", _ORDER_LINE_COLUMNS), store
        )
    )
    return format_baskets(store.live_baskets.read(), "n_lines")


def stream_frequent_itemsets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain frequent itemsets of up to three items as results arrive and baskets grow."""
    store = open_table_store(spark, output_dir, "stream_frequent_itemsets")
    run_available_now(
        maintain_frequent_itemsets(
            replay_table(store, data_dir, "lab_results", _ORDER_LINE_COLUMNS), store
        )
    )
    return store.frequent_itemsets.read().select(
        format_set("items").alias("itemset"), "freq", "support"
    )


def stream_rule_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the rules mined from stored results against new orders in the feed."""
    store = open_table_store(spark, output_dir, "stream_rule_monitor")
    orders.store_rules(read_results(spark, data_dir), store)
    run_available_now(
        orders.monitor_rules(replay_table(store, data_dir, "lab_feed"), store)
    )
    return format_rules(
        store.rule_health.read(),
        "confidence",
        "n_antecedent",
        "n_both",
        "live_confidence",
    )
