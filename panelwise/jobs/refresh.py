"""Incrementally refresh the stored results, profile, baskets and rules from the message feed.

``results`` is the extracted snapshot of the result table, and ``feed`` contains all messages since then. Each
job initializes its tables from ``results`` on the first run, then reads only the partitions affected by the feed.
Writes are committed atomically and are idempotent, overwriting rows rather than incrementing them. A job can
therefore be rerun on the same store after an interruption, after completion, or when new messages arrive.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, when

from panelwise.functions.clock import truncate_to_month
from panelwise.operators.baskets import order_baskets, select_order_lines
from panelwise.operators.feed import (
    MESSAGE_KEY,
    filter_upserts,
    filter_invalid_messages,
    filter_valid_messages,
    get_latest_messages,
)
from panelwise.operators.profiling import label_results
from panelwise.operators.rules import RULE_KEY, mine_rules
from panelwise.runtime.filters import filter_not_null
from panelwise.runtime.joins import Lookup
from panelwise.runtime.parallel import run_concurrently
from panelwise.runtime.scratch import materialize, temporary_scratch
from panelwise.sources.schemas import ORDER_KEY, RESULT_KEY
from panelwise.sources.store import Store
from panelwise.sources.versioned import VersionedTable


def _initialize_table(table: VersionedTable, build_df: Callable[[], DataFrame]) -> None:
    """Write the table's initial version if it does not exist yet."""
    if not table.exists():
        table.write(build_df())


def merge_feed(results: DataFrame, feed: DataFrame, store: Store) -> DataFrame:
    """Merge the feed's inserts, corrections and cancellations into the stored results and return the updated table."""
    table = store.results
    quarantine = store.quarantine
    with temporary_scratch(store.spark):
        latest_changes, *_ = run_concurrently(
            store.spark,
            lambda: table.changes(get_latest_messages(feed), RESULT_KEY),
            lambda: _initialize_table(table, lambda: results),
            lambda: quarantine.append(
                quarantine.unseen(filter_invalid_messages(feed), MESSAGE_KEY)
            ),
        )
        table.upsert(latest_changes, filter_upserts(latest_changes.rows))
    return table.read()


def _with_result_month(df: DataFrame) -> DataFrame:
    return df.withColumn("result_month", truncate_to_month("ordered_datetime"))


def _build_monthly_profile(results: DataFrame) -> DataFrame:
    return (
        _with_result_month(label_results(results))
        .groupBy("result_month", "label")
        .agg(count("*").alias("n"))
    )


def refresh_profile(results: DataFrame, feed: DataFrame, store: Store) -> DataFrame:
    """Refresh the profile for the months affected by the feed, and return the initial and current counts.

    A month's new counts are its initial counts, minus the results the feed supersedes, plus those it upserts.
    Only results referenced by a message are reclassified, and reruns never double-count.
    """
    table = store.monthly_profile
    texts = store.extracted_texts
    with temporary_scratch(store.spark):
        _initialize_table(texts, lambda: results)
        latest_changes, _ = run_concurrently(
            store.spark,
            lambda: texts.changes(
                _with_result_month(get_latest_messages(feed)),
                RESULT_KEY,
                months=collect_set(table.period),
            ),
            lambda: _initialize_table(
                table, lambda: table.clustered(_build_monthly_profile(texts.read()))
            ),
        )
        periods = latest_changes.measures["months"]
        superseded_df = texts.matching(latest_changes)
        counts = (
            table.read(periods, version=0)
            .unionByName(
                _build_monthly_profile(superseded_df).withColumn("n", -col("n"))
            )
            .unionByName(_build_monthly_profile(filter_upserts(latest_changes.rows)))
            .groupBy("result_month", "label")
            .agg(F.sum("n").alias("n"))
        )
        table.write(table.clustered(counts.filter(col("n") > 0)), periods)

    before_df = table.read(version=0).withColumnRenamed("n", "n_before")
    after_df = table.read().withColumnRenamed("n", "n_after")
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .fillna(0)
        .groupBy("result_month", "label")
        .agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
    )


def _rebuild_affected_baskets(
    lines: VersionedTable, feed: DataFrame, baskets: VersionedTable
) -> tuple[Lookup, DataFrame]:
    """Return the orders affected by the feed, and rebuilt baskets for those that are still non-empty.

    A correction can move a result to another patient. Affected orders therefore include the result's original
    order in the extracted ``lines`` and every order a message assigned it to, even if that message was superseded.
    """
    latest_changes = lines.changes(get_latest_messages(feed), RESULT_KEY)
    old_order_keys = lines.matching(latest_changes).select(*ORDER_KEY)
    new_order_keys = filter_upserts(filter_valid_messages(feed)).select(*ORDER_KEY)
    affected_orders = baskets.changes(
        filter_not_null(old_order_keys.union(new_order_keys), *ORDER_KEY).distinct(),
        ORDER_KEY,
    )
    unchanged_lines = latest_changes.join(
        lines.matching(lines.changes(affected_orders.rows, ORDER_KEY)), "anti"
    )
    return affected_orders, order_baskets(
        select_order_lines(unchanged_lines).union(
            select_order_lines(filter_upserts(latest_changes.rows))
        )
    )


def refresh_rules(results: DataFrame, feed: DataFrame, store: Store) -> DataFrame:
    """Refresh the baskets and then the rules, and return a comparison of the initial and current rules.

    The new rules are merged into the rule table: changed rules are replaced and dropped rules are deleted.
    """
    lines = store.extracted_lines
    baskets = store.baskets
    rules = store.rules
    with temporary_scratch(store.spark):
        _initialize_table(lines, lambda: results)
        (affected_orders, rebuilt_baskets), _ = run_concurrently(
            store.spark,
            lambda: _rebuild_affected_baskets(lines, feed, baskets),
            lambda: _initialize_table(
                baskets, lambda: baskets.clustered(order_baskets(lines.read()))
            ),
        )
        run_concurrently(
            store.spark,
            lambda: _initialize_table(
                rules, lambda: mine_rules(baskets.read(version=0))
            ),
            lambda: baskets.upsert(affected_orders, rebuilt_baskets),
        )
        new_rules = materialize(mine_rules(baskets.read()).select(*rules.schema.names))
        rules.upsert(
            rules.changes(
                rules.read().union(new_rules).select(*RULE_KEY).distinct(), RULE_KEY
            ),
            new_rules,
        )
    return compare_rules(rules.read(version=0), rules.read())


def compare_rules(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Full outer join two rule tables and label each rule's ``status`` as added, dropped or kept."""

    def select_suffixed_measures(rules: DataFrame, suffix: str) -> DataFrame:
        return rules.select(
            *RULE_KEY,
            *(
                col(name).alias(f"{name}_{suffix}")
                for name in ("support", "confidence")
            ),
        )

    status = (
        when(col("support_before").isNull(), "added")
        .when(col("support_after").isNull(), "dropped")
        .otherwise("kept")
    )
    joined_df = select_suffixed_measures(before_df, "before").join(
        select_suffixed_measures(after_df, "after"), list(RULE_KEY), "full"
    )
    return joined_df.withColumn("status", status)
