"""Streaming jobs that update order baskets, and the counts derived from them, as results arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from panelwise.functions.sets import collect_sorted_set, collect_set_union
from panelwise.operators.baskets import (
    order_baskets,
    select_order_items,
    aggregate_by_order,
)
from panelwise.operators.patterns import deduplicate_baskets
from panelwise.operators.rule_usage import (
    index_rules,
    count_rule_matches,
    with_rule_counts,
    with_observed_confidence,
)
from panelwise.operators.rules import RULE_KEY, mine_rules
from panelwise.runtime.parallel import run_concurrently
from panelwise.runtime.scratch import materialize
from panelwise.sources.schemas import ORDER_KEY
from panelwise.sources.store import Store
from panelwise.streaming.runner import for_each_batch


class BasketDelta:
    """The changes that one micro-batch of results makes to ``store.live_baskets``.

    Existing baskets are read from the version before this batch, so the delta is the same when the
    batch is retried after a failure.
    """

    def __init__(self, results: DataFrame, store: Store, batch_id: int):
        self._table = store.live_baskets
        self._batch_no = batch_id
        incoming_df = aggregate_by_order(
            select_order_items(results),
            items=collect_sorted_set("item"),
            n_lines=count("*"),
        )
        self._arrived = self._table.changes(incoming_df, ORDER_KEY)
        self._before = materialize(
            self._table.matching(self._arrived, version=batch_id - 1)
        )
        combined_df = self._before.unionByName(self._arrived.rows)
        self._after = aggregate_by_order(
            combined_df, items=collect_set_union("items"), n_lines=F.sum("n_lines")
        )

    def store(self) -> None:
        """Upsert the new and updated baskets."""
        self._table.upsert(self._arrived, self._after, self._batch_no)

    def change(self) -> DataFrame:
        """Return the delta as weighted baskets: -1 for a basket's previous state and +1 for its new state."""
        weighted_df = self._before.withColumn("weight", lit(-1)).unionByName(
            self._after.withColumn("weight", lit(1))
        )
        return deduplicate_baskets(weighted_df).filter(col("weight") != 0)


def maintain_baskets(results: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain one basket per order in ``store.live_baskets``, regardless of how late its rows arrive."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        BasketDelta(batch_df, store, batch_id).store()

    return for_each_batch(results, store, "live_baskets", process_batch)


def store_rules(results: DataFrame, store: Store) -> None:
    """Mine the association rules to monitor and write them to ``store.rules``, unless that table already exists."""
    if not store.rules.exists():
        store.rules.write(mine_rules(order_baskets(results)))


def monitor_rules(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Evaluate ``store.rules`` on the feed's new orders and update ``store.rule_health`` after each batch."""
    if not store.rules.exists():
        raise ValueError("store the rules before the monitor starts")
    rules = index_rules(store.rules.read(version=0).drop("support"))

    def write_rule_health(delta_df: DataFrame, batch_id: int) -> None:
        previous_df = store.rule_health.read(version=batch_id - 1).drop(
            "live_confidence"
        )
        totals_df = (
            previous_df.unionByName(
                with_rule_counts(rules.rows, count_rule_matches(delta_df, rules))
            )
            .groupBy(*RULE_KEY, "confidence")
            .agg(
                F.sum("n_antecedent").alias("n_antecedent"),
                F.sum("n_both").alias("n_both"),
            )
        )
        store.rule_health.write(
            with_observed_confidence(totals_df, "live_confidence"), version=batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delta = BasketDelta(batch_df, store, batch_id)
        run_concurrently(
            store.spark,
            delta.store,
            lambda: write_rule_health(delta.change(), batch_id),
        )

    return for_each_batch(
        feed.filter(col("message_type") == "new"), store, "rule_health", process_batch
    )
