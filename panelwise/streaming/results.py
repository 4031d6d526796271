"""Streaming jobs for result texts: running profiles, daily findings and the current version of each result."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from panelwise.operators.feed import (
    MESSAGE_KEY,
    filter_cancellations,
    filter_upserts,
    filter_invalid_messages,
    get_latest_messages,
)
from panelwise.operators.mentions import daily_mentions
from panelwise.operators.profiling import classify_results, result_profile
from panelwise.runtime.parallel import run_concurrently
from panelwise.runtime.scratch import materialize
from panelwise.sources.schemas import RESULT_KEY
from panelwise.sources.store import Store
from panelwise.streaming.runner import for_each_batch


def maintain_site_profile(results: DataFrame, store: Store) -> DataStreamWriter:
    """Write each site's ten profile counts to ``store.site_profile`` after each batch."""
    table = store.site_profile

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.latest_version():
            table.write(batch_df, version=batch_id)
        else:
            # A retried batch is not rewritten, but it must still be evaluated for Spark to update its state store.
            batch_df.write.format("noop").mode("append").save()

    counts_df = result_profile(results, ["resulting_lab_location"])
    return for_each_batch(counts_df, store, "site_profile", write_batch, "complete")


def maintain_daily_mentions(results: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert the daily counts changed by each batch into ``store.daily_mentions``, regardless of their age."""
    table = store.daily_mentions

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = table.changes(batch_df, ["test_name", "order_date"])
        table.upsert(changes, changes.rows, batch_id)

    return for_each_batch(
        daily_mentions(results), store, "daily_mentions", upsert_batch, "update"
    )


def maintain_classified_messages(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Classify each new or corrected result and append it to ``store.classified_messages`` exactly once.

    A redelivered message has the same ``sent_at``, so deduplication only needs to read that partition.
    """
    table = store.classified_messages

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(table.unseen(batch_df, MESSAGE_KEY), batch_id)

    classified_df = classify_results(filter_upserts(feed)).select(*table.schema.names)
    return for_each_batch(classified_df, store, "classified_messages", append_batch)


def maintain_current_results(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the latest message per result in ``store.current_results``, excluding cancelled results.

    Duplicate deliveries are dropped, and invalid messages are written to ``store.quarantine``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unseen_df = store.deliveries.unseen(batch_df, MESSAGE_KEY, version=batch_id - 1)
        run_concurrently(
            store.spark,
            lambda: _upsert_latest_messages(
                get_latest_messages(unseen_df), store, batch_id
            ),
            lambda: store.quarantine.append(
                filter_invalid_messages(unseen_df), batch_id
            ),
            lambda: store.deliveries.append(unseen_df, batch_id),
        )

    return for_each_batch(feed, store, "current_results", process_batch)


def _upsert_latest_messages(
    incoming_df: DataFrame, store: Store, batch_id: int
) -> None:
    """Merge a batch's latest messages with the stored ones and upsert the latest for each result.

    Stored cancellations are included, so an out-of-order message can neither overwrite a newer
    one nor restore a cancelled result.
    """
    current_table = store.current_results
    cancelled_table = store.cancelled_results
    changes = current_table.changes(incoming_df, RESULT_KEY)
    existing_df = current_table.matching(changes, batch_id - 1).unionByName(
        cancelled_table.matching(changes, batch_id - 1)
    )
    latest_df = materialize(get_latest_messages(existing_df.unionByName(changes.rows)))
    run_concurrently(
        store.spark,
        lambda: current_table.upsert(changes, filter_upserts(latest_df), batch_id),
        lambda: cancelled_table.upsert(
            changes, filter_cancellations(latest_df), batch_id
        ),
    )
