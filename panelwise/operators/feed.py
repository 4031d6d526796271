"""Process the change feed of new, corrected and cancelled results. Messages may be late, duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from panelwise.sources.schemas import RESULT_KEY

UPSERT_TYPES = ("new", "correct")
CANCEL_TYPE = "cancel"
MESSAGE_KEY = ("message_id",)


def _rejection_reason() -> Column:
    """Return the reason a message fails validation, or null if it is valid."""
    null_key_checks = [
        when(col(column).isNull(), f"null_{column}") for column in RESULT_KEY
    ]
    type_check = when(
        col("message_type").isin(*UPSERT_TYPES, CANCEL_TYPE), None
    ).otherwise("unknown_message_type")
    return coalesce(*null_key_checks, type_check)


def filter_valid_messages(feed: DataFrame) -> DataFrame:
    """Return messages with a complete result key and a known message type."""
    return feed.filter(_rejection_reason().isNull())


def filter_invalid_messages(feed: DataFrame) -> DataFrame:
    """Return messages that fail validation, each with its rejection ``reason``."""
    return feed.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def filter_upserts(messages: DataFrame) -> DataFrame:
    """Return messages that insert or update a result."""
    return messages.filter(col("message_type").isin(*UPSERT_TYPES))


def filter_cancellations(messages: DataFrame) -> DataFrame:
    """Return messages that cancel a result."""
    return messages.filter(col("message_type") == CANCEL_TYPE)


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest valid message per result key by ``sent_at``, breaking ties by highest ``message_id``.

    ``n_messages`` counts the valid messages per key; previously deduplicated rows contribute their existing counts.
    Uses an aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    ordering_cols = ["sent_at", "message_id"]
    payload_cols = [
        column
        for column in feed.columns
        if column not in (*RESULT_KEY, *ordering_cols, "n_messages")
    ]
    n_messages = F.sum("n_messages") if "n_messages" in feed.columns else count("*")
    return (
        filter_valid_messages(feed)
        .groupBy(*RESULT_KEY)
        .agg(
            F.max(struct(*ordering_cols, *payload_cols)).alias("winner"),
            n_messages.alias("n_messages"),
        )
        .select(*RESULT_KEY, "winner.*", "n_messages")
    )
