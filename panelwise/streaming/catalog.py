"""Registry of streaming jobs, keyed by target table name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from panelwise.sources.schemas import LAB_FEED_SCHEMA, LAB_RESULTS_SCHEMA
from panelwise.sources.store import Store
from panelwise.streaming import itemsets, orders, results


class StreamSpec(NamedTuple):
    """A streaming job's input schema and the function that builds its writer."""

    schema: StructType
    maintain: Callable[[DataFrame, Store], DataStreamWriter]


STREAMS = {
    "site_profile": StreamSpec(LAB_RESULTS_SCHEMA, results.maintain_site_profile),
    "daily_mentions": StreamSpec(LAB_RESULTS_SCHEMA, results.maintain_daily_mentions),
    "live_baskets": StreamSpec(LAB_RESULTS_SCHEMA, orders.maintain_baskets),
    "frequent_itemsets": StreamSpec(
        LAB_RESULTS_SCHEMA, itemsets.maintain_frequent_itemsets
    ),
    "classified_messages": StreamSpec(
        LAB_FEED_SCHEMA, results.maintain_classified_messages
    ),
    "current_results": StreamSpec(LAB_FEED_SCHEMA, results.maintain_current_results),
    "rule_health": StreamSpec(LAB_FEED_SCHEMA, orders.monitor_rules),
}
