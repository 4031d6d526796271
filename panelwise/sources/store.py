"""Tables maintained by the refresh and streaming jobs."""

from pyspark.sql import SparkSession

from panelwise.runtime import files
from panelwise.sources.schemas import LAB_FEED_SCHEMA, LAB_RESULTS_SCHEMA, schema_to_ddl
from panelwise.sources.versioned import VersionedTable

_RESULT_SCHEMA = schema_to_ddl(LAB_RESULTS_SCHEMA)
_RESULT_KEY_SCHEMA = (
    "order_number string, ordered_datetime timestamp_ntz, test_code_ordered string"
)
_MESSAGE_SCHEMA = schema_to_ddl(LAB_FEED_SCHEMA)
_BASKET_SCHEMA = (
    "patient_mrn string, ordered_datetime timestamp_ntz, items array<string>"
)
_RULE_SCHEMA = "antecedent array<string>, consequent string"


class _Table:
    """Descriptor for a table in the store subfolder of the same name. Set ``keep_first`` if jobs reread version 0."""

    def __init__(
        self, schema: str, time_column: str | None = None, keep_first: bool = False
    ):
        self.schema = schema
        self.time_column = time_column
        self.keep_first = keep_first

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, store: "Store | None", owner: type) -> "VersionedTable | _Table":
        if store is None:
            return self
        return VersionedTable(
            store.spark,
            files.join(store.folder, self.name),
            self.schema,
            self.time_column,
        )


class Store:
    """A folder of versioned tables. Use a separate store per job, since tables do not support concurrent writers."""

    # Lab results with the feed applied.
    results = _Table(_RESULT_SCHEMA, "ordered_datetime")

    # Columns of the original extract that the refresh jobs need, stored so they can read individual partitions.
    extracted_texts = _Table(f"{_RESULT_KEY_SCHEMA}, result string", "ordered_datetime")
    extracted_lines = _Table(
        f"{_RESULT_KEY_SCHEMA}, patient_mrn string, battery_name string, test_name string",
        "ordered_datetime",
    )

    # All delivered feed messages, and those that could not be applied. Both tables are deduplicated.
    deliveries = _Table("message_id bigint, sent_at timestamp_ntz", "sent_at")
    quarantine = _Table(f"{_MESSAGE_SCHEMA}, reason string", "sent_at")

    # The latest message per result. Cancellations are kept as tombstones so that late messages cannot undo them.
    current_results = _Table(
        f"{_MESSAGE_SCHEMA}, n_messages bigint", "ordered_datetime"
    )
    cancelled_results = _Table(
        f"{_MESSAGE_SCHEMA}, n_messages bigint", "ordered_datetime"
    )

    # The value and category of every new or corrected result in the feed.
    classified_messages = _Table(
        "message_id bigint, sent_at timestamp_ntz, test_name string, value string, category string",
        "sent_at",
    )

    # The result profile per month and per site, and findings per test and day.
    monthly_profile = _Table(
        "result_month date, label string, n bigint", "result_month", keep_first=True
    )
    site_profile = _Table("resulting_lab_location string, label string, n bigint")
    daily_mentions = _Table(
        "test_name string, order_date date, n_present bigint, n_present_no bigint, n_detect bigint, n_detect_no bigint",
        "order_date",
    )

    # One basket per order: ``baskets`` is refreshed from the feed, ``live_baskets`` covers the lines streamed so far.
    baskets = _Table(_BASKET_SCHEMA, "ordered_datetime")
    live_baskets = _Table(f"{_BASKET_SCHEMA}, n_lines bigint", "ordered_datetime")

    # Running counts of frequent and near-frequent itemsets, and the itemsets that are currently frequent.
    itemset_counts = _Table("items array<string>, freq bigint, is_tracked boolean")
    frequent_itemsets = _Table("items array<string>, freq bigint, support double")

    # Mined association rules and their observed confidence on incoming orders.
    rules = _Table(
        f"{_RULE_SCHEMA}, support double, confidence double", keep_first=True
    )
    rule_health = _Table(
        f"{_RULE_SCHEMA}, confidence double, n_antecedent bigint, n_both bigint, live_confidence double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        if not folder:
            raise ValueError("a folder for the stored tables is required")
        self.spark = spark
        self.folder = folder

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. Keep or delete the checkpoint together with the tables."""
        return files.join(self.folder, "checkpoints", stream_name)

    def obsolete_folders(self) -> list[str]:
        """Return the data folders that are no longer needed, across all tables."""
        tables = [
            member for member in vars(Store).values() if isinstance(member, _Table)
        ]
        return [
            folder
            for table in tables
            for folder in getattr(self, table.name).obsolete_folders(table.keep_first)
        ]
