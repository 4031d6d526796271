"""Follow-up analysis: items ordered for a patient within a time window after an order or a result."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from panelwise.functions.clock import interval, time_bucket
from panelwise.functions.measures import wilson_bound
from panelwise.functions.sets import explode_items
from panelwise.functions.vocabulary import Vocabulary
from panelwise.operators.baskets import order_baskets
from panelwise.operators.patterns import common_items
from panelwise.operators.quantities import NORMAL, classify_by_reference_range
from panelwise.runtime.filters import filter_not_null
from panelwise.runtime.joins import lookup_join
from panelwise.runtime.parallel import run_concurrently
from panelwise.runtime.scratch import materialize, materialize_with_metrics
from panelwise.sources.schemas import PLACEHOLDER_PATIENTS

FOLLOW_UP_WINDOW = timedelta(hours=72)

_STANDARD_ERRORS = 2


def follow_up_rules(
    baskets: DataFrame, within: timedelta = FOLLOW_UP_WINDOW, min_support: float = 0.01
) -> DataFrame:
    """Compute how often an order for one frequent item is followed by an order for another, for the same patient."""
    encoded, vocabulary = _encode_baskets(baskets, min_support)
    return filter_not_null(
        _compute_follow_up_rates(encoded, encoded, within), "follower"
    ).select(
        vocabulary.item(col("cause")).alias("first_item"),
        vocabulary.item(col("follower")).alias("next_item"),
        col("n_orders").alias("n_first"),
        "n_followed",
        col("rate").alias("confidence"),
    )


def reflex_orders(
    results: DataFrame,
    catalog: DataFrame,
    within: timedelta = FOLLOW_UP_WINDOW,
    min_ratio: float = 1.5,
    placeholder_mrns: Collection[str] = PLACEHOLDER_PATIENTS,
) -> DataFrame:
    """Compare each item's follow-up rate after low or high results with normal results, with no minimum support.

    ``rate`` is the fraction of orders with that outcome that are followed by the item. ``rate_ratio`` divides it
    by the rate after normal outcomes, and is null if the item never follows one. ``ratio_floor`` is a lower bound
    on the ratio given sampling error; it discounts one occurrence for selection bias, since only observed pairs
    are reported. ``is_prompted`` is true if that bound is at least ``min_ratio``. Placeholder patients are counted
    separately and never flagged as prompted.
    """
    is_placeholder = (
        col("patient_mrn").isin(list(placeholder_mrns)).alias("is_placeholder")
    )
    outcome = struct(col("catalog_name").alias("test_name"), "level", is_placeholder)
    baskets, outcomes = run_concurrently(
        results.sparkSession,
        lambda: materialize(order_baskets(results)),
        lambda: materialize(
            order_baskets(classify_by_reference_range(results, catalog), outcome)
        ),
    )
    rates = _compute_follow_up_rates(outcomes, baskets, within).select(
        "cause.*", col("follower").alias("next_item"), "n_orders", "n_followed", "rate"
    )
    test_keys = ["test_name", "is_placeholder"]
    normal = rates.filter(col("level") == NORMAL)
    normal_counts = normal.filter(col("next_item").isNull()).select(
        *test_keys, col("n_orders").alias("n_normal")
    )
    baseline = normal.select(
        *test_keys,
        "next_item",
        col("n_followed").alias("n_usual"),
        col("rate").alias("usual_rate"),
    )
    abnormal = filter_not_null(rates, "next_item").filter(col("level") != NORMAL)
    rate_lower_bound = wilson_bound(
        col("n_followed") - 1, col("n_orders"), -_STANDARD_ERRORS
    )
    ratio_lower_bound = rate_lower_bound / wilson_bound(
        zeroifnull("n_usual"), col("n_normal"), _STANDARD_ERRORS
    )
    joined = abnormal.join(normal_counts, test_keys, "left").join(
        baseline, [*test_keys, "next_item"], "left"
    )
    return joined.select(
        *rates.columns,
        (col("rate") / col("usual_rate")).alias("rate_ratio"),
        ratio_lower_bound.alias("ratio_floor"),
        ((ratio_lower_bound >= min_ratio) & ~col("is_placeholder"))
        .eqNullSafe(True)
        .alias("is_prompted"),
    )


def with_follow_up_items(
    events: DataFrame, baskets: DataFrame, within: timedelta
) -> DataFrame:
    """Add ``followers`` to materialized events: the items ordered for the patient up to ``within`` later.

    Avoids a range join of events to baskets, so the cost per order does not grow with a patient's order count.
    Time is bucketed into intervals of length ``within``. An item is a follow-up if its last order in the event's
    bucket is after the event, or its first order in the next bucket is inside the window. Each event checks only
    those two timestamps per item.
    """
    join_keys = ["slot", "patient_mrn"]
    order_time = col("ordered_datetime")
    bucket = time_bucket("ordered_datetime", within)
    item_bounds = (
        baskets.withColumn("slot", bucket)
        .withColumn("item", explode_items("items"))
        .filter(col("item").isNotNull())
        .withColumn("slots_ahead", explode(lit([0, 1])))
        .groupBy(
            (col("slot") - col("slots_ahead")).alias("slot"), "patient_mrn", "item"
        )
        .agg(
            F.max(when(col("slots_ahead") == 0, order_time)).alias("until"),
            F.min(when(col("slots_ahead") == 1, order_time - interval(within))).alias(
                "since"
            ),
        )
        .groupBy(*join_keys)
        .agg(collect_list(struct("item", "until", "since")).alias("reaches"))
    )
    follow_up_items = F.filter(
        "reaches",
        lambda bounds: (order_time < bounds["until"]) | (order_time >= bounds["since"]),
    )["item"]
    empty_array = array().cast(baskets.schema["items"].dataType)
    joined = lookup_join(
        events.withColumn("slot", bucket), item_bounds, join_keys, "left"
    )
    return joined.select(
        *events.columns, coalesce(follow_up_items, empty_array).alias("followers")
    )


def _encode_baskets(
    baskets: DataFrame, min_support: float
) -> tuple[DataFrame, Vocabulary]:
    """Materialize the baskets and encode their frequent items as integers, dropping all other items."""
    materialized, metrics = materialize_with_metrics(baskets, n_baskets=count("*"))
    vocabulary = common_items(materialized, metrics["n_baskets"], min_support)
    return materialized.withColumn("items", vocabulary.codes("items")), vocabulary


def _compute_follow_up_rates(
    events: DataFrame, baskets: DataFrame, within: timedelta
) -> DataFrame:
    """Compute ``n_orders`` for each event item (``cause``) and the rate of each follow-up item (``follower``).

    A null follower is appended to every event so that ``n_orders`` is computed in the same pass.
    """
    counts = materialize(
        with_follow_up_items(events, baskets, within)
        .select(
            "items", explode(concat("followers", array(lit(None)))).alias("follower")
        )
        .withColumn("cause", explode_items("items"))
        .groupBy("cause", "follower")
        .agg(count("*").alias("n_followed"))
    )
    totals = counts.filter(col("follower").isNull()).select(
        "cause", col("n_followed").alias("n_orders")
    )
    return counts.join(totals, "cause").withColumn(
        "rate", col("n_followed") / col("n_orders")
    )
