"""Abnormal episodes and correlations of readings. A reading is an order's minimum numeric value per test code."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lead,
    max_by,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from panelwise.functions.clock import time_bucket
from panelwise.operators.baskets import aggregate_by_order
from panelwise.operators.quantities import (
    NORMAL,
    classify_by_reference_range,
    filter_numeric_results,
)
from panelwise.runtime.filters import filter_not_null
from panelwise.runtime.joins import lookup_join
from panelwise.runtime.parallel import spread
from panelwise.runtime.ranking import with_running_total
from panelwise.runtime.scratch import materialize
from panelwise.sources.schemas import ORDER_KEY, PLACEHOLDER_PATIENTS

_READING_KEY = (*ORDER_KEY, "test_code_ordered")


def abnormal_episodes(
    results: DataFrame,
    catalog: DataFrame,
    placeholder_mrns: Collection[str] = PLACEHOLDER_PATIENTS,
) -> DataFrame:
    """Return each run of consecutive low, or consecutive high, readings per patient and test, with its outcome.

    The next reading determines the outcome. Readings are sorted within each day. The window over a patient's
    full history sees only daily summaries, and gives each day its count of prior level changes and next reading.
    """
    series_key = ["patient_mrn", "test_code_ordered"]
    day = time_bucket("ordered_datetime", timedelta(days=1))
    min_reading = F.min(struct("number", "level")).alias("smallest")
    readings = (
        classify_by_reference_range(filter_not_null(results, *_READING_KEY), catalog)
        .groupBy(*_READING_KEY)
        .agg(min_reading)
    )
    day_window = Window.partitionBy(*series_key, "day").orderBy("ordered_datetime")
    reading = col("reading")
    intraday_readings = materialize(
        readings.select(*_READING_KEY, "smallest.*", day.alias("day"))
        .withColumn("reading", struct("ordered_datetime", "level"))
        .withColumns(
            {
                "changed": col("level") != lag("level").over(day_window),
                "next": lead(reading).over(day_window),
            }
        )
        .withColumn("n_changes", count_if("changed").over(day_window))
    )
    history_window = Window.partitionBy(*series_key).orderBy("day")
    n_prior_changes = (
        count_if("changed").over(history_window)
        + F.sum("n_inside").over(history_window)
        - col("n_inside")
    )
    daily_summaries = (
        intraday_readings.groupBy(*series_key, "day")
        .agg(
            F.min(reading).alias("first"),
            F.max(reading).alias("last"),
            F.max("n_changes").alias("n_inside"),
        )
        .withColumn(
            "changed", col("first.level") != lag("last.level").over(history_window)
        )
        .select(
            *series_key,
            "day",
            n_prior_changes.alias("n_before"),
            lead("first").over(history_window).alias("next_day"),
        )
    )
    outcome = when(col("next").isNull(), "open").when(
        col("next.level") == NORMAL, "resolved"
    )
    return (
        intraday_readings.filter(col("level") != NORMAL)
        .join(daily_summaries, [*series_key, "day"])
        .groupBy(*series_key, "level", col("n_before") + col("n_changes"))
        .agg(
            F.min("ordered_datetime").alias("episode_start"),
            F.max("ordered_datetime").alias("episode_end"),
            count("*").alias("n_readings"),
            when(col("level") == "low", F.min("number"))
            .otherwise(F.max("number"))
            .alias("worst_value"),
            max_by(coalesce("next", "next_day"), "ordered_datetime").alias("next"),
        )
        .select(
            *series_key,
            "episode_start",
            "episode_end",
            col("level").alias("flag"),
            "n_readings",
            "worst_value",
            col("next.ordered_datetime").alias("next_datetime"),
            outcome.otherwise("reversed").alias("outcome"),
            col("patient_mrn").isin(list(placeholder_mrns)).alias("is_placeholder"),
        )
    )


def compute_spearman_correlations(results: DataFrame) -> DataFrame:
    """Compute Spearman's correlation for each pair of test codes, over the orders with a reading for both.

    Identical value pairs are pre-aggregated before the shuffle, and distinct values are ranked in slices.
    """
    pair_key, n = ["code_a", "code_b"], col("n")
    readings = (
        filter_numeric_results(filter_not_null(results, *_READING_KEY))
        .groupBy(*_READING_KEY)
        .agg(F.min("number").alias("x"))
    )
    orders = aggregate_by_order(
        readings, readings=sort_array(collect_list(struct("test_code_ordered", "x")))
    )
    joint_counts = materialize(
        spread(orders)
        .select("readings", posexplode("readings").alias("position", "a"))
        .select(
            "a",
            explode(F.slice("readings", col("position") + 2, size("readings"))).alias(
                "b"
            ),
        )
        .select("a.*", "b.*")
        .toDF("code_a", "a", "code_b", "b")
        .groupBy(*pair_key, "a", "b")
        .agg(count("*").alias("n"))
    )
    marginal_counts = (
        joint_counts.unpivot([*pair_key, "n"], ["a", "b"], "side", "x")
        .groupBy(*pair_key, "side", "x")
        .agg(F.sum(n).alias("n"))
    )
    ranked = with_running_total(
        marginal_counts, "n_up_to", n, ["x"], [*pair_key, "side"]
    )
    joint_counts = lookup_join(
        joint_counts,
        joint_counts.groupBy(*pair_key).agg(F.sum(n).alias("n_orders")),
        pair_key,
    )
    for side in "ab":
        ranks = ranked.filter(col("side") == side).select(
            *pair_key, "x", col("n_up_to") - (n - 1) / 2
        )
        joint_counts = joint_counts.join(
            ranks.toDF(*pair_key, side, f"rank_{side}"), [*pair_key, side]
        )
    a, b = (col(f"rank_{side}") - (col("n_orders") + 1) / 2 for side in "ab")
    raw_correlation = try_divide(
        F.sum(n * a * b), sqrt(F.sum(n * a * a) * F.sum(n * b * b))
    )
    correlation = when(F.abs(raw_correlation) <= 1e-9, 0.0).otherwise(raw_correlation)
    return joint_counts.groupBy(*pair_key, "n_orders").agg(
        correlation.alias("correlation")
    )
