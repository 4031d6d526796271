"""Data quality checks on results: conflicting values, delta checks and drift in how sites report."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lag, lit, log, month, year

from panelwise.functions.clock import interval, truncate_to_month, time_bucket
from panelwise.functions.results import CATEGORIES
from panelwise.operators.profiling import (
    category_count_aggregates,
    classify_results,
    with_value,
)
from panelwise.operators.quantities import with_reference_range
from panelwise.runtime.filters import filter_not_null
from panelwise.runtime.joins import lookup_join
from panelwise.runtime.scratch import materialize
from panelwise.sources.schemas import ORDER_KEY, PLACEHOLDER_PATIENTS


def conflicting_results(results: DataFrame) -> DataFrame:
    """Return results reported more than once with different values, ignoring differences in comments.

    A result is identified by its order, order number and test code. The output has one row for each of its
    ``n_values`` distinct values, with the row count in ``n_rows``. A first pass finds the few conflicting
    keys, which avoids counting values for all other results.
    """
    key_cols = ["ordered_datetime", "patient_mrn", "order_number", "test_code_ordered"]
    values = with_value(filter_not_null(results, *key_cols, "result")).select(
        *key_cols, "value"
    )
    conflicts = (
        values.groupBy(*key_cols)
        .agg((F.min("value") != F.max("value")).alias("differs"))
        .filter("differs")
    )
    counts = (
        lookup_join(values, conflicts, key_cols, "semi")
        .groupBy(*key_cols, "value")
        .agg(F.count("*").alias("n_rows"))
    )
    counts = materialize(counts)
    return lookup_join(
        counts, counts.groupBy(*key_cols).agg(F.count("*").alias("n_values")), key_cols
    )


def delta_checks(
    results: DataFrame,
    catalog: DataFrame,
    lookback: timedelta = timedelta(hours=72),
    placeholder_mrns: Collection[str] = PLACEHOLDER_PATIENTS,
) -> DataFrame:
    """Return readings that differ from the patient's previous one by more than the reference range width.

    ``is_placeholder`` flags deltas that should not alert, because the readings may be from different people.

    A large delta within ``lookback`` suggests a swapped specimen or a misplaced decimal point. An order's
    reading is its minimum numeric value for the test. The window is partitioned into time buckets of length
    ``lookback``, each including the previous bucket's rows, so no task sorts a patient's full history.
    """
    order_time = col("ordered_datetime")
    readings = (
        with_reference_range(
            filter_not_null(results, *ORDER_KEY),
            catalog.filter(col("ref_high") > col("ref_low")),
        )
        .groupBy(*ORDER_KEY, "test_code_ordered")
        .agg(
            F.min("number").alias("reading"),
            F.min(col("ref_high") - col("ref_low")).alias("usual_width"),
        )
    )
    window = Window.partitionBy("slot", "patient_mrn", "test_code_ordered").orderBy(
        order_time
    )
    return (
        readings.withColumn("slots_ahead", explode(lit([0, 1])))
        .withColumn(
            "slot", time_bucket("ordered_datetime", lookback) + col("slots_ahead")
        )
        .withColumns(
            {
                "previous_datetime": lag(order_time).over(window),
                "previous_reading": lag("reading").over(window),
            }
        )
        .filter(
            (col("slots_ahead") == 0)
            & (order_time <= col("previous_datetime") + interval(lookback))
        )
        .withColumn(
            "jump", (col("reading") - col("previous_reading")) / col("usual_width")
        )
        .filter(F.abs("jump") > 1)
        .select(
            *ORDER_KEY,
            "test_code_ordered",
            "reading",
            "previous_datetime",
            "previous_reading",
            "jump",
        )
        .withColumn("is_placeholder", col("patient_mrn").isin(list(placeholder_mrns)))
    )


def reporting_shifts(
    results: DataFrame, min_shift: float = 0.25, min_score: float = 13.3
) -> DataFrame:
    """Return, per site and test, the months whose category distribution drifts from the previous three months.

    ``shift`` is the total variation distance: the fraction of the month's results that would have to change
    category to match the baseline. There is no minimum sample size: ``score`` is the likelihood-ratio statistic
    of the two distributions, which exceeds 13.3 by chance in about 1% of months. The window runs over monthly totals.
    """
    key_cols = ["resulting_lab_location", "test_name"]
    monthly = (
        classify_results(filter_not_null(results, "result", "ordered_datetime"))
        .groupBy(*key_cols, truncate_to_month("ordered_datetime").alias("result_month"))
        .agg(F.count("*").alias("n_rows"), *category_count_aggregates())
    )
    month_index = year("result_month") * 12 + month("result_month")
    baseline_window = (
        Window.partitionBy(*key_cols).orderBy(month_index).rangeBetween(-3, -1)
    )
    n_rows = col("n_rows")
    n_baseline = F.sum("n_rows").over(baseline_window)
    counts = [col(f"n_{category}").cast("double") for category in CATEGORIES]
    baseline_counts = [F.sum(count).over(baseline_window) for count in counts]
    scaled_diff = sum(
        F.abs(current * n_baseline - baseline * n_rows)
        for current, baseline in zip(counts, baseline_counts)
    )
    pooled_counts = [
        current + baseline for current, baseline in zip(counts, baseline_counts)
    ]
    score = 2 * (
        _log_likelihood(counts)
        + _log_likelihood(baseline_counts)
        - _log_likelihood(pooled_counts)
    )
    metrics = {
        "n_earlier": n_baseline,
        "shift": scaled_diff / (2.0 * n_rows * n_baseline),
        "score": F.round(score, 4),
    }
    scored = monthly.withColumns(metrics).select(
        *key_cols, "result_month", "n_rows", *metrics
    )
    return scored.filter((col("shift") >= min_shift) & (col("score") >= min_score))


def _log_likelihood(counts: list[Column]) -> Column:
    """Return the log-likelihood of category counts under their empirical distribution."""
    return sum(count * log(greatest(count, lit(1))) for count in counts) - sum(
        counts
    ) * log(sum(counts))
