"""Turnaround time from order to first report, with correction and cancellation counts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, when

from panelwise.operators.feed import CANCEL_TYPE
from panelwise.runtime.filters import filter_not_null
from panelwise.runtime.joins import lookup_join
from panelwise.runtime.ranking import with_running_total
from panelwise.runtime.scratch import materialize
from panelwise.sources.schemas import RESULT_KEY

_QUANTILES = {"p50_minutes": Decimal("0.5"), "p90_minutes": Decimal("0.9")}


def turnaround_times(feed: DataFrame) -> DataFrame:
    """Compute exact turnaround quantiles and reported, corrected and cancelled counts per site and test.

    A result's first report is its earliest ``new`` message. Reports sent before the order time are counted in
    ``n_negative`` and excluded from the quantiles. Durations are pre-aggregated and ranked with a distributed
    running total to avoid sorting all of a test's rows in a single task.
    """
    group_cols = ["resulting_lab_location", "test_code_ordered"]
    message_type = col("message_type")
    turnaround = col("wait")
    first_report = F.min(
        when(
            message_type == "new",
            struct("sent_at", "message_id", "resulting_lab_location"),
        )
    ).alias("first")
    change_flags = [
        bool_or(message_type == "correct").alias("corrected"),
        bool_or(message_type == CANCEL_TYPE).alias("cancelled"),
    ]
    reported = filter_not_null(
        filter_not_null(feed, *RESULT_KEY)
        .groupBy(*RESULT_KEY)
        .agg(first_report, *change_flags),
        "first",
    )
    elapsed_seconds = (
        (col("sent_at") - col("ordered_datetime")).cast("decimal(20,6)").cast("double")
    )
    histogram = materialize(
        reported.select("*", "first.*")
        .groupBy(*group_cols, (elapsed_seconds / 60).alias("wait"))
        .agg(
            count("*").alias("n"),
            *(count_if(name).alias(name) for name in ("corrected", "cancelled"))
        )
    )
    totals = histogram.groupBy(*group_cols).agg(
        F.sum("n").alias("n_results"),
        F.sum(when(turnaround < 0, col("n")).otherwise(0)).alias("n_negative"),
        F.sum("corrected").alias("n_corrected"),
        F.sum("cancelled").alias("n_cancelled"),
    )
    rank, n_valid = (col(name) - col("n_negative") for name in ("n_up_to", "n_results"))
    quantile_exprs = [
        F.min(when((turnaround >= 0) & (rank >= n_valid * quantile), turnaround)).alias(
            name
        )
        for name, quantile in _QUANTILES.items()
    ]
    cumulative_counts = with_running_total(
        histogram, "n_up_to", col("n"), ["wait"], group_cols
    )
    return (
        lookup_join(cumulative_counts, totals, group_cols)
        .groupBy(*totals.columns)
        .agg(*quantile_exprs)
    )
