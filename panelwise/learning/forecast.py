"""Forecast each item's weekly demand from its seasonality or its most recent level."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    date_add,
    date_diff,
    floor,
    lit,
    map_from_entries,
    posexplode_outer,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from panelwise.functions.clock import truncate_to_day
from panelwise.kernels.seasons import WEEKS_PER_YEAR, forecast_batch
from panelwise.operators.patterns import count_orders_by_item
from panelwise.runtime.scratch import materialize_with_metrics


def forecast_demand(baskets: DataFrame, start: date, n_weeks: int = 26) -> DataFrame:
    """Return the actual ``n_orders`` and the ``forecast`` per week from ``start``, for each item ordered before then.

    The forecast uses only the item's weekly counts from the two years before ``start``. The first week with
    orders is excluded because it may be partial.
    """
    if not 1 <= n_weeks <= WEEKS_PER_YEAR:
        raise ValueError(
            f"n_weeks must lie between 1 and {WEEKS_PER_YEAR}, got {n_weeks}"
        )
    week = col("week")
    in_lookback = col("week").between(-2 * WEEKS_PER_YEAR, -1)
    with_week = baskets.withColumn(
        "week",
        floor(date_diff(truncate_to_day("ordered_datetime"), lit(start)) / 7).cast(
            "int"
        ),
    )
    counts, metrics = materialize_with_metrics(
        count_orders_by_item(with_week, ["week"]), first=F.min(when(in_lookback, week))
    )
    first_week = min((metrics["first"] or 0) + 1, -1)

    @arrow_udf("array<double>")
    def forecast(histories: pa.Array) -> pa.Array:
        return forecast_batch(histories, n_weeks)

    entry_in_range = when(
        week.between(first_week, n_weeks - 1), struct("week", "n_orders")
    )
    history = transform(
        sequence(lit(first_week), lit(-1)),
        lambda past_week: zeroifnull(col("counts")[past_week]),
    )
    return (
        counts.groupBy("item")
        .agg(
            map_from_entries(collect_list(entry_in_range)).alias("counts"),
            F.min(week).alias("since"),
        )
        .filter(col("since") < 0)
        .withColumn("forecasts", forecast(history))
        .select(
            "item", "counts", posexplode_outer("forecasts").alias("week", "forecast")
        )
        .withColumn("week_start", date_add(lit(start), week * 7))
        .withColumn("n_orders", zeroifnull(col("counts")[week]))
        .select("item", "week_start", "n_orders", "forecast")
    )
