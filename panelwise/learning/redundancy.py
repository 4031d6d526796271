"""Predict a test's numeric result from the other tests in its order; a predictable test adds little information.

Results contain wrong units and misplaced decimal points, so each is first robustly scaled: centred on the
test's median, divided by its interquartile range, and compressed in the tails. Outliers are treated as missing.
Every other test is a feature, however rare. Feature hashing bounds the size of the normal equations.
"""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asinh,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sinh,
    struct,
    transform,
    when,
    zeroifnull,
)

from panelwise.functions.clock import timestamp_ntz_literal
from panelwise.kernels.ridge import INTERCEPT, LABEL, solve_ridge
from panelwise.operators.baskets import aggregate_by_order
from panelwise.operators.quantities import filter_numeric_results
from panelwise.runtime.filters import filter_not_null
from panelwise.runtime.joins import lookup_join
from panelwise.runtime.parallel import spread
from panelwise.runtime.scratch import materialize
from panelwise.sources.schemas import ORDER_KEY

_OUTLIER_THRESHOLD = 12.0
_N_HASH_BUCKETS = 2**12

# A test's presence is less informative than its value, so the indicator is scaled down to be regularized more strongly.
_PRESENCE_WEIGHT = 0.3


def predict_from_co_ordered_tests(
    results: DataFrame, targets: Sequence[str], cutoff: datetime
) -> DataFrame:
    """Train a model per target on orders before ``cutoff`` and predict it for each later order that contains it.

    Returns the order key, ``test_name``, the ``observed`` and ``predicted`` values, and the training median
    as ``baseline``. A target with no training orders is predicted as 0.
    """
    if not targets:
        raise ValueError("name at least one target test")
    is_training = col("ordered_datetime") < timestamp_ntz_literal(cutoff)
    examples = materialize(
        _build_examples(_standardize_results(results, is_training), list(targets))
    )
    terms = (
        examples.filter(~is_training).select("*", inline("features")).drop("features")
    )
    with_coefficients = lookup_join(
        terms,
        _fit_ridge_coefficients(examples.filter(is_training)),
        ["test_name", "slot"],
        "left",
    )
    clip_limit = math.asinh(_OUTLIER_THRESHOLD)
    scaled_prediction = least(
        greatest(zeroifnull(F.sum(col("x") * col("coefficient"))), lit(-clip_limit)),
        lit(clip_limit),
    )
    return (
        with_coefficients.groupBy(
            *ORDER_KEY, "test_name", col("number").alias("observed"), "median", "spread"
        )
        .agg(
            (col("median") + col("spread") * sinh(F.round(scaled_prediction, 9))).alias(
                "predicted"
            )
        )
        .select(
            *ORDER_KEY,
            "test_name",
            "observed",
            "predicted",
            col("median").alias("baseline")
        )
        .transform(materialize)
    )


def _standardize_results(results: DataFrame, is_training: Column) -> DataFrame:
    """Return the minimum ``number`` per order and test, the test's scale, and the scaled ``level`` (null for outliers)."""
    numeric_results = filter_numeric_results(
        filter_not_null(results, *ORDER_KEY, "test_name")
    )
    readings = materialize(
        numeric_results.groupBy(*ORDER_KEY, "test_name").agg(
            F.min("number").alias("number")
        )
    )
    q1, median, q3 = (
        percentile_approx("number", [0.25, 0.5, 0.75], 1000)[index]
        for index in range(3)
    )
    scale = when(q3 > q1, q3 - q1).when(median != 0, F.abs(median))
    scaling_stats = (
        readings.filter(is_training)
        .groupBy("test_name")
        .agg(median.alias("median"), scale.alias("spread"))
    )
    with_stats = lookup_join(readings, scaling_stats, ["test_name"], "left").fillna(
        {"median": 0.0, "spread": 1.0}
    )
    robust_z = (col("number") - col("median")) / col("spread")
    return with_stats.withColumn(
        "level", when(F.abs(robust_z) <= _OUTLIER_THRESHOLD, asinh(robust_z))
    )


def _sparse_feature(slot: Column | int, value: Column | float) -> Column:
    return struct(lit(slot).alias("slot"), lit(value).alias("x"))


def _build_examples(standardized: DataFrame, targets: list[str]) -> DataFrame:
    """Build sparse ``features`` per target reading: an intercept, and each other test's scaled value and presence."""

    def encode_reading(reading: Column) -> Column:
        slot = pmod(F.hash(reading["test_name"]), lit(_N_HASH_BUCKETS // 2)) * 2
        return array(
            _sparse_feature(slot, reading["level"]),
            _sparse_feature(slot + 1, _PRESENCE_WEIGHT),
        )

    orders = aggregate_by_order(
        standardized,
        readings=collect_list(
            struct("test_name", "number", "median", "spread", "level")
        ),
    )
    target_rows = orders.select(
        "*",
        inline(
            F.filter("readings", lambda reading: reading["test_name"].isin(targets))
        ),
    )
    predictors = F.filter(
        "readings",
        lambda other: (other["test_name"] != col("test_name"))
        & other["level"].isNotNull(),
    )
    features = array_append(
        flatten(transform(predictors, encode_reading)), _sparse_feature(INTERCEPT, 1.0)
    )
    return target_rows.withColumn("features", features).drop("readings")


def _fit_ridge_coefficients(examples: DataFrame) -> DataFrame:
    """Return the ridge regression ``coefficient`` per target and slot, aggregating the normal equations in Spark."""
    labelled = spread(filter_not_null(examples, "level"))
    rows = labelled.select(
        "test_name",
        array_append("features", _sparse_feature(LABEL, col("level"))).alias(
            "features"
        ),
    )
    moments = (
        rows.select("*", inline("features"))
        .withColumn("other", explode("features"))
        .filter(col("slot") <= col("other.slot"))
        .groupBy("test_name", "slot", col("other.slot").alias("other_slot"))
        .agg(F.sum(col("x") * col("other.x")).alias("moment"))
    )
    return moments.groupBy("test_name").applyInArrow(
        solve_ridge, "test_name string, slot int, coefficient double"
    )


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return each target's median absolute error for the model and for the training-median baseline."""
    errors = [
        percentile_approx(F.abs(col(prediction_col) - col("observed")), 0.5).alias(
            error_col
        )
        for prediction_col, error_col in (
            ("predicted", "median_error"),
            ("baseline", "baseline_median_error"),
        )
    ]
    return predictions.groupBy("test_name").agg(count("*").alias("n_orders"), *errors)
