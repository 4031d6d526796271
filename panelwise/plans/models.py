"""Queries that train a model and return its predictions, scores or embeddings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from panelwise.functions.clock import timestamp_ntz_literal
from panelwise.learning.anomalies import score_baskets
from panelwise.learning.embeddings import embed_items
from panelwise.learning.findings import predict_findings
from panelwise.learning.forecast import forecast_demand
from panelwise.learning.order_types import cluster_baskets
from panelwise.learning.recommender import N_SUGGESTIONS, Recommender, hold_out_one_item
from panelwise.learning.redundancy import (
    predict_from_co_ordered_tests,
    compute_prediction_errors,
)
from panelwise.learning.value_clusters import cluster_unclassified_values
from panelwise.operators.baskets import order_baskets, format_baskets
from panelwise.plans.outputs import open_report_store
from panelwise.runtime.scratch import materialize
from panelwise.sources.datasets import read_results, read_table
from panelwise.sources.schemas import ORDER_KEY

_TRAINING_CUTOFF = datetime(2024, 1, 1)
_FORECAST_START = datetime(2024, 7, 1)
_ROUTINELY_PAIRED_TESTS = ("Hematocrit", "Urea", "Chloride", "AST")


def finding_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify free-text results as positive, negative or indeterminate with a model trained on human labels."""
    reports = open_report_store(spark, data_dir, output_dir, "finding_classifier")
    return predict_findings(read_table(spark, data_dir, "result_reviews"), reports)


def order_type_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 8
) -> DataFrame:
    """Cluster orders by their items and write a report of each cluster's contents."""
    clusters = cluster_baskets(
        materialize(order_baskets(read_results(spark, data_dir))), k
    )
    reports = open_report_store(spark, data_dir, output_dir, "order_type_clusters")
    reports.write_table("order_types", clusters.contents)
    return format_baskets(clusters.baskets, "cluster_no").drop("basket")


def missing_item_recommender(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = _TRAINING_CUTOFF,
) -> DataFrame:
    """Train on orders before ``cutoff`` and suggest three candidates for a held-out item in each later order."""
    reports = open_report_store(spark, data_dir, output_dir, "missing_item_recommender")
    baskets = materialize(order_baskets(read_results(spark, data_dir)))
    is_train = col("ordered_datetime") < timestamp_ntz_literal(cutoff)
    Recommender.train(baskets.filter(is_train)).save(reports)
    predictions = Recommender.load(reports).suggest(
        hold_out_one_item(baskets.filter(~is_train))
    )
    suggestion_cols = [
        get("suggestions", index).alias(f"suggestion_{index + 1}")
        for index in range(N_SUGGESTIONS)
    ]
    return predictions.select(*ORDER_KEY, "hidden_item", *suggestion_cols)


def redundant_test_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Sequence[str] = _ROUTINELY_PAIRED_TESTS,
    cutoff: datetime = _TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the target tests from co-ordered tests and write a report of the prediction errors."""
    predictions = predict_from_co_ordered_tests(
        read_results(spark, data_dir), targets, cutoff
    )
    reports = open_report_store(
        spark, data_dir, output_dir, "redundant_test_regression"
    )
    reports.write_table("regression_errors", compute_prediction_errors(predictions))
    return predictions.drop("baseline")


def unclassified_text_clusters(
    spark: SparkSession, data_dir: str, k: int = 24
) -> DataFrame:
    """Cluster unclassified values by lexical and semantic similarity to find candidate categories."""
    return cluster_unclassified_values(read_results(spark, data_dir), k)


def item_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = 32
) -> DataFrame:
    """Compute an embedding for each battery and test, and find the item it most likely substitutes for."""
    return embed_items(order_baskets(read_results(spark, data_dir)), dimensions)


def unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each order's combination of items, for auditing."""
    scored = score_baskets(materialize(order_baskets(read_results(spark, data_dir))))
    return format_baskets(scored, "surprise", "tail_share", "oddest_item")


def order_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = _FORECAST_START,
    n_weeks: int = 26,
) -> DataFrame:
    """Forecast each item's weekly order volume over ``n_weeks`` and return it alongside the actuals."""
    return forecast_demand(
        order_baskets(read_results(spark, data_dir)), cutoff.date(), n_weeks
    )
