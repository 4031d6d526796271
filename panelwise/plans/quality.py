"""Data quality checks for lab results."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from panelwise.operators import quality, turnaround
from panelwise.sources.datasets import read_results, read_table
from panelwise.sources.schemas import PLACEHOLDER_PATIENTS


def conflicting_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate results with conflicting values, for the laboratory to reconcile."""
    return quality.conflicting_results(read_results(spark, data_dir))


def delta_checks(
    spark: SparkSession,
    data_dir: str,
    hours: int = 72,
    placeholders: Collection[str] = PLACEHOLDER_PATIENTS,
) -> DataFrame:
    """Find readings that differ from the patient's previous reading by more than the reference range width.

    Only readings at most ``hours`` apart are compared.
    """
    catalog = read_table(spark, data_dir, "test_catalog")
    return quality.delta_checks(
        read_results(spark, data_dir), catalog, timedelta(hours=hours), placeholders
    )


def reporting_shifts(
    spark: SparkSession, data_dir: str, min_shift: float = 0.25, min_score: float = 13.3
) -> DataFrame:
    """Detect months in which the distribution of a test's result categories shifts at a site."""
    return quality.reporting_shifts(read_results(spark, data_dir), min_shift, min_score)


def turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to first report, with correction and cancellation counts, per test and site."""
    return turnaround.turnaround_times(read_table(spark, data_dir, "lab_feed"))
