"""Queries on numeric result values."""

from pyspark.sql import DataFrame, SparkSession

from panelwise.operators import quantities, readings
from panelwise.sources.datasets import read_results, read_table


def parse_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quantitative values into comparator, quantity and unit, and check the unit against the catalog."""
    return quantities.parse_quantities(
        read_results(spark, data_dir), read_table(spark, data_dir, "test_catalog")
    )


def numeric_stats_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per test, including the exact median and central 95% range."""
    return quantities.compute_numeric_stats(read_results(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and central 95% range per test and site, for comparing sites."""
    return quantities.approximate_quantiles(
        read_results(spark, data_dir), ["test_name", "resulting_lab_location"]
    )


def result_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of numeric results for each pair of tests ordered together."""
    return readings.compute_spearman_correlations(read_results(spark, data_dir))
