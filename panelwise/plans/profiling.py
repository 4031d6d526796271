"""Data profiling queries for result values, comments, categories and test names."""

from pyspark.sql import DataFrame, SparkSession

from panelwise.jobs.profile import run_profile
from panelwise.operators import profiling, volumes, wording
from panelwise.plans.outputs import open_report_store
from panelwise.sources.datasets import read_results


def result_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the profiling job, which also writes unclassified rows; return ten counts by comment group and category."""
    reports = open_report_store(spark, data_dir, output_dir, "result_profile")
    return run_profile(read_results(spark, data_dir), reports).counts


def result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the result text and test name, the only two columns that profiling reads."""
    return read_results(spark, data_dir).select("result", "test_name")


def split_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each result into a value and a comment, and assign its comment group."""
    return profiling.split_results(result_rows(spark, data_dir))


def partition_by_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each result by whether it has a comment."""
    return split_results(spark, data_dir).select(
        "result_group", "value", "comment", "test_name"
    )


def _load_flagged_values(spark: SparkSession, data_dir: str, *flags: str) -> DataFrame:
    return profiling.flag_values(result_rows(spark, data_dir), flags).drop("result")


def value_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value with five independent flags: numeric, digits only, positive/negative, range and unit."""
    return _load_flagged_values(spark, data_dir, *profiling.VALUE_FLAGS)


def flag_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each value parses as a number."""
    return _load_flagged_values(spark, data_dir, "is_numeric")


def flag_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each value contains only digits."""
    return _load_flagged_values(spark, data_dir, "is_digits")


def flag_posneg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each value is a qualitative positive/negative result."""
    return _load_flagged_values(spark, data_dir, "is_posneg")


def flag_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each value specifies an upper or lower bound."""
    return _load_flagged_values(spark, data_dir, "is_range")


def flag_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each value includes a unit of measure."""
    return _load_flagged_values(spark, data_dir, "is_unit")


def classify_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each result's value and assign it a single category."""
    return profiling.classify_results(result_rows(spark, data_dir))


def unclassified_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results that match no category, for manual review."""
    return profiling.unclassified_results(read_results(spark, data_dir))


def category_summary(
    spark: SparkSession, data_dir: str, group: str = "all"
) -> DataFrame:
    """Count the results in each of the five categories."""
    return profiling.category_summary(read_results(spark, data_dir), group)


def category_mix_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results by test and category to identify tests that need text processing."""
    return profiling.category_distribution(read_results(spark, data_dir))


def profile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up category counts by site and month, with subtotals, to reveal changes in reporting."""
    return profiling.profile_rollup(read_results(spark, data_dir))


def unclassified_shapes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` patterns of unclassified values per test, to help define new categories."""
    return wording.unclassified_shapes(read_results(spark, data_dir), k)


def comment_line_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, results and tests that use each normalized comment phrase."""
    return wording.count_comment_phrases(read_results(spark, data_dir))


def approx_common_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Estimate the most frequent (test name, result) pairs without counting every distinct pair."""
    return wording.find_frequent_values(read_results(spark, data_dir), min_share)


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Randomly sample distinct result texts per test and category, for manual review of the classification."""
    return wording.review_sample(read_results(spark, data_dir), size, seed)


def results_for_test(
    spark: SparkSession, data_dir: str, test_name: str = "Influenza A PCR"
) -> DataFrame:
    """Return all results for one test, labelled for reporting."""
    return volumes.results_for_test(read_results(spark, data_dir), test_name).select(
        "label", "test_name", "result"
    )


def count_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results per test name."""
    return volumes.count_by_test(read_results(spark, data_dir))


def tests_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tests by result count."""
    return volumes.rank_tests(read_results(spark, data_dir))


def test_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of a test name that split its counts or cause label collisions."""
    return volumes.find_name_variants(read_results(spark, data_dir))
