"""Queries on findings in free-text results: presence, detection, negation and polarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelwise.operators import findings, mentions
from panelwise.operators.mentions import NEGATION_SUMMARY, POLARITY_SUMMARY
from panelwise.sources.datasets import read_results, read_table


def _summarize_tests(
    results: DataFrame, spec: mentions.SummarySpec, test_name: str
) -> DataFrame:
    if not test_name:
        return mentions.summarize_by_test(results, spec)
    return mentions.summarize_test(results, spec, test_name).select(
        lit(test_name).alias("test_name"), "*"
    )


def flag_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add five mention flags to each result: present, detect, negated, positive and negative."""
    return mentions.flag_mentions(
        read_results(spark, data_dir).select("result", "test_name")
    )


def negation_summary(
    spark: SparkSession, data_dir: str, group: str = "all"
) -> DataFrame:
    """Count results that mention presence or detection, and the subset that are negated."""
    return mentions.summarize(read_results(spark, data_dir), NEGATION_SUMMARY, group)


def polarity_summary(
    spark: SparkSession, data_dir: str, group: str = "all"
) -> DataFrame:
    """Count results that mention presence or detection along with a positive or negative term."""
    return mentions.summarize(read_results(spark, data_dir), POLARITY_SUMMARY, group)


def negation_summary_by_test(
    spark: SparkSession, data_dir: str, test_name: str = ""
) -> DataFrame:
    """Compute the negation summary per test, optionally filtered to ``test_name``."""
    return _summarize_tests(read_results(spark, data_dir), NEGATION_SUMMARY, test_name)


def polarity_summary_by_test(
    spark: SparkSession, data_dir: str, test_name: str = ""
) -> DataFrame:
    """Compute the polarity summary per test, optionally filtered to ``test_name``."""
    return _summarize_tests(read_results(spark, data_dir), POLARITY_SUMMARY, test_name)


def comment_negation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how comments affect the mention and negation counts for each test."""
    return mentions.comment_negation_effect(read_results(spark, data_dir))


def weekly_detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly fraction of presence or detection mentions that are not negated, per test."""
    return mentions.weekly_detection_rates(read_results(spark, data_dir))


def mention_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the reliability of each combination of mention flags against human labels."""
    return mentions.compute_flag_agreement(
        read_table(spark, data_dir, "result_reviews")
    )


def negation_scope_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the precision and recall of four negation scopes against human labels."""
    return mentions.negation_scope_accuracy(
        read_table(spark, data_dir, "result_reviews")
    )


def reported_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the findings, such as organisms and cells, that each test reports as present or absent."""
    return findings.reported_findings(read_results(spark, data_dir))
