"""Queries that load and maintain stored tables. Rerunning with the same ``output_dir`` resumes the previous run."""

from pyspark.sql import DataFrame, SparkSession

from panelwise.jobs import refresh
from panelwise.jobs.load import load_results
from panelwise.jobs.yearly import run_years
from panelwise.operators.rules import format_rules
from panelwise.plans.outputs import open_report_store, open_table_store
from panelwise.sources.datasets import read_results, read_table


def _read_results_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_results(spark, data_dir), read_table(spark, data_dir, "lab_feed")


def validate_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load results into a table partitioned by month, quarantine incomplete rows, and count rows per outcome."""
    return load_results(
        read_results(spark, data_dir),
        open_report_store(spark, data_dir, output_dir, "validate_results"),
    )


def yearly_dataset_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run profiling and mining for each calendar year not yet fully processed, and return a per-year summary."""
    return run_years(
        read_results(spark, data_dir),
        open_table_store(spark, output_dir, "yearly_dataset_runs").folder,
    )


def merge_result_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's new, corrected and cancelled results into the stored result table and return it."""
    return refresh.merge_feed(
        *_read_results_and_feed(spark, data_dir),
        open_table_store(spark, output_dir, "merge_result_feed")
    )


def refresh_result_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored monthly profile from the feed and return the counts before and after."""
    store = open_table_store(spark, output_dir, "refresh_result_profile")
    return refresh.refresh_profile(*_read_results_and_feed(spark, data_dir), store)


def refresh_rule_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh stored baskets and rules from the feed and report which rules were added, dropped or kept."""
    store = open_table_store(spark, output_dir, "refresh_rule_table")
    changes = refresh.refresh_rules(*_read_results_and_feed(spark, data_dir), store)
    return format_rules(
        changes,
        "status",
        "support_before",
        "confidence_before",
        "support_after",
        "confidence_after",
    )
