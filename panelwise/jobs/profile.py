"""Profiling job: count a dataset's results by value format and report the unclassified ones."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col

from panelwise.functions.results import UNCLASSIFIED
from panelwise.operators.profiling import (
    select_inspection_columns,
    label_count_aggregates,
    label_results,
)
from panelwise.runtime.scratch import create_literal_df
from panelwise.sources.reports import ReportStore


class Profile(NamedTuple):
    """The job's outputs, read back from the ``profile`` and ``unclassified`` reports."""

    counts: DataFrame
    unclassified: DataFrame


def run_profile(results: DataFrame, reports: ReportStore) -> Profile:
    """Write the ten label counts, and the unclassified rows partitioned by comment group.

    Both come from a single scan with no shuffle: an ``Observation`` counts all rows upstream of the
    filter. Spark records each partition's counts only once, even if its task is retried.
    """
    observation = Observation()
    labeled_df = (
        label_results(results.select("result", "test_name"))
        .drop("label")
        .observe(observation, *label_count_aggregates())
    )
    inspection_df = select_inspection_columns(
        labeled_df.filter(col("category") == UNCLASSIFIED)
    )
    unclassified_df = reports.write_table("unclassified", inspection_df, "result_group")
    counts = create_literal_df(
        reports.spark, list(observation.get.items()), "label string, n bigint"
    )
    return Profile(reports.write_table("profile", counts), unclassified_df)
