"""Run the profile and association jobs for each calendar year, resuming from completed years."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from panelwise.functions.results import UNCLASSIFIED
from panelwise.jobs.associations import report_associations
from panelwise.jobs.profile import run_profile
from panelwise.operators.baskets import order_baskets
from panelwise.operators.patterns import Patterns
from panelwise.runtime import files
from panelwise.runtime.parallel import map_concurrently, run_concurrently
from panelwise.runtime.scratch import new_scratch_path, temporary_scratch
from panelwise.sources.reports import ReportStore
from panelwise.sources.schemas import ORDER_KEY
from panelwise.sources.versioned import VersionedTable

_SUMMARY_SCHEMA = "dataset_year int, n_rows bigint, n_unclassified bigint, n_baskets bigint, n_itemsets bigint, n_rules bigint"

_log = logging.getLogger(__name__)


def run_years(results: DataFrame, output_dir: str, min_count: int = 10) -> DataFrame:
    """Write each year's profile, itemsets and rules, and return one summary row per year.

    The summary row is written last and acts as the year's completion marker. A rerun on the same ``output_dir``
    skips completed years and overwrites any partial output from the others. ``min_count`` prevents a year with
    very few orders from reporting every subset of each order as frequent.
    """
    spark = results.sparkSession

    def get_summary_table(year: int) -> VersionedTable:
        return VersionedTable(
            spark, files.join(output_dir, f"finished_{year}"), _SUMMARY_SCHEMA
        )

    completed_years = [
        year
        for year in _list_years(spark, output_dir, "finished_")
        if get_summary_table(year).exists()
    ]
    _log.info("finished already: %s", completed_years)
    rows = results.select(*ORDER_KEY, "battery_name", "test_name", "result")
    with temporary_scratch(spark):
        # Parquet cannot push down range filters on timestamp_ntz, so scan once and partition the rows by year.
        staging_path = new_scratch_path(spark, "years")
        order_year = F.year("ordered_datetime")
        pending_rows = rows.filter(
            order_year.isNotNull() & ~order_year.isin(completed_years)
        )
        pending_rows.withColumn("year", order_year).write.parquet(
            staging_path, partitionBy="year"
        )

        def process_year(year: int) -> None:
            year_rows = spark.read.schema(rows.schema).parquet(
                files.join(staging_path, f"year={year}")
            )
            get_summary_table(year).write(
                _run_year(
                    year_rows,
                    year,
                    ReportStore(spark, output_dir, str(year)),
                    min_count,
                )
            )

        pending_years = _list_years(spark, staging_path, "year=")
        map_concurrently(spark, process_year, pending_years)
    summaries = [
        get_summary_table(year).read() for year in completed_years + pending_years
    ]
    return (
        reduce(DataFrame.union, summaries)
        if summaries
        else spark.createDataFrame([], _SUMMARY_SCHEMA)
    )


def _list_years(spark: SparkSession, directory: str, prefix: str) -> list[int]:
    return sorted(
        int(name.removeprefix(prefix))
        for name in files.list_names(spark, directory)
        if name.startswith(prefix)
    )


def _run_year(
    rows: DataFrame, year: int, reports: ReportStore, min_count: int
) -> DataFrame:
    """Write one year's reports and return its summary row. Counting the staged rows reads only Parquet footers."""
    (counts, _), patterns = run_concurrently(
        reports.spark,
        lambda: run_profile(rows, reports),
        lambda: Patterns.of(order_baskets(rows)),
    )
    itemsets, rules = report_associations(patterns, reports, min_count=min_count)
    return rows.agg(count("*").alias("n_rows")).withColumns(
        {
            "dataset_year": lit(year),
            "n_unclassified": counts.filter(col("label").endswith(UNCLASSIFIED))
            .agg(F.sum("n"))
            .scalar(),
            "n_baskets": patterns.total,
            "n_itemsets": itemsets.agg(count("*")).scalar(),
            "n_rules": rules.agg(count("*")).scalar(),
        }
    )
