"""Load raw results: write valid rows to a table partitioned by month, and quarantine invalid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from panelwise.functions.clock import truncate_to_month
from panelwise.functions.results import has_only_line_breaks
from panelwise.runtime.parallel import run_concurrently
from panelwise.sources.reports import ReportStore
from panelwise.sources.schemas import LAB_RESULTS_SCHEMA, conform_to_schema

ACCEPTED = "accepted"


def _rejection_conditions() -> dict[str, Column]:
    """Map each rejection reason to its condition, in order of precedence."""
    return {
        "null_patient": col("patient_mrn").isNull(),
        "null_time": col("ordered_datetime").isNull(),
        "null_test": col("test_name").isNull(),
        "null_result": col("result").isNull(),
        "breaks_only": has_only_line_breaks(col("result")),
    }


def with_validation_outcome(results: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with the first matching rejection reason, or ``accepted``."""
    reasons = [
        when(condition, reason) for reason, condition in _rejection_conditions().items()
    ]
    return results.withColumn("outcome", coalesce(*reasons, lit(ACCEPTED)))


def load_results(raw_df: DataFrame, reports: ReportStore) -> DataFrame:
    """Write the ``results`` and ``quarantine`` reports, and return the number of rows written per outcome."""
    validated_df = with_validation_outcome(
        conform_to_schema(raw_df, LAB_RESULTS_SCHEMA)
    )
    is_accepted = col("outcome") == ACCEPTED
    accepted_df = (
        validated_df.filter(is_accepted)
        .drop("outcome")
        .withColumn("result_month", truncate_to_month("ordered_datetime"))
    )
    results_df, quarantine_df = run_concurrently(
        reports.spark,
        lambda: reports.write_table("results", accepted_df, "result_month"),
        lambda: reports.write_table("quarantine", validated_df.filter(~is_accepted)),
    )

    outcomes_df = results_df.select(lit(ACCEPTED).alias("outcome")).union(
        quarantine_df.select("outcome")
    )
    count_exprs = [
        count_if(col("outcome") == outcome).alias(outcome)
        for outcome in (*_rejection_conditions(), ACCEPTED)
    ]
    return outcomes_df.agg(*count_exprs).unpivot([], None, "outcome", "n")
