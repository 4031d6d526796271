"""Count "present" and "detected" mentions, and their negations, in free-text results."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    lower,
    try_divide,
    unix_date,
    when,
)

from panelwise.functions import mentions as words
from panelwise.functions.clock import truncate_to_day, truncate_to_week
from panelwise.functions.results import extract_value
from panelwise.functions.text import remove_spaces

FINDINGS = ("positive", "negative", "indeterminate")
MENTION_FLAGS = {
    "has_present": words.has_present,
    "has_detect": words.has_detect,
    "is_negated": words.is_negated,
    "has_pos": words.has_pos,
    "has_neg": words.has_neg,
}

# A summary spec maps each label suffix to the flags that must all be true for a row to be counted.
SummarySpec = Mapping[str, Sequence[str]]
NEGATION_SUMMARY: SummarySpec = {
    "present": ["has_present"],
    "present_no": ["has_present", "is_negated"],
    "detect": ["has_detect"],
    "detect_no": ["has_detect", "is_negated"],
    "both": ["has_present", "has_detect"],
    "both_no": ["has_present", "has_detect", "is_negated"],
}
POLARITY_SUMMARY: SummarySpec = {
    "present": ["has_present"],
    "present_pos": ["has_present", "has_pos"],
    "present_neg": ["has_present", "has_neg"],
    "detect": ["has_detect"],
    "detect_pos": ["has_detect", "has_pos"],
    "detect_neg": ["has_detect", "has_neg"],
    "total": [],
}


def flag_mentions(results: DataFrame, column: str = "result") -> DataFrame:
    """Add the five ``MENTION_FLAGS``, evaluated on the full text including comments. Null text gives null flags."""
    flags = {name: predicate(col("_text")) for name, predicate in MENTION_FLAGS.items()}
    return results.withColumn("_text", lower(column)).withColumns(flags).drop("_text")


def _flag_findings(results: DataFrame, column: str) -> DataFrame:
    """Add the mention flags, short-circuiting to false to skip pattern matching on the many rows with no finding."""
    flags = {
        name: col("_found") & predicate(col("_text"))
        for name, predicate in MENTION_FLAGS.items()
    }
    lowercased = results.withColumn("_text", lower(column))
    return lowercased.withColumn("_found", words.has_finding(col("_text"))).withColumns(
        flags
    )


def _count_rows_with_flags(flags: Sequence[str]) -> Column:
    return count_if(reduce(and_, map(col, flags), lit(True)))


def _summarize(
    results: DataFrame, spec: SummarySpec, column: str, by: list[str], prefix: Column
) -> DataFrame:
    counts = [
        _count_rows_with_flags(flags).alias(suffix) for suffix, flags in spec.items()
    ]
    summary = (
        _flag_findings(results, column)
        .groupBy(*by)
        .agg(*counts)
        .unpivot(by, None, "label", "n")
    )
    return summary.withColumn("label", concat(prefix, lit("_"), "label"))


def summarize(
    results: DataFrame, spec: SummarySpec, group: str = "all", column: str = "result"
) -> DataFrame:
    """Compute all counts in ``spec`` in one scan, including zeros, labelled ``<group>_<suffix>``."""
    return _summarize(results, spec, column, [], lit(group))


def summarize_test(
    results: DataFrame, spec: SummarySpec, test_name: str, column: str = "result"
) -> DataFrame:
    """Summarize one test, prefixing labels with its name without spaces. Counts are zero if it has no rows."""
    test_results = results.filter(col("test_name") == test_name)
    return _summarize(test_results, spec, column, [], remove_spaces(lit(test_name)))


def summarize_by_test(
    results: DataFrame, spec: SummarySpec, column: str = "result"
) -> DataFrame:
    """Summarize every non-null test name in one scan. Tests whose labels collide are kept separate."""
    test_results = results.filter(col("test_name").isNotNull())
    return _summarize(
        test_results, spec, column, ["test_name"], remove_spaces(col("test_name"))
    )


def _select_findings(results: DataFrame) -> DataFrame:
    return flag_mentions(results.filter(words.has_finding(lower("result"))))


def _select_dated_findings(results: DataFrame) -> DataFrame:
    return _select_findings(
        results.filter(
            col("test_name").isNotNull() & col("ordered_datetime").isNotNull()
        )
    )


def comment_negation_effect(results: DataFrame) -> DataFrame:
    """Count each test's findings by whether the mention and its negation occur in the value or the comment."""
    value = col("value")
    source = (
        when(~words.has_finding(value), "n_comment_only")
        .when(words.is_negated(value), "n_value_negated")
        .when(col("is_negated"), "n_comment_negated")
        .otherwise("n_affirmed")
    )
    counts = [
        count_if(col("source") == name).alias(name)
        for name in (
            "n_comment_only",
            "n_value_negated",
            "n_comment_negated",
            "n_affirmed",
        )
    ]
    return (
        _select_findings(results)
        .withColumn("value", lower(extract_value(col("result"))))
        .withColumn("source", source)
        .groupBy("test_name")
        .agg(count("*").alias("n_mentions"), *counts)
    )


def daily_mentions(results: DataFrame) -> DataFrame:
    """Count findings and negated findings per test and order date. Supports streaming DataFrames."""
    counts = [
        _count_rows_with_flags(NEGATION_SUMMARY[suffix]).alias(f"n_{suffix}")
        for suffix in ("present", "present_no", "detect", "detect_no")
    ]
    return (
        _select_dated_findings(results)
        .groupBy("test_name", truncate_to_day("ordered_datetime").alias("order_date"))
        .agg(*counts)
    )


def weekly_detection_rates(results: DataFrame) -> DataFrame:
    """Compute each test's fraction of non-negated findings, per week and over a rolling four-week window.

    The window runs over weekly aggregates, so each test's partition has 52 rows a year regardless of volume.
    """
    weekly = (
        _select_dated_findings(results)
        .groupBy("test_name", truncate_to_week("ordered_datetime").alias("week_start"))
        .agg(
            count("*").alias("n_mentions"),
            count_if(~col("is_negated")).alias("n_affirmed"),
        )
    )
    four_week_window = (
        Window.partitionBy("test_name")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    return weekly.withColumns(
        {
            "rate": col("n_affirmed") / col("n_mentions"),
            "rate_4w": F.sum("n_affirmed").over(four_week_window)
            / F.sum("n_mentions").over(four_week_window),
        }
    )


def compute_flag_agreement(reviews: DataFrame) -> DataFrame:
    """Compute reviewer label counts and their agreement rate for each combination of flags."""
    count_columns = [f"n_{finding}" for finding in FINDINGS]
    return (
        flag_mentions(
            reviews.filter(col("result").isNotNull() & col("finding").isin(*FINDINGS))
        )
        .groupBy(*MENTION_FLAGS)
        .agg(
            *(
                count_if(col("finding") == finding).alias(f"n_{finding}")
                for finding in FINDINGS
            )
        )
        .withColumn(
            "agreement", greatest(*count_columns) / sum(map(col, count_columns))
        )
    )


def negation_scope_accuracy(reviews: DataFrame) -> DataFrame:
    """Compute precision and recall of non-negated findings against positive reviewer labels, per negation scope.

    Only results that mention a finding are evaluated. A negation applies to either the whole text or its
    own clause, and the text is either the full result or just its value.
    """
    text, value = col("text"), col("value")
    predictions = {
        "whole_result": words.affirms(text),
        "whole_value": words.affirms(value),
        "result_clauses": words.has_affirmative_clause(text),
        "value_clauses": words.has_affirmative_clause(value),
    }
    is_positive = col("finding") == "positive"
    n_true_positives = count_if(col("is_affirmed") & is_positive)
    return (
        reviews.withColumn("text", lower("result"))
        .filter(col("finding").isin(*FINDINGS) & words.has_finding(text))
        .withColumn("value", lower(extract_value(col("result"))))
        .withColumns(predictions)
        .unpivot("finding", list(predictions), "scope", "is_affirmed")
        .groupBy("scope")
        .agg(
            count("*").alias("n_reviews"),
            count_if("is_affirmed").alias("n_affirmed"),
            try_divide(n_true_positives, count_if("is_affirmed")).alias("precision"),
            try_divide(n_true_positives, count_if(is_positive)).alias("recall"),
        )
    )
