"""Extract findings, such as organisms and cells, that free-text results report as present or absent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    split,
    trim,
    when,
)

from panelwise.functions.results import LINE_BREAK_PATTERN
from panelwise.functions.text import shape

# Patterns for the text surrounding a finding: status cues, negations, quantifiers and time qualifiers.
_STATUS_PATTERN = r"(?:present|(?:un)?detected|seen|isolated|absent)\b"
_FINDING_PREFIX_PATTERN = r"\b(?:growth of|positive for|negative for)\b"
_NEGATION_PATTERN = r"\b(?:no|not|none|nil|absent|undetected|negative for)\b"
_QUANTIFIER_PATTERN = r"\A(?:(?:few|many|some|rare|scanty?|light|moderate|heavy|numerous|occasional|9\+?) )+"
_TIME_SUFFIX_PATTERN = r" (?:after|at) 9.*"

_CLAUSE_END_PATTERN = r"[.,;](?: |\z)| but "
_CUE_PATTERN = f"{_STATUS_PATTERN}|{_FINDING_PREFIX_PATTERN}|growth"


def reported_findings(results: DataFrame) -> DataFrame:
    """Count, per test and ``finding``, the results that report it as present, as absent, and in a comment.

    Each clause of the value and of each comment line is parsed separately, so ``white cells present, no yeast``
    yields one present and one absent finding. A bare ``Not detected`` refers to the test's own target and has a
    null finding. Each distinct result text is parsed once per test.
    """
    candidates = results.filter(lower("result").rlike(_CUE_PATTERN))
    lines = (
        candidates.groupBy("test_name", "result")
        .count()
        .select("*", posexplode(split("result", LINE_BREAK_PATTERN)))
    )
    lines = lines.withColumn("line", shape(col("col"))).filter(
        col("line").rlike(_CUE_PATTERN)
    )
    clause = col("clause")
    mentions = (
        lines.withColumn("clause", explode(split("line", _CLAUSE_END_PATTERN)))
        .filter(clause.rlike(rf"{_CUE_PATTERN}|\Ano "))
        .withColumn("finding", explode(split(_extract_subject(clause), " and | or ")))
        .groupBy(
            "test_name", "result", "count", nullif("finding", lit("")).alias("finding")
        )
        .agg(
            bool_or(~clause.rlike(_NEGATION_PATTERN)).alias("present"),
            bool_or(clause.rlike(_NEGATION_PATTERN)).alias("absent"),
            bool_or(col("pos") > 0).alias("in_comment"),
        )
    )
    flags = ("present", "absent", "in_comment")
    counts = [
        F.sum(when(col(flag), col("count")).otherwise(0)).alias(f"n_{flag}")
        for flag in flags
    ]
    return mentions.groupBy("test_name", "finding").agg(*counts)


def _extract_subject(clause: Column) -> Column:
    """Extract the finding from a clause by stripping cues, negations, quantifiers and time qualifiers."""
    stripped = trim(
        regexp_replace(
            clause,
            rf"\A.*{_FINDING_PREFIX_PATTERN}|{_STATUS_PATTERN}.*|{_NEGATION_PATTERN}|{_TIME_SUFFIX_PATTERN}",
            "",
        )
    )
    return regexp_replace(stripped, _QUANTIFIER_PATTERN, "")
