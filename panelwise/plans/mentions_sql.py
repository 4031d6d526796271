"""DuckDB reference SQL for the mention queries."""

from panelwise.plans.common_sql import (
    LINE_BREAK_PATTERN,
    classified,
    is_negated,
    mentions,
)

_NEGATION_COUNTS = """
    count(*) FILTER (has_present) AS present, count(*) FILTER (has_present AND is_negated) AS present_no,
    count(*) FILTER (has_detect) AS detect, count(*) FILTER (has_detect AND is_negated) AS detect_no,
    count(*) FILTER (has_present AND has_detect) AS "both",
    count(*) FILTER (has_present AND has_detect AND is_negated) AS both_no"""

_POLARITY_COUNTS = """
    count(*) FILTER (has_present) AS present, count(*) FILTER (has_present AND has_pos) AS present_pos,
    count(*) FILTER (has_present AND has_neg) AS present_neg,
    count(*) FILTER (has_detect) AS detect, count(*) FILTER (has_detect AND has_pos) AS detect_pos,
    count(*) FILTER (has_detect AND has_neg) AS detect_neg, count(*) AS total"""


def _overall_summary_sql(count_exprs: str) -> str:
    return f"""WITH {mentions()}, counts AS (SELECT {count_exprs} FROM mentions)
SELECT 'all_' || suffix AS label, n FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME suffix VALUE n)"""


def _summary_by_test_sql(count_exprs: str) -> str:
    return f"""WITH {mentions()},
counts AS (SELECT test_name, {count_exprs} FROM mentions WHERE test_name IS NOT NULL GROUP BY test_name)
SELECT test_name, replace(test_name, ' ', '') || '_' || suffix AS label, n
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (test_name)) INTO NAME suffix VALUE n)"""


def _is_affirmed(expr: str) -> str:
    return (
        f"(regexp_matches(lower({expr}), 'present|detect') AND NOT {is_negated(expr)})"
    )


def _is_affirmed_in_any_clause(expr: str) -> str:
    clauses = f"regexp_split_to_array(lower({expr}), '{LINE_BREAK_PATTERN}|[.,;][[:space:]]|[[:space:]]but[[:space:]]')"
    return f"len(list_filter({clauses}, lambda clause: {_is_affirmed('clause')})) > 0"


FLAG_MENTIONS = f"""WITH {mentions()}
SELECT result, test_name, has_present, has_detect, is_negated, has_pos, has_neg FROM mentions"""

NEGATION_SUMMARY = _overall_summary_sql(_NEGATION_COUNTS)

POLARITY_SUMMARY = _overall_summary_sql(_POLARITY_COUNTS)

NEGATION_SUMMARY_BY_TEST = _summary_by_test_sql(_NEGATION_COUNTS)

POLARITY_SUMMARY_BY_TEST = _summary_by_test_sql(_POLARITY_COUNTS)

COMMENT_NEGATION_EFFECT = f"""WITH {classified()}, {mentions("split")},
sides AS (
    SELECT *, regexp_matches(lower(value), 'present|detect') AS in_value, {is_negated("value")} AS value_negated
    FROM mentions WHERE has_present OR has_detect)
SELECT test_name, count(*) AS n_mentions, count(*) FILTER (NOT in_value) AS n_comment_only,
       count(*) FILTER (in_value AND value_negated) AS n_value_negated,
       count(*) FILTER (in_value AND NOT value_negated AND is_negated) AS n_comment_negated,
       count(*) FILTER (in_value AND NOT is_negated) AS n_affirmed
FROM sides GROUP BY test_name"""

WEEKLY_DETECTION_RATES = f"""WITH {mentions()},
weeks AS (
    SELECT test_name, date_trunc('week', ordered_datetime)::DATE AS week_start, count(*) AS n_mentions,
           count(*) FILTER (NOT is_negated) AS n_affirmed
    FROM mentions WHERE (has_present OR has_detect) AND test_name IS NOT NULL AND ordered_datetime IS NOT NULL
    GROUP BY ALL)
SELECT this.*, this.n_affirmed / this.n_mentions AS rate, sum(near.n_affirmed) / sum(near.n_mentions) AS rate_4w
FROM weeks this JOIN weeks near ON near.test_name = this.test_name
                               AND this.week_start - near.week_start BETWEEN 0 AND 21
GROUP BY ALL"""

MENTION_RULE_ACCURACY = f"""WITH {mentions("result_reviews")}
SELECT has_present, has_detect, is_negated, has_pos, has_neg,
       count(*) FILTER (finding = 'positive') AS n_positive, count(*) FILTER (finding = 'negative') AS n_negative,
       count(*) FILTER (finding = 'indeterminate') AS n_indeterminate,
       greatest(n_positive, n_negative, n_indeterminate) / count(*) AS agreement
FROM mentions WHERE result IS NOT NULL AND finding IN ('positive', 'negative', 'indeterminate')
GROUP BY has_present, has_detect, is_negated, has_pos, has_neg"""

NEGATION_SCOPE_ACCURACY = f"""WITH {classified("result_reviews")},
verdicts AS (
    SELECT finding = 'positive' AS is_positive,
           unnest(['whole_result', 'whole_value', 'result_clauses', 'value_clauses']) AS scope,
           unnest([{_is_affirmed("result")}, {_is_affirmed("value")},
                   {_is_affirmed_in_any_clause("result")}, {_is_affirmed_in_any_clause("value")}]) AS is_affirmed
    FROM split
    WHERE finding IN ('positive', 'negative', 'indeterminate') AND regexp_matches(lower(result), 'present|detect'))
SELECT scope, count(*) AS n_reviews, count(*) FILTER (is_affirmed) AS n_affirmed,
       avg(is_positive::INT) FILTER (is_affirmed) AS precision, avg(is_affirmed::INT) FILTER (is_positive) AS recall
FROM verdicts GROUP BY scope"""
