"""DuckDB SQL equivalents of the exact (non-approximate) numeric result queries."""

from panelwise.plans.common_sql import classified

_QUANTITY_PATTERN = (
    r"^ *(<=|>=|<|>|=)? *([+-]?\d{1,15}(?:\.\d+)?) *([a-zA-Z]+/[a-zA-Z]+)? *$"
)

PARSE_QUANTITIES = f"""WITH {classified()},
parsed AS (
    SELECT test_code_ordered, value, regexp_extract(value, '{_QUANTITY_PATTERN}', ['sign', 'digits', 'unit']) AS part
    FROM split WHERE regexp_matches(value, '{_QUANTITY_PATTERN}'))
SELECT test_code_ordered, value, coalesce(nullif(part.sign, ''), '=') AS comparator, part.digits::DOUBLE AS quantity,
       nullif(part.unit, '') AS unit, nullif(part.unit, '') = test_catalog.unit AS unit_matches
FROM parsed LEFT JOIN test_catalog ON test_code = test_code_ordered"""

NUMERIC_STATS_BY_TEST = f"""WITH {classified()},
gathered AS (
    SELECT test_name, count(*) AS n, min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
           stddev_samp(number) AS stddev_value, list(number ORDER BY number) AS ascending
    FROM numbers GROUP BY test_name)
SELECT * EXCLUDE (ascending), ascending[(25 * n + 999) // 1000] AS p025, ascending[(n + 1) // 2] AS p500,
       ascending[(975 * n + 999) // 1000] AS p975
FROM gathered"""

RESULT_CORRELATIONS = f"""WITH {classified()},
readings AS (
    SELECT patient_mrn, ordered_datetime, test_code_ordered AS code, min(number) AS x FROM numbers GROUP BY ALL),
ranked AS (
    SELECT a.code AS code_a, b.code AS code_b,
           rank() OVER by_a + count(*) OVER by_a AS rank_a, rank() OVER by_b + count(*) OVER by_b AS rank_b
    FROM readings a JOIN readings b USING (patient_mrn, ordered_datetime) WHERE a.code < b.code
    WINDOW by_a AS (PARTITION BY a.code, b.code ORDER BY a.x), by_b AS (PARTITION BY a.code, b.code ORDER BY b.x))
SELECT code_a, code_b, count(*) AS n_orders,
       CASE WHEN min(rank_a) < max(rank_a) AND min(rank_b) < max(rank_b) THEN corr(rank_a, rank_b) END AS correlation
FROM ranked GROUP BY 1, 2"""
