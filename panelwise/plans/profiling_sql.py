"""DuckDB SQL equivalents of the profiling queries."""

from panelwise.plans.common_sql import classified, shape

_WITH_CLASSIFIED = f"WITH {classified()}"
_CATEGORY_COUNTS = """
    count(*) FILTER (category = 'numeric') AS n_numeric, count(*) FILTER (category = 'posneg') AS n_posneg,
    count(*) FILTER (category = 'range') AS n_range, count(*) FILTER (category = 'unit') AS n_unit,
    count(*) FILTER (category = 'other') AS n_other"""

RESULT_PROFILE = f"""{_WITH_CLASSIFIED}
SELECT label, count(category) AS n FROM profile_labels LEFT JOIN classified USING (label) GROUP BY label"""

RESULT_ROWS = "SELECT result, test_name FROM lab_results"

SPLIT_RESULTS = f"{_WITH_CLASSIFIED} SELECT result, test_name, value, comment, result_group FROM split"

PARTITION_BY_COMMENT = (
    f"{_WITH_CLASSIFIED} SELECT result_group, value, comment, test_name FROM split"
)

VALUE_FLAGS = f"{_WITH_CLASSIFIED} SELECT test_name, value, is_numeric, is_digits, is_posneg, is_range, is_unit FROM flagged"

FLAG_NUMERIC = f"{_WITH_CLASSIFIED} SELECT test_name, value, is_numeric FROM flagged"

FLAG_DIGITS = f"{_WITH_CLASSIFIED} SELECT test_name, value, is_digits FROM flagged"

FLAG_POSNEG = f"{_WITH_CLASSIFIED} SELECT test_name, value, is_posneg FROM flagged"

FLAG_RANGE = f"{_WITH_CLASSIFIED} SELECT test_name, value, is_range FROM flagged"

FLAG_UNIT = f"{_WITH_CLASSIFIED} SELECT test_name, value, is_unit FROM flagged"

CLASSIFY_RESULTS = (
    f"{_WITH_CLASSIFIED} SELECT result, test_name, value, category FROM classified"
)

UNCLASSIFIED_RESULTS = f"""{_WITH_CLASSIFIED}
SELECT result_group, value, comment, test_name FROM classified WHERE category = 'other'"""

CATEGORY_SUMMARY = f"""{_WITH_CLASSIFIED}
SELECT 'all_' || category AS label, count(value) AS n
FROM categories LEFT JOIN classified USING (category) GROUP BY category"""

CATEGORY_MIX_BY_TEST = f"""{_WITH_CLASSIFIED},
mix AS (
    SELECT test_name, count(*) AS n_rows, count(*) - count(result) AS n_null, {_CATEGORY_COUNTS},
           count(comment) AS n_with_comment
    FROM classified GROUP BY test_name)
SELECT *, CASE nullif(greatest(n_numeric, n_posneg, n_range, n_unit, n_other), 0)
              WHEN n_numeric THEN 'numeric' WHEN n_posneg THEN 'posneg' WHEN n_range THEN 'range'
              WHEN n_unit THEN 'unit' WHEN n_other THEN 'other' END AS main_category
FROM mix"""

PROFILE_ROLLUP = f"""{_WITH_CLASSIFIED},
dated AS (
    SELECT *, date_trunc('month', ordered_datetime)::DATE AS result_month FROM classified WHERE result IS NOT NULL)
SELECT 'month' AS grain, resulting_lab_location, result_month, {_CATEGORY_COUNTS} FROM dated GROUP BY 2, 3
UNION ALL SELECT 'location', resulting_lab_location, NULL, {_CATEGORY_COUNTS} FROM dated GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, {_CATEGORY_COUNTS} FROM dated"""

UNCLASSIFIED_SHAPES = f"""{_WITH_CLASSIFIED},
shapes AS (
    SELECT test_name, {shape("value")} AS shape, count(*) AS n, count(DISTINCT value) AS n_values
    FROM classified WHERE category = 'other' GROUP BY ALL)
SELECT test_name, shape, row_number() OVER (PARTITION BY test_name ORDER BY n DESC, shape) AS position, n, n_values,
       n / sum(n) OVER (PARTITION BY test_name) AS share
FROM shapes QUALIFY position <= 10"""

COMMENT_LINE_FREQUENCIES = f"""{_WITH_CLASSIFIED},
numbered AS (SELECT row_number() OVER () AS row_no, test_name, pieces FROM split),
phrases AS (SELECT row_no, test_name, {shape("unnest(pieces[2:])")} AS phrase FROM numbered)
SELECT phrase, count(*) AS n_lines, count(DISTINCT row_no) AS n_rows, count(DISTINCT test_name) AS n_tests
FROM phrases WHERE phrase <> '' GROUP BY phrase"""

APPROX_COMMON_VALUES = """
SELECT test_name, result, count(*) AS n_estimate, sum(count(*)) OVER ()::BIGINT AS n_total
FROM lab_results WHERE test_name IS NOT NULL AND result IS NOT NULL
GROUP BY test_name, result QUALIFY 1000 * n_estimate >= n_total"""

RESULTS_FOR_TEST = """
SELECT 'InfluenzaAPCR' AS label, test_name, result FROM lab_results WHERE test_name = 'Influenza A PCR'"""

COUNT_BY_TEST = "SELECT test_name, count(*) AS n FROM lab_results GROUP BY test_name"

TESTS_BY_VOLUME = f"""
SELECT *, row_number() OVER (ORDER BY n DESC, test_name NULLS FIRST) AS position FROM ({COUNT_BY_TEST})"""

TEST_NAME_VARIANTS = f"""
SELECT test_name, first_value(test_name) OVER (spellings ORDER BY n DESC, test_name) AS main_name, n,
       (sum(n) OVER spellings)::BIGINT AS n_family
FROM ({COUNT_BY_TEST}) WHERE test_name IS NOT NULL
WINDOW spellings AS (PARTITION BY replace(lower(test_name), ' ', '')) QUALIFY count(*) OVER spellings > 1"""
