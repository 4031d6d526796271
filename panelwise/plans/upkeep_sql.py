"""DuckDB SQL equivalents of the load and refresh queries."""

from panelwise.plans.common_sql import MERGE_CTES, baskets, classified, itemsets

_BEFORE_AFTER_CTES = f"""{MERGE_CTES},
states AS (SELECT 'before' AS state, * FROM lab_results UNION ALL BY NAME SELECT 'after' AS state, * FROM merged)"""

VALIDATE_RESULTS = f"""WITH {classified()},
judged AS (
    SELECT CASE WHEN patient_mrn IS NULL THEN 'null_patient' WHEN ordered_datetime IS NULL THEN 'null_time'
                WHEN test_name IS NULL THEN 'null_test' WHEN result IS NULL THEN 'null_result'
                WHEN result <> '' AND last_filled IS NULL THEN 'breaks_only' ELSE 'accepted' END AS outcome
    FROM split),
outcomes AS (
    SELECT unnest(['null_patient', 'null_time', 'null_test', 'null_result', 'breaks_only', 'accepted']) AS outcome)
SELECT outcome, count(judged.outcome) AS n FROM outcomes LEFT JOIN judged USING (outcome) GROUP BY outcome"""

YEARLY_DATASET_RUNS = f"""
WITH RECURSIVE {classified()}, {baskets(scope="year(ordered_datetime)")}, {itemsets(min_count=10)},
years AS (
    SELECT year(ordered_datetime)::INTEGER AS dataset_year, count(*) AS n_rows,
           count(*) FILTER (category = 'other') AS n_unclassified
    FROM classified WHERE ordered_datetime IS NOT NULL GROUP BY ALL)
SELECT *, (SELECT count(*) FROM baskets WHERE scope = dataset_year) AS n_baskets,
       (SELECT count(*) FROM itemsets WHERE scope = dataset_year) AS n_itemsets,
       (SELECT count(*) FROM rules WHERE scope = dataset_year) AS n_rules
FROM years"""

MERGE_RESULT_FEED = f"WITH {MERGE_CTES} SELECT * FROM merged"

REFRESH_RESULT_PROFILE = f"""WITH {_BEFORE_AFTER_CTES}, {classified("states")}
SELECT date_trunc('month', ordered_datetime)::DATE AS result_month, label,
       count(*) FILTER (state = 'before') AS n_before, count(*) FILTER (state = 'after') AS n_after
FROM classified WHERE result IS NOT NULL GROUP BY ALL"""

REFRESH_RULE_TABLE = f"""WITH RECURSIVE {_BEFORE_AFTER_CTES}, {baskets("states", scope="state")}, {itemsets()}
SELECT antecedent, consequent,
       CASE WHEN count(*) = 2 THEN 'kept' WHEN max(scope) = 'after' THEN 'added' ELSE 'dropped' END AS status,
       max(support) FILTER (scope = 'before') AS support_before,
       max(confidence) FILTER (scope = 'before') AS confidence_before,
       max(support) FILTER (scope = 'after') AS support_after,
       max(confidence) FILTER (scope = 'after') AS confidence_after
FROM rules GROUP BY antecedent, consequent"""
