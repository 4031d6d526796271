"""DuckDB SQL equivalents of the patient history queries."""

from panelwise.plans.common_sql import baskets, classified

ORDER_SESSIONS = f"""WITH {baskets()},
gaps AS (
    SELECT *, lag(ordered_datetime) OVER (PARTITION BY patient_mrn ORDER BY ordered_datetime) AS previous FROM baskets),
numbered AS (
    SELECT *, count(*) FILTER (ordered_datetime > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY patient_mrn ORDER BY ordered_datetime) AS session
    FROM gaps)
SELECT patient_mrn, min(ordered_datetime) AS session_start, max(ordered_datetime) AS session_end, count(*) AS n_orders,
       array_to_string(list_sort(list_distinct(flatten(list(items)))), '::') AS basket
FROM numbered GROUP BY patient_mrn, session"""

REPEAT_TESTING = """
WITH requests AS (
    SELECT DISTINCT patient_mrn, test_code_ordered, ordered_datetime FROM lab_results
    WHERE patient_mrn IS NOT NULL AND test_code_ordered IS NOT NULL AND ordered_datetime IS NOT NULL),
compared AS (
    SELECT *, lag(ordered_datetime) OVER history AS previous,
           ordered_datetime < previous + to_hours(min_repeat_hours) AS is_early
    FROM requests LEFT JOIN test_catalog ON test_code = test_code_ordered
    WINDOW history AS (PARTITION BY patient_mrn, test_code_ordered ORDER BY ordered_datetime))
SELECT test_code_ordered, count(*) AS n_requests, count(previous) AS n_repeats,
       CASE WHEN min_repeat_hours IS NOT NULL THEN count(*) FILTER (is_early) END AS n_early,
       CASE WHEN min_repeat_hours IS NOT NULL THEN count(DISTINCT patient_mrn) FILTER (is_early) END AS n_patients_early
FROM compared GROUP BY test_code_ordered, min_repeat_hours"""

FOLLOW_UP_RULES = f"""WITH {baskets()},
common AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS n_item FROM members
    QUALIFY 100 * n_item >= (SELECT count(*) FROM baskets))
SELECT a.item AS first_item, b.item AS next_item, a.n_item AS n_first,
       count(DISTINCT (a.patient_mrn, a.ordered_datetime)) AS n_followed, n_followed / a.n_item AS confidence
FROM common a JOIN common b ON a.patient_mrn = b.patient_mrn AND b.ordered_datetime > a.ordered_datetime
                           AND b.ordered_datetime <= a.ordered_datetime + INTERVAL 72 HOUR
GROUP BY 1, 2, 3"""

ORDER_SEQUENCES = f"""WITH {baskets()},
ones AS (SELECT patient_mrn, item AS first_item, min(ordered_datetime) AS reached FROM members GROUP BY ALL),
twos AS (
    SELECT patient_mrn, first_item, item AS second_item, min(ordered_datetime) AS reached
    FROM ones JOIN members USING (patient_mrn) WHERE ordered_datetime > ones.reached GROUP BY 1, 2, 3),
had AS (
    SELECT patient_mrn, first_item, second_item, item AS third_item
    FROM twos JOIN members USING (patient_mrn) WHERE ordered_datetime > reached
    UNION SELECT patient_mrn, first_item, second_item, NULL FROM twos),
counts AS (
    SELECT first_item, second_item, third_item, count(*) AS n_patients,
           count(*) / (SELECT count(DISTINCT patient_mrn) FROM baskets) AS support
    FROM had GROUP BY 1, 2, 3)
SELECT * FROM counts WHERE n_patients >= 10 AND support >= 0.05"""

REFLEX_ORDERS = f"""WITH {classified()}, {baskets()},
outcomes AS (
    SELECT DISTINCT patient_mrn, ordered_datetime AS moment, test_catalog.test_name,
           CASE WHEN number < ref_low THEN 'low' WHEN number > ref_high THEN 'high' ELSE 'normal' END AS level,
           patient_mrn = '9999999999' AS is_placeholder
    FROM numbers JOIN test_catalog ON test_code = test_code_ordered
    WHERE patient_mrn IS NOT NULL AND ordered_datetime IS NOT NULL),
rates AS (
    SELECT test_name, level, is_placeholder, item AS next_item, n_orders,
           count(DISTINCT (patient_mrn, moment)) AS n_followed, n_followed / n_orders AS rate
    FROM (SELECT *, count(*) OVER (PARTITION BY test_name, level, is_placeholder) AS n_orders FROM outcomes)
    JOIN members USING (patient_mrn)
    WHERE ordered_datetime > moment AND ordered_datetime <= moment + INTERVAL 72 HOUR GROUP BY 1, 2, 3, 4, 5),
normals AS (SELECT test_name, is_placeholder, count(*) AS m FROM outcomes WHERE level = 'normal' GROUP BY ALL),
compared AS (
    SELECT rates.*, rates.rate / normal.rate AS rate_ratio, rates.n_followed - 1 AS a,
           coalesce(normal.n_followed, 0) AS b, m
    FROM rates LEFT JOIN normals USING (test_name, is_placeholder)
    LEFT JOIN (SELECT * FROM rates WHERE level = 'normal') normal USING (test_name, is_placeholder, next_item)
    WHERE rates.level <> 'normal')
SELECT * EXCLUDE (a, b, m),
       (a + 2 - 2 * sqrt(a - a * a / n_orders + 1)) / (n_orders + 4) * (m + 4) / (b + 2 + 2 * sqrt(b - b * b / m + 1))
           AS ratio_floor,
       coalesce(ratio_floor >= 1.5 AND NOT is_placeholder, false) AS is_prompted
FROM compared"""

ABNORMAL_EPISODES = f"""WITH {classified()},
readings AS (
    SELECT patient_mrn, test_code_ordered, ordered_datetime AS moment, min(number) AS x,
           CASE WHEN x < ref_low THEN 'low' WHEN x > ref_high THEN 'high' ELSE 'normal' END AS flag
    FROM numbers JOIN test_catalog ON test_code = test_code_ordered
    WHERE patient_mrn IS NOT NULL AND ordered_datetime IS NOT NULL GROUP BY 1, 2, 3, ref_low, ref_high),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY patient_mrn, test_code_ordered ORDER BY moment)
            - row_number() OVER (PARTITION BY patient_mrn, test_code_ordered, flag ORDER BY moment) AS island
    FROM readings),
runs AS (
    SELECT patient_mrn, test_code_ordered, min(moment) AS episode_start, max(moment) AS episode_end, flag,
           count(*) AS n_readings, CASE WHEN flag = 'low' THEN min(x) ELSE max(x) END AS worst_value
    FROM islands GROUP BY patient_mrn, test_code_ordered, flag, island)
SELECT *, lead(episode_start) OVER history AS next_datetime,
       CASE WHEN lead(flag) OVER history IS NULL THEN 'open'
            WHEN lead(flag) OVER history = 'normal' THEN 'resolved' ELSE 'reversed' END AS outcome,
       patient_mrn = '9999999999' AS is_placeholder
FROM runs WINDOW history AS (PARTITION BY patient_mrn, test_code_ordered ORDER BY episode_start)
QUALIFY flag <> 'normal'"""
