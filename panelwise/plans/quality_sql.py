"""DuckDB SQL equivalents of the data quality checks."""

from panelwise.plans.common_sql import classified

CONFLICTING_RESULTS = f"""WITH {classified()}
SELECT ordered_datetime, patient_mrn, order_number, test_code_ordered, value, count(*) AS n_rows,
       count(*) OVER (PARTITION BY ordered_datetime, patient_mrn, order_number, test_code_ordered) AS n_values
FROM split
WHERE ordered_datetime IS NOT NULL AND patient_mrn IS NOT NULL AND order_number IS NOT NULL
  AND test_code_ordered IS NOT NULL AND value IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 QUALIFY n_values > 1"""

DELTA_CHECKS = f"""WITH {classified()},
readings AS (
    SELECT patient_mrn, ordered_datetime, test_code_ordered, min(number) AS reading
    FROM numbers WHERE patient_mrn IS NOT NULL AND ordered_datetime IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, lag(ordered_datetime) OVER history AS previous_datetime, lag(reading) OVER history AS previous_reading
    FROM readings WINDOW history AS (PARTITION BY patient_mrn, test_code_ordered ORDER BY ordered_datetime))
SELECT compared.*, (reading - previous_reading) / (ref_high - ref_low) AS jump,
       patient_mrn = '9999999999' AS is_placeholder
FROM compared JOIN test_catalog ON test_code = test_code_ordered
WHERE ref_high > ref_low AND ordered_datetime <= previous_datetime + INTERVAL 72 HOUR AND abs(jump) > 1"""

REPORTING_SHIFTS = f"""WITH {classified()},
months AS (
    SELECT resulting_lab_location, test_name, date_trunc('month', ordered_datetime)::DATE AS result_month,
           list(category) AS kinds
    FROM classified WHERE result IS NOT NULL AND ordered_datetime IS NOT NULL GROUP BY ALL),
paired AS (
    SELECT this.*, flatten(list(past.kinds)) AS earlier
    FROM months this JOIN months past
      ON past.resulting_lab_location IS NOT DISTINCT FROM this.resulting_lab_location
     AND past.test_name IS NOT DISTINCT FROM this.test_name
     AND date_diff('month', past.result_month, this.result_month) BETWEEN 1 AND 3
    GROUP BY ALL),
cells AS (
    SELECT resulting_lab_location, test_name, result_month, len(kinds) AS n_rows, len(earlier) AS n_earlier,
           len(list_filter(kinds, lambda other: other = kind)) AS a,
           len(list_filter(earlier, lambda other: other = kind)) AS b, (a + b) / (n_rows + n_earlier) AS pooled
    FROM (SELECT *, unnest(list_distinct(kinds || earlier)) AS kind FROM paired))
SELECT * EXCLUDE (a, b, pooled), sum(greatest(a * n_earlier - b * n_rows, 0)) / (n_rows * n_earlier) AS shift,
       round(2 * sum(a * ln(greatest(a, 1) / (n_rows * pooled)) + b * ln(greatest(b, 1) / (n_earlier * pooled))), 4)
           AS score
FROM cells GROUP BY 1, 2, 3, 4, 5 HAVING shift >= 0.25 AND score >= 13.3"""

TURNAROUND_TIMES = """
WITH marked AS (
    SELECT *, (epoch_us(sent_at) - epoch_us(ordered_datetime)) / 60e6 AS wait,
           bool_or(message_type = 'correct') OVER result AS corrected,
           bool_or(message_type = 'cancel') OVER result AS cancelled
    FROM lab_feed WHERE order_number IS NOT NULL AND ordered_datetime IS NOT NULL AND test_code_ordered IS NOT NULL
    WINDOW result AS (PARTITION BY order_number, ordered_datetime, test_code_ordered)),
firsts AS (
    SELECT DISTINCT ON (order_number, ordered_datetime, test_code_ordered) * FROM marked
    WHERE message_type = 'new' ORDER BY sent_at, message_id),
gathered AS (
    SELECT resulting_lab_location, test_code_ordered, count(*) AS n_results, count(*) FILTER (wait < 0) AS n_negative,
           count(*) FILTER (corrected) AS n_corrected, count(*) FILTER (cancelled) AS n_cancelled,
           list(wait ORDER BY wait) FILTER (wait >= 0) AS waits
    FROM firsts GROUP BY 1, 2)
SELECT * EXCLUDE (waits), waits[(len(waits) + 1) // 2] AS p50_minutes, waits[(9 * len(waits) + 9) // 10] AS p90_minutes
FROM gathered"""
