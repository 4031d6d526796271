"""DuckDB SQL equivalents of the exact (non-approximate) order queries."""

from panelwise.plans.common_sql import ALLOWLIST_ITEM_EXPR, baskets

_WITH_DEFAULT_BASKETS = f"WITH {baskets()}"
_WITH_ALLOWLIST_BASKETS = f"WITH {baskets(item=ALLOWLIST_ITEM_EXPR)}"
_RESULTS_WITH_ORDER_KEY = (
    "lab_results WHERE patient_mrn IS NOT NULL AND ordered_datetime IS NOT NULL"
)

ORDER_LINES = f"SELECT patient_mrn, ordered_datetime, battery_name, test_name FROM {_RESULTS_WITH_ORDER_KEY}"

ORDER_ITEMS = f"{_WITH_DEFAULT_BASKETS} SELECT patient_mrn, ordered_datetime, battery_name, test_name, item FROM lines"

ORDER_ITEMS_ALLOWLIST = f"{_WITH_ALLOWLIST_BASKETS} SELECT patient_mrn, ordered_datetime, battery_name, test_name, item FROM lines"

GROUP_ORDERS = f"""
SELECT patient_mrn, ordered_datetime,
       list(struct_pack(battery_name, test_name) ORDER BY battery_name NULLS FIRST, test_name NULLS FIRST) AS lines,
       count(*) AS n_lines
FROM {_RESULTS_WITH_ORDER_KEY} GROUP BY ALL"""

ORDER_BASKETS = f"{_WITH_DEFAULT_BASKETS} SELECT patient_mrn, ordered_datetime, basket, n_items FROM baskets"

ALLOWLIST_BASKETS = f"{_WITH_ALLOWLIST_BASKETS} SELECT patient_mrn, ordered_datetime, basket, n_items FROM baskets"

ORDER_COUNT = f"{_WITH_DEFAULT_BASKETS} SELECT count(*) AS n_baskets FROM baskets"

ORDER_SIZE_HISTOGRAM = (
    f"SELECT n_lines, count(*) AS n_orders FROM ({GROUP_ORDERS}) GROUP BY n_lines"
)

BASKET_SIZE_HISTOGRAM = f"{_WITH_DEFAULT_BASKETS} SELECT n_items, count(*) AS n_orders FROM baskets GROUP BY n_items"

ORDER_SIZE_REPORT = ORDER_SIZE_HISTOGRAM

BASKET_SIZE_REPORT = BASKET_SIZE_HISTOGRAM

COUNT_REPORT = f"""
SELECT coalesce(n_lines, n_items) AS size, coalesce(by_lines.n_orders, 0) AS n_orders_by_lines,
       coalesce(by_items.n_orders, 0) AS n_orders_by_items
FROM ({ORDER_SIZE_HISTOGRAM}) by_lines FULL JOIN ({BASKET_SIZE_HISTOGRAM}) by_items ON n_lines = n_items"""

ITEM_FREQUENCIES = f"""{_WITH_DEFAULT_BASKETS},
counts AS (SELECT item, count(*) AS n_orders, (SELECT count(*) FROM baskets) AS n_baskets FROM members GROUP BY item)
SELECT *, n_orders / n_baskets AS support FROM counts"""

TOP_ITEMS = f"""
SELECT item, n_orders, row_number() OVER (ORDER BY n_orders DESC, item) AS position
FROM ({ITEM_FREQUENCIES}) QUALIFY position <= 20"""

ORDER_KEY_AUDIT = f"""
WITH links AS (SELECT DISTINCT patient_mrn, ordered_datetime, order_number FROM {_RESULTS_WITH_ORDER_KEY} AND order_number <> ''),
fans AS (
    SELECT 'numbers_per_order' AS direction, count(*) AS fan_out FROM links GROUP BY patient_mrn, ordered_datetime
    UNION ALL SELECT 'orders_per_number', count(*) FROM links GROUP BY order_number)
SELECT direction, fan_out, count(*) AS n FROM fans GROUP BY ALL"""

LINKED_ORDER_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT struct_pack(ordered_datetime, patient_mrn) AS node, nullif(order_number, '') AS number
    FROM {_RESULTS_WITH_ORDER_KEY}),
reached AS (
    SELECT node AS origin, node FROM links
    UNION
    SELECT origin, there.node FROM reached JOIN links here USING (node) JOIN links there USING (number)),
grouped AS (SELECT origin, min(node) AS earliest, count(*) AS group_size FROM reached GROUP BY origin)
SELECT origin.patient_mrn, origin.ordered_datetime, earliest.patient_mrn AS first_patient_mrn,
       earliest.ordered_datetime AS first_datetime, group_size
FROM grouped"""

BATTERY_COMPLETENESS = f"""
WITH reported AS (
    SELECT DISTINCT patient_mrn, ordered_datetime, battery_code_ordered AS battery_code, test_code_ordered AS test_code
    FROM {_RESULTS_WITH_ORDER_KEY} AND battery_code_ordered <> ''),
pairs AS (
    SELECT battery_code, test_code, true AS listed FROM battery_members
    UNION ALL SELECT battery_code, test_code, false FROM reported WHERE test_code IS NOT NULL),
totals AS (SELECT battery_code, count(DISTINCT (patient_mrn, ordered_datetime)) AS total FROM reported GROUP BY ALL)
SELECT battery_code, test_code, bool_or(listed) AS is_member, coalesce(total, 0) AS n_battery_orders,
       count(*) FILTER (NOT listed) AS n_with_test, n_with_test / total AS share
FROM pairs LEFT JOIN totals USING (battery_code) GROUP BY battery_code, test_code, total"""
