"""Batch equivalents of the streaming queries in DuckDB SQL, computed over the full input."""

from panelwise.plans.common_sql import (
    MERGE_CTES,
    MINING_CTES,
    baskets,
    classified,
    mentions,
)
from panelwise.plans.rules_sql import RULE_COUNTS

STREAM_RESULT_PROFILE = f"""WITH {classified()},
found AS (
    SELECT resulting_lab_location, histogram(label) AS counts FROM classified WHERE result IS NOT NULL GROUP BY ALL),
wanted AS (SELECT *, unnest((SELECT list(label) FROM profile_labels)) AS label FROM found)
SELECT resulting_lab_location, label, coalesce(counts[label], 0)::BIGINT AS n FROM wanted"""

STREAM_DAILY_MENTIONS = f"""WITH {mentions()}
SELECT test_name, ordered_datetime::DATE AS order_date,
       count(*) FILTER (has_present) AS n_present, count(*) FILTER (has_present AND is_negated) AS n_present_no,
       count(*) FILTER (has_detect) AS n_detect, count(*) FILTER (has_detect AND is_negated) AS n_detect_no
FROM mentions WHERE (has_present OR has_detect) AND test_name IS NOT NULL AND ordered_datetime IS NOT NULL
GROUP BY ALL"""

STREAM_CLASSIFIED_RESULTS = f"""WITH {classified("lab_feed")}
SELECT DISTINCT message_id, sent_at, test_name, value, category
FROM classified WHERE message_type IN ('new', 'correct')"""

STREAM_CURRENT_RESULTS = f"""WITH {MERGE_CTES}
SELECT order_number, ordered_datetime, test_code_ordered, message_id, patient_mrn, test_name, result, n_messages
FROM winners WHERE message_type <> 'cancel'"""

STREAM_ORDER_BASKETS = f"""WITH {baskets()}
SELECT patient_mrn, ordered_datetime, basket, n_items, count(*) AS n_lines
FROM baskets JOIN lines USING (patient_mrn, ordered_datetime) GROUP BY ALL"""

STREAM_FREQUENT_ITEMSETS = (
    f"WITH {MINING_CTES} SELECT itemset, freq, support FROM itemsets WHERE n_items <= 3"
)

_NEW_RESULTS = "(SELECT * FROM lab_feed WHERE message_type = 'new')"

STREAM_RULE_MONITOR = f"""WITH {MINING_CTES},
arrived AS (WITH {baskets(_NEW_RESULTS)} SELECT scope, items, count(*) AS weight FROM baskets GROUP BY ALL)
SELECT antecedent, consequent, confidence, {RULE_COUNTS}, n_both / nullif(n_antecedent, 0) AS live_confidence
FROM rules LEFT JOIN arrived USING (scope) GROUP BY antecedent, consequent, confidence"""
