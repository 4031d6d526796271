"""DuckDB SQL equivalents of the peer itemset queries."""

from panelwise.plans.rules_sql import ORDER_ASSOCIATIONS

_WITH_PEER_CTES = """
WITH judged AS (
    SELECT *, coalesce(freq >= 1 AND len(itemset) > 0 AND list_count(itemset) = len(itemset), false) AS is_usable
    FROM peer_itemsets),
itemsets AS (
    SELECT dataset_id, list_sort(list_distinct(itemset)) AS items, max(freq) AS f, count(DISTINCT freq) AS n_freqs
    FROM judged WHERE is_usable GROUP BY ALL),
candidates AS (
    SELECT whole.dataset_id, whole.items, array_to_string(x.items, '::') AS antecedent, member AS consequent,
           whole.f AS freq_union, x.f AS freq_antecedent, y.f AS freq_consequent, whole.f / x.f AS confidence
    FROM (SELECT *, unnest(items) AS member FROM itemsets WHERE len(items) > 1) whole
    LEFT JOIN itemsets x ON x.dataset_id = whole.dataset_id
                        AND x.items = list_filter(whole.items, lambda other: other <> member)
    LEFT JOIN itemsets y ON y.dataset_id = whole.dataset_id AND y.items = [member])"""

RULE_CANDIDATES = f"""{_WITH_PEER_CTES}
SELECT dataset_id, antecedent, consequent, freq_union, freq_antecedent, freq_consequent
FROM candidates WHERE freq_antecedent IS NOT NULL AND freq_consequent IS NOT NULL"""

RULES_CONFIDENCE = f"""{_WITH_PEER_CTES}
SELECT dataset_id, antecedent, consequent, confidence FROM candidates WHERE confidence >= 0.8"""

RULES_LIFT = f"""{_WITH_PEER_CTES}
SELECT dataset_id, antecedent, consequent, confidence,
       freq_union / (freq_antecedent::DOUBLE * freq_consequent) AS lift_unscaled
FROM candidates WHERE confidence >= 0.8 AND freq_consequent IS NOT NULL"""

RULES_MEASURES = f"""{_WITH_PEER_CTES}
SELECT dataset_id, antecedent, consequent, freq_union / nullif(order_count, 0) AS support, confidence,
       order_count::DOUBLE * freq_union / (freq_antecedent::DOUBLE * freq_consequent) AS lift,
       CASE WHEN confidence = 1 THEN -1 ELSE (1 - support) / (1 - confidence) END AS conviction,
       (1 - freq_consequent / nullif(order_count, 0)) / nullif(1 - confidence, 0) AS conviction_standard
FROM candidates JOIN peer_datasets USING (dataset_id)
WHERE confidence >= 0.8 AND freq_consequent IS NOT NULL AND order_count >= 0"""

ITEMSET_AUDIT = f"""{_WITH_PEER_CTES},
by_row AS (
    SELECT dataset_id, count(*) AS n_rows, count(*) FILTER (NOT is_usable) AS n_unusable FROM judged GROUP BY ALL),
by_set AS (
    SELECT dataset_id, count(*) AS n_sets, count(*) FILTER (n_freqs > 1) AS n_conflicting,
           count(*) FILTER (f > order_count) AS n_above_orders
    FROM itemsets LEFT JOIN peer_datasets USING (dataset_id) GROUP BY ALL),
by_subset AS (
    SELECT dataset_id, count(DISTINCT items) FILTER (freq_antecedent IS NULL) AS n_missing_subset,
           count(DISTINCT items) FILTER (freq_union > freq_antecedent) AS n_above_subset
    FROM candidates GROUP BY ALL)
SELECT dataset_id, n_rows, n_unusable, coalesce(n_sets, 0) AS n_sets, coalesce(n_conflicting, 0) AS n_conflicting,
       coalesce(n_missing_subset, 0) AS n_missing_subset, coalesce(n_above_subset, 0) AS n_above_subset,
       coalesce(n_above_orders, 0) AS n_above_orders
FROM by_row LEFT JOIN by_set USING (dataset_id) LEFT JOIN by_subset USING (dataset_id)"""

POOLED_ITEMSETS = f"""{_WITH_PEER_CTES}
SELECT peer_name, array_to_string(items, '::') AS itemset, count(*) AS n_datasets, sum(f)::BIGINT AS freq,
       sum(order_count)::BIGINT AS n_orders, sum(f) / sum(order_count) AS support,
       min(f / order_count) AS min_support, max(f / order_count) AS max_support
FROM itemsets JOIN peer_datasets USING (dataset_id) WHERE order_count > 0 GROUP BY peer_name, items"""

PEER_RULE_COMPARISON = f"""
SELECT antecedent, consequent, own.confidence, count(dataset_id) AS n_datasets,
       count(*) FILTER (peer.confidence >= 0.8) AS n_confirming,
       sum(freq_union) / sum(freq_antecedent) AS peer_confidence
FROM ({ORDER_ASSOCIATIONS}) own
LEFT JOIN ({_WITH_PEER_CTES} SELECT * FROM candidates WHERE freq_union <= freq_antecedent) peer USING (antecedent, consequent)
GROUP BY 1, 2, 3"""
