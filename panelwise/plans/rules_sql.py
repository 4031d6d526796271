"""DuckDB SQL equivalents of the association rule queries."""

from panelwise.plans.common_sql import (
    ALLOWLIST_ITEM_EXPR,
    MINING_CTES,
    baskets,
    classified,
    itemsets,
)

_MEASURE_COLUMNS = "support, confidence, lift, conviction"

ORDER_ASSOCIATIONS = (
    f"WITH {MINING_CTES} SELECT antecedent, consequent, {_MEASURE_COLUMNS} FROM rules"
)

ALLOWLIST_ASSOCIATIONS = f"""WITH RECURSIVE {baskets(item=ALLOWLIST_ITEM_EXPR)}, {itemsets()}
SELECT antecedent, consequent, {_MEASURE_COLUMNS} FROM rules"""

RULE_REPORT = f"""WITH {MINING_CTES}
SELECT '[' || antecedent || ']' AS antecedent, '==>' AS arrow, '[' || consequent || ']' AS consequent, {_MEASURE_COLUMNS}
FROM rules"""

RULE_ANTECEDENT_COUNTS = f"WITH {MINING_CTES} SELECT antecedent, consequent, freq_union, freq_antecedent FROM candidates"

RULE_CONSEQUENT_COUNTS = f"WITH {MINING_CTES} SELECT antecedent, consequent, freq_union, freq_consequent FROM candidates"

NONREDUNDANT_RULES = f"""WITH {MINING_CTES}
SELECT rule.antecedent, rule.consequent, rule.support, rule.confidence,
       greatest(max(simpler.confidence), max(rule.freq_consequent / rule.n_baskets)) AS best_simpler
FROM rules rule LEFT JOIN candidates simpler ON simpler.consequent = rule.consequent
     AND simpler.left_items <> rule.left_items AND list_has_all(rule.left_items, simpler.left_items)
GROUP BY 1, 2, 3, 4 HAVING rule.confidence > best_simpler"""

RULE_RELIABILITY = f"""WITH {MINING_CTES}, widened AS (SELECT *, 1.96 * 1.96 / freq_antecedent AS slack FROM rules)
SELECT antecedent, consequent, confidence,
       (confidence + slack / 2 - sqrt(slack * (confidence * (1 - confidence) + slack / 4))) / (1 + slack)
           AS confidence_floor,
       support - support / lift AS leverage,
       confidence_floor >= 0.8 AND confidence_floor > freq_consequent / n_baskets AS is_reliable
FROM widened"""

THRESHOLD_SWEEP = f"""WITH RECURSIVE {baskets()}, {itemsets(0.01)},
supports AS (SELECT unnest([0.01, 0.02, 0.05, 0.1, 0.2]::DOUBLE[]) AS min_support),
grid AS (SELECT min_support, unnest([0.5, 0.7, 0.8, 0.9, 1.0]::DOUBLE[]) AS min_confidence FROM supports)
SELECT *, (SELECT count(*) FROM itemsets WHERE support >= min_support) AS n_itemsets,
       coalesce((SELECT max(n_items) FROM itemsets WHERE support >= min_support), 0) AS max_items,
       (SELECT count(*) FROM candidates WHERE support >= min_support AND confidence >= min_confidence) AS n_rules
FROM grid"""

RULES_BY_LOCATION = f"""WITH RECURSIVE {baskets(scope="resulting_lab_location")}, {itemsets(min_count=10)}
SELECT scope AS resulting_lab_location, antecedent, consequent, n_baskets, support, confidence, lift FROM rules"""

ABNORMAL_RESULT_RULES = f"""WITH RECURSIVE {classified()},
judged AS (
    SELECT patient_mrn, ordered_datetime,
           test_catalog.test_name
               || CASE WHEN number < ref_low THEN '=low' WHEN number > ref_high THEN '=high' END AS sign
    FROM numbers JOIN test_catalog ON test_code = test_code_ordered),
{baskets("judged", "sign")}, {itemsets(0.005, min_count=5)}
SELECT antecedent, consequent, support, confidence, lift FROM candidates WHERE confidence >= 0.5"""

INTEGER_ITEM_RULES = f"""WITH RECURSIVE
baskets AS (
    SELECT 0 AS scope, list(DISTINCT l_partkey ORDER BY l_partkey) AS items
    FROM lineitem WHERE l_partkey IS NOT NULL GROUP BY l_orderkey),
{itemsets(0, min_count=2, max_size=3)}
SELECT antecedent, consequent, freq_union AS freq, confidence, lift FROM candidates"""

# Weighted counts over ``rules`` joined to ``items`` rows, each of which represents ``weight`` baskets.
RULE_COUNTS = """
    coalesce(sum(weight) FILTER (list_has_all(items, left_items)), 0)::BIGINT AS n_antecedent,
    coalesce(sum(weight) FILTER (list_has_all(items, list_append(left_items, consequent))), 0)::BIGINT AS n_both"""

RULE_MONTHLY_TREND = f"""WITH {MINING_CTES},
monthly AS (
    SELECT scope, date_trunc('month', ordered_datetime)::DATE AS order_month, items, count(*) AS weight
    FROM baskets GROUP BY ALL)
SELECT antecedent, consequent, order_month, sum(weight)::BIGINT AS n_baskets, {RULE_COUNTS},
       n_both / nullif(n_antecedent, 0) AS month_confidence
FROM rules JOIN monthly USING (scope) GROUP BY antecedent, consequent, order_month"""

_BACKTEST_PERIOD_EXPR = "CASE WHEN ordered_datetime < TIMESTAMP '2024-01-01' THEN 'earlier' ELSE 'later' END"

RULE_BACKTEST = f"""WITH RECURSIVE {baskets(scope=_BACKTEST_PERIOD_EXPR)}, {itemsets()}
SELECT antecedent, consequent, confidence, {RULE_COUNTS},
       n_both / nullif(n_antecedent, 0) AS later_confidence, later_confidence >= 0.8 AS holds
FROM rules LEFT JOIN patterns ON patterns.scope = 'later'
WHERE rules.scope = 'earlier' GROUP BY antecedent, consequent, confidence"""

ORDER_SUGGESTIONS = f"""WITH {MINING_CTES},
suggested AS (
    SELECT items, consequent AS suggested_item, antecedent, confidence, count(*) OVER rivals AS n_rules
    FROM patterns JOIN rules ON list_has_all(items, left_items) AND NOT list_contains(items, consequent)
    WINDOW rivals AS (PARTITION BY pattern, consequent)
    QUALIFY row_number() OVER (rivals ORDER BY confidence DESC, len(left_items), antecedent) = 1)
SELECT patient_mrn, ordered_datetime, suggested_item, antecedent, confidence, n_rules
FROM baskets JOIN suggested USING (items)"""

BASKET_COMPLETION = f"""WITH {MINING_CTES},
grown AS (
    SELECT items, items AS filled, 0::BIGINT AS steps FROM patterns
    UNION ALL
    SELECT items, list_concat(filled, list(DISTINCT consequent)), steps + 1
    FROM grown JOIN rules ON list_has_all(filled, left_items) AND NOT list_contains(filled, consequent)
    GROUP BY items, filled, steps),
finished AS (
    SELECT items, list_sort(arg_max(filled, steps)[len(items) + 1:]) AS gained, max(steps) AS n_rounds
    FROM grown WHERE steps > 0 GROUP BY items)
SELECT patient_mrn, ordered_datetime, array_to_string(gained, '::') AS added, len(gained) AS n_added, n_rounds
FROM baskets JOIN finished USING (items)"""
