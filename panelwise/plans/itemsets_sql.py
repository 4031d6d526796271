"""DuckDB reference SQL for the exact itemset queries."""

from panelwise.plans.common_sql import MINING_CTES, baskets, itemsets

FREQUENT_ITEMSETS = f"WITH {MINING_CTES} SELECT itemset, n_items, freq FROM itemsets"

ITEMSET_SUPPORT = (
    f"WITH {MINING_CTES} SELECT itemset, freq, n_baskets, support FROM itemsets"
)

ITEMSET_REPORT = (
    f"WITH {MINING_CTES} SELECT '[' || itemset || ']' AS itemset, support FROM itemsets"
)

LOW_SUPPORT_ITEMSETS = f"""WITH RECURSIVE {baskets()}, {itemsets(0.002, min_count=10)}
SELECT itemset, n_items, freq, support FROM itemsets"""

TEST_LEVEL_ITEMSETS = f"""WITH RECURSIVE {baskets(item="test_name")}, {itemsets(max_size=4)}
SELECT itemset, n_items, freq, support FROM itemsets"""

CLOSED_ITEMSETS = f"""WITH {MINING_CTES}
SELECT small.itemset, small.freq, small.support, count(large.freq) = 0 AS is_maximal
FROM itemsets small LEFT JOIN itemsets large ON large.n_items > small.n_items AND list_has_all(large.items, small.items)
GROUP BY small.items, small.itemset, small.freq, small.support HAVING coalesce(max(large.freq), 0) < small.freq"""

SITE_CONTRAST_ITEMSETS = f"""WITH RECURSIVE {baskets(scope="resulting_lab_location")}, {itemsets(min_count=10)}
SELECT itemset, itemsets.scope AS resulting_lab_location, freq, support,
       sum(weight * list_has_all(patterns.items, itemsets.items)::INT) / sum(weight) AS support_elsewhere
FROM itemsets JOIN patterns ON patterns.scope IS DISTINCT FROM itemsets.scope
GROUP BY 1, 2, 3, 4 HAVING support >= 2 * support_elsewhere"""

ITEM_PAIR_AFFINITY = f"""WITH {baskets()},
counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS n_item FROM members),
pairs AS (
    SELECT a.item AS item_a, b.item AS item_b, a.n_item AS n_a, b.n_item AS n_b, count(*) AS n_both,
           (SELECT count(*)::DOUBLE FROM baskets) AS n
    FROM counted a JOIN counted b USING (patient_mrn, ordered_datetime) WHERE a.item < b.item GROUP BY 1, 2, 3, 4)
SELECT * EXCLUDE (n), n * n_both / (n_a * n_b) AS lift, n_both / (n_a + n_b - n_both) AS jaccard,
       (n * n_both - n_a * n_b) / nullif(sqrt(n_a * n_b * (n - n_a) * (n - n_b)), 0) AS phi
FROM pairs"""

ITEM_FAMILIES = f"""WITH RECURSIVE {baskets()},
ties AS (
    SELECT unnest([item_a, item_b]) AS here, unnest([item_b, item_a]) AS there
    FROM ({ITEM_PAIR_AFFINITY}) WHERE n_both >= 3 AND 4 * n_both >= n_a + n_b - n_both),
reached AS (
    SELECT item, item AS here FROM members
    UNION
    SELECT item, there FROM reached JOIN ties USING (here))
SELECT item, min(here) AS family, count(*) AS family_size FROM reached GROUP BY item"""
