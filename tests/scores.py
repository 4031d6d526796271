"""Evaluation metrics for approximate and ML queries, computed independently in DuckDB and plain Python."""

from collections import Counter

from panelwise.plans.common_sql import baskets, classified, itemsets
from tests.helpers import connect, sort_rows, run_sql


def _fetch_one_row(data_dir, answer, statement):
    with connect(data_dir) as connection:
        connection.register("answer", answer)
        result = connection.sql(statement)
        return dict(zip(result.columns, result.fetchall()[0]))


def distinct_subjects(data_dir, key):
    """Return the distinct items, orders or unclassified values, depending on the columns in ``key``."""
    source = "classified WHERE category = 'other'" if key == ["value"] else "members"
    _, rows = run_sql(
        data_dir,
        f"WITH {classified()}, {baskets()} SELECT DISTINCT {', '.join(key)} FROM {source}",
    )
    return sort_rows(rows)


def finding_classifier(data_dir, answer):
    """Return the error rate on labelled rows, the majority-class baseline error and the invalid row count."""
    statement = """
        WITH labelled AS (SELECT * FROM answer WHERE finding IN ('positive', 'negative', 'indeterminate'))
        SELECT (SELECT avg((predicted <> finding)::INT) FROM labelled) AS error,
               (SELECT 1 - max(n) / sum(n) FROM (SELECT count(*) AS n FROM labelled GROUP BY finding)) AS baseline,
               count(*) - count(DISTINCT review_id) FILTER (
                   answer.finding IS NOT DISTINCT FROM wanted.finding AND result IS NOT NULL AND score BETWEEN 0 AND 1
                   AND predicted IN ('positive', 'negative', 'indeterminate')) AS n_faulty
        FROM answer FULL JOIN (SELECT * FROM result_reviews WHERE result IS NOT NULL) wanted USING (review_id)"""
    return _fetch_one_row(data_dir, answer, statement)


def order_type_clusters(data_dir, answer):
    """Compute the within-cluster sum of squares as a fraction of the total sum of squares."""
    statement = f"""WITH {baskets()},
        sizes AS (SELECT cluster_no, count(*) AS size FROM answer GROUP BY ALL),
        counts AS (SELECT cluster_no, item, count(*) AS n FROM members NATURAL JOIN answer GROUP BY ALL),
        overall AS (SELECT sum(n) AS n, (SELECT sum(size) FROM sizes) AS size FROM counts GROUP BY item)
        SELECT (SELECT sum(n - n * n / size) FROM counts NATURAL JOIN sizes)
                   / (SELECT sum(n - n * n / size) FROM overall) AS unexplained,
               count(*) FILTER (items IS NULL OR coalesce(cluster_no, -1) NOT BETWEEN 0 AND 7) AS n_faulty
        FROM answer FULL JOIN baskets USING (patient_mrn, ordered_datetime, n_items)"""
    return _fetch_one_row(data_dir, answer, statement)


def missing_item_recommender(data_dir, answer):
    """Compute the hit rate on held-out items for the recommender and a top-3 popularity baseline."""
    statement = f"""WITH {baskets()},
        known AS (
            SELECT list(item ORDER BY n DESC) AS ranking
            FROM (SELECT item, count(*) AS n FROM members WHERE ordered_datetime < '2024-01-01' GROUP BY item)),
        cases AS (
            SELECT patient_mrn, ordered_datetime, items[minute(ordered_datetime) % n_items + 1] AS hidden_item,
                   list_filter(items, lambda item: item <> hidden_item) AS shown
            FROM baskets WHERE ordered_datetime >= '2024-01-01' AND n_items > 1),
        judged AS (
            SELECT *, [suggestion_1, suggestion_2, suggestion_3] AS guesses, (SELECT ranking FROM known) AS ranking
            FROM answer FULL JOIN cases USING (patient_mrn, ordered_datetime, hidden_item))
        SELECT avg(list_contains(guesses, hidden_item)::INT) AS hit_rate,
               avg(list_contains(list_filter(ranking[:len(shown) + 3], lambda item: NOT list_contains(shown, item))[:3],
                                 hidden_item)::INT) AS baseline,
               count(*) FILTER (shown IS NULL OR list_unique(guesses) < 3 OR list_has_any(guesses, shown)
                                OR NOT list_has_all(ranking, guesses)) AS n_faulty
        FROM judged"""
    return _fetch_one_row(data_dir, answer, statement)


def redundant_test_regression(data_dir, answer):
    """Compute each target's median absolute error relative to a baseline that predicts the training median."""
    statement = f"""WITH {classified()},
        readings AS (
            SELECT patient_mrn, ordered_datetime, test_name, min(number) AS observed FROM numbers
            WHERE patient_mrn IS NOT NULL AND test_name IN ('Hematocrit', 'Urea', 'Chloride', 'AST') GROUP BY ALL),
        usual AS (SELECT test_name, median(observed) AS usual FROM readings WHERE ordered_datetime < '2024-01-01'
                  GROUP BY ALL),
        errors AS (SELECT test_name, median(abs(predicted - observed)) / median(abs(usual - observed)) AS share
                   FROM answer NATURAL JOIN usual GROUP BY ALL)
        SELECT (SELECT list(share ORDER BY test_name) FROM errors) AS relative_errors,
               count(*) FILTER (is_wanted IS NULL OR NOT coalesce(isfinite(predicted), false)) AS n_faulty
        FROM answer
        NATURAL FULL JOIN (SELECT *, true AS is_wanted FROM readings WHERE ordered_datetime >= '2024-01-01')"""
    return _fetch_one_row(data_dir, answer, statement)


def approx_item_reach(data_dir, answer):
    """Compute the fraction of estimates within 5% or 2 patients, and count rows with large errors or wrong counts."""
    statement = f"""WITH {baskets()},
        exact AS (
            SELECT item, period, count(*) AS n_rows, count(DISTINCT patient_mrn) AS truth
            FROM (SELECT *, unnest([strftime(ordered_datetime, '%Y-%m'), 'all']) AS period FROM lines) GROUP BY ALL)
        SELECT avg((abs(n_patients - truth) <= greatest(0.05 * truth, 2))::INT) AS share_close,
               count(*) FILTER (coalesce(abs(n_patients - truth) > greatest(0.2 * truth, 5), true)) AS n_faulty
        FROM answer NATURAL FULL JOIN exact"""
    return _fetch_one_row(data_dir, answer, statement)


def approx_value_quantiles(data_dir, answer):
    """Count quantile estimates with an incorrect group size or a rank error above 0.5%."""
    statement = f"""WITH {classified()},
        ranked AS (
            SELECT (test_name, resulting_lab_location) AS stratum, number, count(*) OVER same AS n,
                   row_number() OVER (same ORDER BY number) AS place
            FROM numbers WINDOW same AS (PARTITION BY test_name, resulting_lab_location)),
        estimates AS (
            SELECT (test_name, resulting_lab_location) AS stratum, n, unnest([0.025, 0.5, 0.975]) AS q,
                   unnest([p025, p500, p975]) AS number
            FROM answer),
        close AS (SELECT DISTINCT stratum, q FROM estimates NATURAL JOIN ranked
                  WHERE abs(place - ceil(q * n)) <= 0.005 * n + 1)
        SELECT greatest((SELECT count(*) FROM estimates), 3 * count(DISTINCT stratum))
               - (SELECT count(*) FROM close) AS n_faulty
        FROM ranked"""
    return _fetch_one_row(data_dir, answer, statement)


def sampled_itemsets(data_dir, answer):
    """Compute the maximum support error, and count itemsets missed at 6% support or more or reported below 5%."""
    statement = f"""WITH RECURSIVE {baskets()}, {itemsets(0.03)}
        SELECT max(abs(support_estimate - coalesce(support, 0))) AS largest_error,
               count(*) FILTER (support >= 0.06 AND support_estimate IS NULL OR support_estimate < 0.05) AS n_faulty
        FROM answer FULL JOIN itemsets USING (itemset)"""
    return _fetch_one_row(data_dir, answer, statement)


def review_sample(data_dir, answer):
    """Count strata whose samples have duplicate or out-of-stratum texts, or incorrect numbering or counts."""
    statement = f"""WITH {classified()},
        strata AS (SELECT (test_name, category) AS stratum, list(DISTINCT result) AS texts
                   FROM classified WHERE result IS NOT NULL GROUP BY ALL),
        draws AS (SELECT (test_name, category) AS stratum, n_texts, list(result) AS drawn,
                         list(draw_no ORDER BY draw_no) AS numbers
                  FROM answer GROUP BY ALL)
        SELECT count(*) - count(*) FILTER (
                   n_texts = len(texts) AND list_has_all(texts, drawn) AND list_unique(drawn) = len(drawn)
                   AND numbers = generate_series(1, least(20, len(texts)))) AS n_faulty
        FROM strata NATURAL FULL JOIN draws"""
    return _fetch_one_row(data_dir, answer, statement)


def panel_proposals(data_dir, answer):
    """Count rows that differ from a reference greedy selection computed basket by basket."""
    with connect(data_dir) as connection:
        ctes = f"WITH RECURSIVE {baskets()}, {itemsets()}"
        candidates = connection.sql(
            f"{ctes} SELECT itemset, items FROM itemsets WHERE n_items > 1"
        ).fetchall()
        patterns = connection.sql(
            f"{ctes} SELECT items, weight FROM patterns"
        ).fetchall()
    candidate_items = {item for _, items in candidates for item in items}
    remaining = [
        (candidate_items.intersection(items), weight) for items, weight in patterns
    ]
    selected = []
    while len(selected) < 10:
        basket_weights = Counter()
        for basket, weight in remaining:
            basket_weights[frozenset(basket)] += weight
        coverage = {
            itemset: sum(
                n for basket, n in basket_weights.items() if basket.issuperset(items)
            )
            for itemset, items in candidates
        }
        negative_gain, itemset, items = min(
            (
                (coverage[key] * (1 - len(items)), key, items)
                for key, items in candidates
            ),
            default=(0, 0, 0),
        )
        if not negative_gain:
            break
        selected.append((len(selected) + 1, itemset, coverage[itemset], -negative_gain))
        remaining = [
            (basket.difference(items) if basket.issuperset(items) else basket, n)
            for basket, n in basket_weights.items()
        ]
    return {
        "n_faulty": len(
            set(selected) ^ {tuple(row.values()) for row in answer.to_pylist()}
        ),
        "n_picks": len(selected),
    }
