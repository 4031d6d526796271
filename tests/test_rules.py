"""Tests for generating association rules from itemset counts and applying them to baskets."""

import random

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import get, sort_array

from panelwise.operators import rule_usage, rules
from panelwise.operators.baskets import order_baskets
from panelwise.operators.containment import ItemsetIndex
from panelwise.runtime.settings import TASK_ROWS
from panelwise.sources.datasets import read_results
from tests.helpers import (
    assert_same_rows,
    create_baskets_df,
    create_df,
    collect_sorted_rows,
    create_session,
)

pytestmark = pytest.mark.side_by_side

ITEMSET_COUNTS = {"A": 5, "B": 4, "C": 4, "D": 3, "BA": 4, "AC": 3, "CB": 2, "CAB": 2}

# All candidate rules for eight baskets: support, confidence, lift, unscaled lift and both conviction variants.
EXPECTED_MEASURES = [
    ("B", "A", 0.5, 1.0, 1.6, 0.2, -1.0, None),
    ("B::C", "A", 0.25, 1.0, 1.6, 0.2, -1.0, None),
    ("A", "B", 0.5, 0.8, 1.6, 0.2, 2.5, 2.5),
    ("C", "A", 0.375, 0.75, 1.2, 0.15, 2.5, 1.5),
    ("A::C", "B", 0.25, 2 / 3, 4 / 3, 1 / 6, 2.25, 1.5),
    ("A", "C", 0.375, 0.6, 1.2, 0.15, 1.5625, 1.25),
    ("B", "C", 0.25, 0.5, 1.0, 0.125, 1.5, 1.0),
    ("C", "B", 0.25, 0.5, 1.0, 0.125, 1.5, 1.0),
    ("A::B", "C", 0.25, 0.5, 1.0, 0.125, 1.5, 1.0),
]
MEASURE_NAMES = (
    "support",
    "confidence",
    "lift",
    "lift_unscaled",
    "conviction",
    "conviction_standard",
)


def itemsets(spark, counts):
    return create_df(
        spark,
        "items array<string>, freq bigint",
        [(list(items), freq) for items, freq in counts.items()],
    )


def create_rules_df(spark, *rule_rows):
    schema = "antecedent array<string>, consequent string, confidence double"
    return create_df(
        spark,
        schema,
        [
            (list(antecedent), consequent, confidence)
            for antecedent, consequent, confidence in rule_rows
        ],
    )


@pytest.mark.parametrize(
    ("threshold", "n_rules"),
    [({"min_confidence": 0}, 9), ({}, 3), ({"min_confidence": 1}, 2)],
)
def test_rule_measures_match_worked_example(spark, threshold, n_rules):
    rules_df = rules.generate_rules_with_measures(
        itemsets(spark, ITEMSET_COUNTS), n_baskets=8, **threshold
    )
    assert_same_rows(
        rules.format_rules(rules_df, *MEASURE_NAMES), EXPECTED_MEASURES[:n_rules]
    )


def test_missing_itemset_count_drops_only_dependent_rules(spark):
    counts_df = itemsets(spark, {"AB": 4, "A": 5})
    assert collect_sorted_rows(
        rules.format_rules(rules.rules_with_confidence(counts_df))
    ) == [("A", "B")]
    assert rules.rules_with_lift(counts_df).isEmpty()


@pytest.mark.parametrize("task_rows", [15, 1000])
def test_grouped_rules_match_in_single_task_and_distributed_execution(spark, task_rows):
    edge_cases = [
        ("AB", 2),
        ("BA", 3),
        ("A", 4),
        ("AA", 5),
        ("B", None),
        ("B", 0),
        ("B", 3),
        ("AC", 1),
        ("", 9),
    ]
    site_counts = (
        [(1, *count) for count in ITEMSET_COUNTS.items()]
        + [(None, *count) for count in edge_cases]
        + [(2, "AB", 4), (2, "A", 5)]
    )
    rows = [(site, list(items), freq) for site, items, freq in site_counts] + [
        (2, None, 1),
        (2, ["A", None], 1),
    ]

    def collect_rules(max_task_rows):
        counts_df = create_df(
            create_session(spark, {TASK_ROWS.name: max_task_rows}),
            "site int, items array<string>, freq long",
            rows,
        )
        return [
            collect_sorted_rows(rule_fn(counts_df, 0.5, ["site"]))
            for rule_fn in (rules.rules_with_confidence, rules.rules_with_lift)
        ]

    distributed_rules = collect_rules(1)
    assert all(distributed_rules) and collect_rules(task_rows) == distributed_rules


def test_rule_measures_avoid_long_overflow(spark):
    large_count = 4 * 10**12
    rules_df = rules.generate_rules_with_measures(
        itemsets(spark, {"AB": large_count, "A": large_count, "B": large_count}),
        n_baskets=2 * large_count,
    )
    assert_same_rows(rules_df.select("support", "lift"), [(0.5, 2.0)] * 2)


@pytest.mark.parametrize(
    "derive", [rules.rules_with_confidence, rules.rules_with_lift, rules.mine_rules]
)
@pytest.mark.parametrize("threshold", [-0.01, 1.01, float("nan")])
def test_rejects_out_of_range_min_confidence(spark, derive, threshold):
    with pytest.raises(ValueError, match="min_confidence"):
        derive(itemsets(spark, ITEMSET_COUNTS), min_confidence=threshold)


@pytest.mark.parametrize("n_baskets", [None, -1])
def test_rule_measures_require_valid_basket_count(spark, n_baskets):
    with pytest.raises(ValueError, match="n_baskets"):
        rules.generate_rules_with_measures(
            itemsets(spark, ITEMSET_COUNTS), n_baskets=n_baskets
        )


def test_rules_from_mllib_itemsets_match_mllib_rules(spark, small_dir):
    baskets_df = order_baskets(read_results(spark, small_dir))
    model = FPGrowth(minSupport=0.05, minConfidence=0.8).fit(baskets_df)
    measures = ("support", "confidence", "lift")
    expected_df = model.associationRules.select(
        sort_array("antecedent"), get("consequent", 0), *measures
    )
    actual_df = rules.generate_rules_with_measures(
        model.freqItemsets, n_baskets=baskets_df.count()
    )
    assert_same_rows(
        actual_df.select(*rules.RULE_KEY, *measures), collect_sorted_rows(expected_df)
    )


def test_containment_with_bitmasks_wider_than_two_words(spark):
    rng = random.Random(3)
    candidates = {(item,) for item in range(150)} | {
        tuple(sorted(rng.sample(range(150), 3))) for _ in range(200)
    }
    baskets = {
        tuple(sorted(rng.sample(range(170), size))) for size in (0, 1, 5, 60, 120, 170)
    }
    index = ItemsetIndex(
        create_baskets_df(spark, candidates, "int").toDF("wanted"), "wanted"
    )
    matches_df = index.match(
        index.masked(create_baskets_df(spark, baskets, "int"))
    ).select("items", "wanted")
    assert_same_rows(
        matches_df,
        [
            (basket, itemset)
            for basket in baskets
            for itemset in candidates
            if set(itemset) <= set(basket)
        ],
    )


def test_suggestions_prefer_highest_confidence_then_shortest_antecedent(spark):
    rules_df = create_rules_df(
        spark,
        ("AB", "Z", 0.9),
        ("B", "Z", 0.9),
        ("A", "Z", 0.8),
        ("A", "B", 1.0),
        ("C", "Z", 1.0),
    )
    assert collect_sorted_rows(
        rule_usage.suggest_items(create_baskets_df(spark, ["AB"]), rules_df)
    ) == [("Z", "B", 0.9, 3)]


def test_basket_completion_handles_chained_and_cyclic_rules(spark):
    rules_df = create_rules_df(
        spark,
        ("A", "B", 1.0),
        ("B", "C", 1.0),
        ("B", "E", 1.0),
        ("AC", "D", 1.0),
        ("D", "A", 1.0),
    )
    completed_df = rule_usage.complete_baskets(
        create_baskets_df(spark, ["AX", "C", "ABCDE"]), rules_df
    )
    assert collect_sorted_rows(completed_df) == [("B::C::D::E", 4, 3)]
