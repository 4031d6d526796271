"""Queries that mine association rules from orders, then evaluate and apply them."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelwise.functions.items import ALLOWED_BATTERIES, allowed_battery_or_test
from panelwise.jobs.associations import run_associations
from panelwise.operators import rule_usage, rules
from panelwise.operators.baskets import order_baskets
from panelwise.operators.itemsets import (
    MIN_SUPPORT,
    validate_fraction,
    frequent_itemsets,
)
from panelwise.operators.quantities import filter_abnormal_results
from panelwise.operators.rules import (
    MIN_CONFIDENCE,
    generate_rules_with_measures,
    format_rules,
)
from panelwise.operators.sparse_itemsets import mine_sparse_itemsets
from panelwise.plans.outputs import open_report_store
from panelwise.runtime.scratch import materialize
from panelwise.sources.datasets import read_results, read_table
from panelwise.sources.reports import RULE_MEASURES


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_baskets(read_results(spark, data_dir))


def order_associations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Run the mining job: build baskets from results, mine itemsets and rules, and write both reports."""
    reports = open_report_store(spark, data_dir, output_dir, "order_associations")
    associations = run_associations(
        read_results(spark, data_dir), reports, min_support, min_confidence
    )
    return format_rules(associations.rules, *RULE_MEASURES)


def allowlist_associations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allowed: Collection[str] = ALLOWED_BATTERIES,
) -> DataFrame:
    """Run the mining job, treating allowlisted batteries as single items and expanding the rest into tests."""
    reports = open_report_store(spark, data_dir, output_dir, "allowlist_associations")
    associations = run_associations(
        read_results(spark, data_dir), reports, item=allowed_battery_or_test(allowed)
    )
    return format_rules(associations.rules, *RULE_MEASURES)


def rule_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rules as a tab-separated text report, and read it back."""
    reports = open_report_store(spark, data_dir, output_dir, "rule_report")
    reports.write_rules(
        generate_rules_with_measures(frequent_itemsets(_load_baskets(spark, data_dir)))
    )
    return reports.read_rules()


def rule_antecedent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mined candidate rule with the number of orders that contain its antecedent."""
    itemsets = frequent_itemsets(_load_baskets(spark, data_dir))
    candidates = rules.with_antecedent_counts(
        rules.generate_rule_candidates(itemsets), itemsets
    )
    return format_rules(candidates, "freq_union", "freq_antecedent")


def rule_consequent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mined candidate rule with the number of orders that contain its consequent."""
    itemsets = frequent_itemsets(_load_baskets(spark, data_dir))
    candidates = rules.with_consequent_counts(
        rules.generate_rule_candidates(itemsets), itemsets
    )
    return format_rules(candidates, "freq_union", "freq_consequent")


def nonredundant_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the rules with higher confidence than every more general rule for the same consequent."""
    pruned_rules = rules.nonredundant_rules(
        frequent_itemsets(_load_baskets(spark, data_dir), min_support), min_confidence
    )
    return format_rules(pruned_rules, "support", "confidence", "best_simpler")


def rule_reliability(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Flag the rules that meet ``min_confidence`` and have lift above 1 after accounting for sampling error."""
    itemsets = frequent_itemsets(_load_baskets(spark, data_dir), min_support)
    scored_rules = rules.with_reliability(
        generate_rules_with_measures(itemsets, min_confidence), min_confidence
    )
    return format_rules(
        scored_rules, "confidence", "confidence_floor", "leverage", "is_reliable"
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    supports: Sequence[float] = (0.01, 0.02, 0.05, 0.1, 0.2),
    confidences: Sequence[float] = (0.5, 0.7, 0.8, 0.9, 1.0),
) -> DataFrame:
    """Count itemsets and rules over a grid of support and confidence values, for threshold tuning."""
    return rules.sweep_thresholds(_load_baskets(spark, data_dir), supports, confidences)


def rules_by_location(
    spark: SparkSession, data_dir: str, min_count: int = 10
) -> DataFrame:
    """Mine rules independently for each site, for comparing ordering patterns."""
    site_key = ["resulting_lab_location"]
    itemsets = frequent_itemsets(
        order_baskets(read_results(spark, data_dir), by=site_key),
        min_count=min_count,
        by=site_key,
    )
    return format_rules(
        generate_rules_with_measures(itemsets, by=site_key),
        "n_baskets",
        "support",
        "confidence",
        "lift",
        by=site_key,
    )


def abnormal_result_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.005,
    min_count: int = 5,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine rules for results outside their reference range that co-occur in an order."""
    abnormal_results = filter_abnormal_results(
        read_results(spark, data_dir), read_table(spark, data_dir, "test_catalog")
    )
    itemsets = frequent_itemsets(
        order_baskets(abnormal_results, col("abnormality")),
        min_support,
        min_count=min_count,
    )
    return format_rules(
        generate_rules_with_measures(itemsets, min_confidence),
        "support",
        "confidence",
        "lift",
    )


def integer_item_rules(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.0
) -> DataFrame:
    """Mine rules over sparse, high-cardinality integer items: part keys that co-occur in purchase orders."""
    validate_fraction("min_confidence", min_confidence)
    line_items = read_table(spark, data_dir, "lineitem")
    itemsets = mine_sparse_itemsets(
        line_items, "l_orderkey", "l_partkey", min_count=2, max_size=3
    )
    part_rules = generate_rules_with_measures(
        itemsets, min_confidence
    ).withColumnRenamed("freq_union", "freq")
    return format_rules(part_rules, "freq", "confidence", "lift")


def rule_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Compute each rule's monthly counts and confidence to track changes in ordering patterns."""
    trend = rule_usage.compute_monthly_trend(
        _load_baskets(spark, data_dir), min_support, min_confidence
    )
    return format_rules(
        trend, "order_month", "n_baskets", "n_antecedent", "n_both", "month_confidence"
    )


def rule_backtest(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Mine rules from orders before ``cutoff`` and evaluate them on the remaining orders."""
    evaluated_rules = rule_usage.backtest(_load_baskets(spark, data_dir), cutoff)
    return format_rules(
        evaluated_rules,
        "confidence",
        "n_antecedent",
        "n_both",
        "later_confidence",
        "holds",
    )


def order_suggestions(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Suggest likely missing items for each order, based on the mined rules."""
    baskets = materialize(_load_baskets(spark, data_dir))
    return rule_usage.suggest_items(
        baskets, rules.mine_rules(baskets, min_support, min_confidence)
    )


def basket_completion(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Apply the mined rules iteratively to a fixed point and return the items they would add to each order."""
    baskets = materialize(_load_baskets(spark, data_dir))
    return rule_usage.complete_baskets(
        baskets, rules.mine_rules(baskets, min_support, min_confidence)
    )
