"""Association mining job: find tests that are frequently ordered together and derive association rules."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from panelwise.operators.baskets import order_baskets
from panelwise.operators.itemsets import (
    MIN_SUPPORT,
    validate_fraction,
    frequent_itemsets,
)
from panelwise.operators.patterns import Patterns
from panelwise.operators.rules import MIN_CONFIDENCE, generate_rules_with_measures
from panelwise.runtime.parallel import run_concurrently
from panelwise.runtime.scratch import materialize
from panelwise.sources.reports import ReportStore


class Associations(NamedTuple):
    """The DataFrames written to the ``itemsets`` and ``rules`` reports."""

    itemsets: DataFrame
    rules: DataFrame


def run_associations(
    results: DataFrame,
    reports: ReportStore,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    item: Column | None = None,
    num_partitions: int | None = None,
) -> Associations:
    """Group results into baskets of ``item``, mine frequent itemsets and rules, and write both reports."""
    baskets = order_baskets(results, item)
    return report_associations(
        baskets, reports, min_support, min_confidence, num_partitions=num_partitions
    )


def report_associations(
    baskets: DataFrame | Patterns,
    reports: ReportStore,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_count: int = 1,
    num_partitions: int | None = None,
) -> Associations:
    """Mine frequent itemsets and rules from baskets or patterns, and write both reports. The input is read once."""
    validate_fraction("min_confidence", min_confidence)
    itemsets = frequent_itemsets(
        baskets, min_support, min_count=min_count, num_partitions=num_partitions
    )

    def generate_and_write_rules() -> DataFrame:
        rules = materialize(generate_rules_with_measures(itemsets, min_confidence))
        reports.write_rules(rules)
        return rules

    rules, _ = run_concurrently(
        reports.spark,
        generate_and_write_rules,
        lambda: reports.write_itemsets(itemsets),
    )
    return Associations(itemsets, rules)
