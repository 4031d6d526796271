"""Apply mined association rules to baskets, to evaluate the rules and to predict missing items."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    inline,
    size,
    struct,
    try_divide,
    when,
    zip_with,
)

from panelwise.functions.clock import truncate_to_month, timestamp_ntz_literal
from panelwise.functions.sets import format_set
from panelwise.operators.containment import ItemsetIndex
from panelwise.operators.itemsets import MIN_SUPPORT
from panelwise.operators.patterns import Patterns
from panelwise.operators.rules import MIN_CONFIDENCE, mine_rules
from panelwise.runtime.joins import lookup_join
from panelwise.runtime.scratch import materialize_with_metrics


def index_rules(rules: DataFrame) -> ItemsetIndex:
    """Index rules by antecedent for matching against baskets."""
    return ItemsetIndex(
        rules, "antecedent", relevant=array_append("antecedent", col("consequent"))
    )


def _match_rules(masks: DataFrame, rule_index: ItemsetIndex) -> DataFrame:
    """Match each bitmask to the rules whose antecedent it contains, and add a ``has_consequent`` flag."""
    matches = rule_index.match(
        masks, consequent_code=rule_index.vocabulary.code(col("consequent"))
    )
    return matches.withColumn(
        "has_consequent", rule_index.holds(col("consequent_code"))
    )


def count_rule_matches(
    patterns: DataFrame, rule_index: ItemsetIndex, by: Sequence[str] = ()
) -> DataFrame:
    """For each matched rule's ``set_no``, count the baskets with its antecedent and those with both sides."""
    both_weight = when(col("has_consequent"), col("weight")).otherwise(0)
    return (
        _match_rules(rule_index.masks(patterns, by), rule_index)
        .groupBy("set_no", *by)
        .agg(F.sum("weight").alias("n_antecedent"), F.sum(both_weight).alias("n_both"))
    )


def with_rule_counts(
    rules: DataFrame, counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join match counts to the indexed rules, defaulting to 0 for unmatched rules."""
    return (
        rules.join(counts, ["set_no", *by], "left")
        .fillna(0, ["n_antecedent", "n_both"])
        .drop("set_no")
    )


def with_observed_confidence(rule_counts: DataFrame, output_col: str) -> DataFrame:
    """Add the confidence computed from match counts; null for unmatched rules."""
    return rule_counts.withColumn(output_col, try_divide("n_both", "n_antecedent"))


def compute_monthly_trend(
    baskets: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules from all baskets, then compute their counts and confidence for every month with a basket."""
    by = ["order_month"]
    patterns = Patterns.of(
        baskets.withColumn("order_month", truncate_to_month("ordered_datetime")), by
    )
    rule_index = index_rules(mine_rules(patterns, min_support, min_confidence))
    monthly_totals = patterns.rows.groupBy(*by).agg(F.sum("weight").alias("n_baskets"))
    calendar = monthly_totals.agg(
        collect_list(struct(*monthly_totals.columns))
    ).scalar()
    monthly_rules = rule_index.rows.withColumn("calendar", calendar).select(
        *rule_index.rows.columns, inline("calendar")
    )
    rule_counts = with_rule_counts(
        monthly_rules, count_rule_matches(patterns.rows, rule_index, by), by
    )
    return with_observed_confidence(rule_counts, "month_confidence")


def backtest(
    baskets: DataFrame,
    cutoff: datetime,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules from baskets before ``cutoff``, and flag whether each ``holds`` on the remaining holdout baskets."""
    is_holdout = col("ordered_datetime") >= timestamp_ntz_literal(cutoff)
    patterns = Patterns.of(
        baskets.withColumn("is_later", is_holdout), ["is_later"]
    ).rows
    rule_index = index_rules(
        mine_rules(patterns.filter(~col("is_later")), min_support, min_confidence)
    )
    rule_counts = with_rule_counts(
        rule_index.rows, count_rule_matches(patterns.filter("is_later"), rule_index)
    )
    evaluated_rules = with_observed_confidence(rule_counts, "later_confidence")
    return evaluated_rules.withColumn(
        "holds", col("later_confidence") >= min_confidence
    )


def suggest_items(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the predicted items missing from each stored basket, with the top-ranked rule for each.

    Rules are ranked by highest confidence, then shortest antecedent, then antecedent text. They are matched
    once per distinct bitmask, and the suggestions are joined back to the orders.
    """
    rule_index = index_rules(rules)
    basket_masks = rule_index.masked(baskets).drop("items")
    antecedent_text = format_set("antecedent").alias("antecedent")
    sort_key = struct(
        -col("confidence"), size("antecedent"), antecedent_text, "confidence"
    )
    suggestions = (
        _match_rules(basket_masks.select("mask").distinct(), rule_index)
        .filter(~col("has_consequent"))
        .groupBy("mask", col("consequent").alias("suggested_item"))
        .agg(F.min(sort_key).alias("best"), count("*").alias("n_rules"))
        .select(
            "mask", "suggested_item", "best.antecedent", "best.confidence", "n_rules"
        )
    )
    return lookup_join(basket_masks, suggestions, ["mask"]).drop("mask")


def complete_baskets(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply all rules in each iteration until a fixed point, and return the stored baskets that gained items.

    Each iteration processes only the bitmasks that changed in the previous one, so the number of iterations
    is bounded by the number of consequents.
    """
    rule_index = index_rules(rules)
    vocabulary = rule_index.vocabulary
    basket_masks = rule_index.masked(baskets).drop("items")
    extended_mask = zip_with(
        "mask", vocabulary.mask(array("consequent_code")), lambda a, b: a.bitwiseOR(b)
    )

    frontier = basket_masks.select(col("mask").alias("original"), "mask").distinct()
    iterations = []
    while True:
        frontier, metrics = materialize_with_metrics(
            _match_rules(frontier, rule_index)
            .filter(~col("has_consequent"))
            .groupBy("original")
            .agg(vocabulary.union_agg(extended_mask).alias("mask")),
            n_masks=count("*"),
        )
        iterations.append(frontier)
        if not metrics["n_masks"]:
            break

    completions = (
        reduce(DataFrame.union, iterations)
        .groupBy("original")
        .agg(
            vocabulary.union_agg(col("mask")).alias("full"),
            count("*").alias("n_rounds"),
        )
        .withColumn(
            "added",
            vocabulary.members(vocabulary.without(col("full"), col("original"))),
        )
        .select(
            col("original").alias("mask"),
            format_set("added").alias("added"),
            size("added").cast("long").alias("n_added"),
            "n_rounds",
        )
    )
    return lookup_join(basket_masks, completions, ["mask"]).drop("mask")
