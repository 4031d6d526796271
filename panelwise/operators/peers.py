"""Clean, audit, pool and compare itemset counts supplied by peer laboratories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    lit,
    size,
    when,
)

from panelwise.functions.sets import to_sorted_set
from panelwise.operators.rules import MIN_CONFIDENCE, RULE_KEY, rules_with_confidence
from panelwise.runtime.joins import lookup_join
from panelwise.runtime.scratch import materialize


def _rejection_reason() -> Column:
    """Return the reason a row fails validation, or null if it is valid."""
    return (
        when(col("freq").isNull(), "null_freq")
        .when(col("freq") < 1, "freq_below_one")
        .when(col("itemset").isNull(), "null_itemset")
        .when(size("itemset") == 0, "empty_itemset")
        .when(exists("itemset", lambda name: name.isNull()), "null_name")
    )


def filter_invalid_rows(raw_itemsets: DataFrame) -> DataFrame:
    """Return the rows that fail validation, each with its rejection ``reason``."""
    return raw_itemsets.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def clean_itemsets(raw_itemsets: DataFrame) -> DataFrame:
    """Deduplicate valid rows by dataset and itemset, returning the maximum ``freq``, ``lowest_freq`` and ``n_rows``."""
    return (
        raw_itemsets.filter(_rejection_reason().isNull())
        .groupBy("dataset_id", to_sorted_set("itemset").alias("items"))
        .agg(
            F.max("freq").alias("freq"),
            F.min("freq").alias("lowest_freq"),
            count("*").alias("n_rows"),
        )
    )


def refused_datasets(raw_itemsets: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the datasets with a missing or negative order count, for which support and lift cannot be computed."""
    all_datasets = (
        raw_itemsets.select("dataset_id")
        .distinct()
        .join(datasets, "dataset_id", "full")
    )
    order_count = col("order_count")
    reason = when(order_count.isNull(), "missing_order_count").when(
        order_count < 0, "negative_order_count"
    )
    return all_datasets.withColumn("reason", reason).filter(col("reason").isNotNull())


def with_order_counts(itemsets: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add each dataset's order count as ``n_baskets``, dropping itemsets where it is missing or negative."""
    order_counts = datasets.filter(col("order_count") >= 0).select(
        "dataset_id", col("order_count").alias("n_baskets")
    )
    return lookup_join(itemsets, order_counts, ["dataset_id"])


def audit_itemsets(raw_itemsets: DataFrame, datasets: DataFrame) -> DataFrame:
    """Count, per dataset, the data quality issues that would silently drop or distort rules.

    An itemset is flagged if it has conflicting counts, if a subset one item smaller is missing or has
    a lower count, or if its count exceeds the dataset's order count.
    """
    itemsets = materialize(clean_itemsets(raw_itemsets))
    subset_counts = itemsets.select(
        "dataset_id", col("items").alias("subset"), col("freq").alias("subset_freq")
    )
    subset_checks = (
        itemsets.filter(size("items") > 1)
        .withColumn("left_out", explode("items"))
        .withColumn("subset", array_remove("items", col("left_out")))
        .join(subset_counts, ["dataset_id", "subset"], "left")
        .groupBy("dataset_id", "items")
        .agg(
            bool_or(col("subset_freq").isNull()).alias("n_missing_subset"),
            bool_or(col("freq") > col("subset_freq")).alias("n_above_subset"),
        )
    )
    itemset_checks = lookup_join(itemsets, datasets, ["dataset_id"], "left").select(
        "dataset_id",
        "n_rows",
        lit(1).alias("n_sets"),
        (col("lowest_freq") < col("freq")).alias("n_conflicting"),
        (col("freq") > col("order_count")).alias("n_above_orders"),
    )
    invalid_rows = filter_invalid_rows(raw_itemsets).select(
        "dataset_id", lit(1).alias("n_rows"), lit(1).alias("n_unusable")
    )
    count_columns = (
        "n_rows",
        "n_unusable",
        "n_sets",
        "n_conflicting",
        "n_missing_subset",
        "n_above_subset",
        "n_above_orders",
    )
    return (
        itemset_checks.unionByName(subset_checks, allowMissingColumns=True)
        .unionByName(invalid_rows, allowMissingColumns=True)
        .groupBy("dataset_id")
        .agg(
            *(
                coalesce(F.sum(col(name).cast("long")), lit(0)).alias(name)
                for name in count_columns
            )
        )
    )


def pool_itemsets(raw_itemsets: DataFrame, datasets: DataFrame) -> DataFrame:
    """Compute pooled, minimum and maximum support per peer and itemset, over the datasets that contain it."""
    nonempty_datasets = datasets.filter(col("order_count") > 0)
    support = col("freq") / col("order_count")
    return (
        lookup_join(clean_itemsets(raw_itemsets), nonempty_datasets, ["dataset_id"])
        .groupBy("peer_name", "items")
        .agg(
            count("*").alias("n_datasets"),
            F.sum("freq").alias("freq"),
            F.sum("order_count").alias("n_orders"),
            (F.sum("freq") / F.sum("order_count")).alias("support"),
            F.min(support).alias("min_support"),
            F.max(support).alias("max_support"),
        )
    )


def compare_with_peers(
    rules: DataFrame, raw_itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add peer metrics to each rule, from the datasets with counts for both its antecedent and its full itemset.

    ``peer_confidence`` is pooled over those ``n_datasets``, of which ``n_confirming`` individually meet the threshold.
    A dataset whose full itemset count exceeds the antecedent count is inconsistent and is excluded for that rule.
    """
    candidates = rules_with_confidence(
        materialize(clean_itemsets(raw_itemsets)), 0, ["dataset_id"]
    )
    pooled = (
        candidates.filter(col("confidence") <= 1)
        .groupBy(*RULE_KEY)
        .agg(
            count("*").alias("n_datasets"),
            count_if(col("confidence") >= min_confidence).alias("n_confirming"),
            (F.sum("freq_union") / F.sum("freq_antecedent")).alias("peer_confidence"),
        )
    )
    return rules.join(pooled, list(RULE_KEY), "left").fillna(
        0, ["n_datasets", "n_confirming"]
    )
