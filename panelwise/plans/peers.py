"""Queries on itemset counts supplied by peer laboratories."""

from pyspark.sql import DataFrame, SparkSession

from panelwise.functions.sets import format_set
from panelwise.operators import peers, rules
from panelwise.operators.baskets import order_baskets
from panelwise.operators.itemsets import validate_fraction
from panelwise.operators.rules import MIN_CONFIDENCE, format_rules
from panelwise.plans.outputs import open_report_store
from panelwise.runtime.parallel import run_concurrently
from panelwise.runtime.scratch import materialize
from panelwise.sources.datasets import read_results, read_table
from panelwise.sources.reports import RULE_MEASURES

_DATASET_KEY = ("dataset_id",)


def _read_peer_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "peer_itemsets"), read_table(
        spark, data_dir, "peer_datasets"
    )


def _load_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        peers.clean_itemsets(read_table(spark, data_dir, "peer_itemsets"))
    )


def rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's candidate rules with their union, antecedent and consequent frequencies."""
    candidates = rules.rules_with_lift(_load_itemsets(spark, data_dir), 0, _DATASET_KEY)
    return format_rules(
        candidates, "freq_union", "freq_antecedent", "freq_consequent", by=_DATASET_KEY
    )


def rules_confidence(
    spark: SparkSession, data_dir: str, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return each dataset's rules with their confidence."""
    validate_fraction("min_confidence", min_confidence)
    peer_rules = rules.rules_with_confidence(
        _load_itemsets(spark, data_dir), min_confidence, _DATASET_KEY
    )
    return format_rules(peer_rules, "confidence", by=_DATASET_KEY)


def rules_lift(
    spark: SparkSession, data_dir: str, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return each dataset's rules with confidence and unscaled lift, for use when the order count is unknown."""
    validate_fraction("min_confidence", min_confidence)
    peer_rules = rules.rules_with_lift(
        _load_itemsets(spark, data_dir), min_confidence, _DATASET_KEY
    )
    return format_rules(peer_rules, "confidence", "lift_unscaled", by=_DATASET_KEY)


def rules_measures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each dataset's rules with all measures; skip and report datasets without a valid order count."""
    validate_fraction("min_confidence", min_confidence)
    raw_itemsets, datasets = _read_peer_tables(spark, data_dir)
    reports = open_report_store(spark, data_dir, output_dir, "rules_measures")
    itemsets, _ = run_concurrently(
        spark,
        lambda: materialize(
            peers.with_order_counts(peers.clean_itemsets(raw_itemsets), datasets)
        ),
        lambda: reports.write_table(
            "refused_datasets", peers.refused_datasets(raw_itemsets, datasets)
        ),
    )
    peer_rules = rules.generate_rules_with_measures(
        itemsets, min_confidence, _DATASET_KEY
    )
    return format_rules(
        peer_rules, *RULE_MEASURES, "conviction_standard", by=_DATASET_KEY
    )


def itemset_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit each dataset for issues that would silently drop or distort rules, and quarantine invalid rows."""
    raw_itemsets, datasets = _read_peer_tables(spark, data_dir)
    reports = open_report_store(spark, data_dir, output_dir, "itemset_audit")
    reports.write_table("itemset_quarantine", peers.filter_invalid_rows(raw_itemsets))
    return peers.audit_itemsets(raw_itemsets, datasets)


def pooled_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate itemset counts per laboratory, with the range of support across its datasets."""
    pooled = peers.pool_itemsets(*_read_peer_tables(spark, data_dir))
    return pooled.withColumn("items", format_set("items")).withColumnRenamed(
        "items", "itemset"
    )


def peer_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare local and peer confidence for each locally mined rule, to separate local from common practice."""
    local_rules = rules.mine_rules(order_baskets(read_results(spark, data_dir)))
    comparison = peers.compare_with_peers(
        local_rules, read_table(spark, data_dir, "peer_itemsets")
    )
    return format_rules(
        comparison, "confidence", "n_datasets", "n_confirming", "peer_confidence"
    )
