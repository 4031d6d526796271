"""Generate association rules ``X => Y`` from any table of itemset counts, mined here or supplied externally.

A rule has an ``antecedent`` itemset and a single ``consequent`` item that is not in it. ``by`` names the
columns that define independent groups of itemsets, such as sites or datasets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from panelwise.functions import measures
from panelwise.functions.sets import to_sorted_set, explode_items, format_set, power_set
from panelwise.operators.itemsets import (
    MIN_SUPPORT,
    validate_fraction,
    frequent_itemsets,
)
from panelwise.operators.patterns import Patterns
from panelwise.runtime.joins import Lookup, equi_join
from panelwise.runtime.parallel import estimate_partition_count
from panelwise.runtime.scratch import materialize_with_metrics
from panelwise.runtime.settings import TASK_ROWS

MIN_CONFIDENCE = 0.8
RULE_KEY = ("antecedent", "consequent")


def generate_rule_candidates(itemsets: DataFrame) -> DataFrame:
    """Generate one candidate rule per item of each multi-item set, with the set's count as ``freq_union``."""
    return (
        itemsets.filter(F.size(array_distinct("items")) > 1)
        .withColumn("items", to_sorted_set("items"))
        .withColumn("consequent", explode_items("items"))
        .withColumn("antecedent", array_remove("items", col("consequent")))
        .withColumnRenamed("freq", "freq_union")
        .drop("items")
    )


def with_antecedent_counts(
    candidates: DataFrame, itemsets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``freq_antecedent``, dropping candidates whose antecedent is not among the itemsets.

    The antecedent's hash comes first in the join key, because Spark sorts numbers much faster than arrays.
    """
    counts = itemsets.select(
        *by,
        to_sorted_set("items").alias("antecedent"),
        col("freq").alias("freq_antecedent"),
    )
    join_inputs = (
        df.withColumn("_hash", xxhash64(*by, "antecedent"))
        for df in (candidates, counts)
    )
    return equi_join(*join_inputs, ["_hash", *by, "antecedent"]).drop("_hash")


def with_consequent_counts(
    candidates: DataFrame, itemsets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``freq_consequent``, dropping candidates whose consequent is not among the itemsets."""
    counts = itemsets.filter(F.size(array_distinct("items")) == 1).select(
        *by, get("items", 0).alias("consequent"), col("freq").alias("freq_consequent")
    )
    return equi_join(candidates, counts, [*by, "consequent"])


def rules_with_confidence(
    itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rules whose ``confidence`` is at least ``min_confidence``."""
    return _generate_confident_rules(
        itemsets, min_confidence, by, count_consequents=False
    )


def rules_with_lift(
    itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rules meeting ``min_confidence`` with ``lift_unscaled``, which needs no basket count."""
    rules = _generate_confident_rules(
        itemsets, min_confidence, by, count_consequents=True
    )
    return rules.withColumn("lift_unscaled", measures.lift_unscaled())


def _generate_confident_rules(
    itemsets: DataFrame,
    min_confidence: float,
    by: Sequence[str],
    count_consequents: bool,
) -> DataFrame:
    """Generate the rules meeting ``min_confidence``, with antecedent counts and optionally consequent counts.

    Candidates are several times larger than their itemsets, so a group that fits in one task is shuffled as
    itemsets and its candidates stay within the partition. Only larger groups are joined across partitions.
    """
    validate_fraction("min_confidence", min_confidence)

    def generate_with_joins(df: DataFrame) -> DataFrame:
        candidates = with_antecedent_counts(generate_rule_candidates(df), df, by)
        rules = candidates.withColumn("confidence", measures.confidence()).filter(
            col("confidence") >= min_confidence
        )
        return with_consequent_counts(rules, df, by) if count_consequents else rules

    if not by:
        return generate_with_joins(itemsets)
    is_large = col("_n_rows") > TASK_ROWS.get(itemsets.sparkSession)
    group_sizes, metrics = materialize_with_metrics(
        itemsets.groupBy(*by).agg(F.sum(F.size("items") + 1).alias("_n_rows")),
        n_large=count_if(is_large),
        n_rows=F.sum(when(~is_large, col("_n_rows"))),
    )

    def generate_per_partition(df: DataFrame) -> DataFrame:
        repartitioned = df.repartition(
            estimate_partition_count(df.sparkSession, metrics["n_rows"] or 0), *by
        )
        return _generate_rules_within_partitions(
            repartitioned, min_confidence, by, count_consequents
        ).select(*generate_with_joins(df).columns)

    if not metrics["n_large"]:
        return generate_per_partition(itemsets)
    large_groups = Lookup(group_sizes.filter(is_large), by)
    return generate_per_partition(large_groups.join(itemsets, "anti")).unionByName(
        generate_with_joins(large_groups.join(itemsets, "semi"))
    )


def _generate_rules_within_partitions(
    itemsets: DataFrame,
    min_confidence: float,
    by: Sequence[str],
    count_consequents: bool,
) -> DataFrame:
    """Generate the rules meeting ``min_confidence`` from itemsets already partitioned by group, without a shuffle.

    Each itemset emits a row for itself alongside its candidates, and windows propagate its count to matching rules.
    """
    size = F.size("items")
    is_itemset = col("_place") == 0
    rows = (
        itemsets.withColumn("items", to_sorted_set("items"))
        .withColumnRenamed("freq", "freq_union")
        .withColumn(
            "_place", explode_items(sequence(lit(0), when(size > 1, size).otherwise(0)))
        )
        .withColumn("consequent", get("items", greatest(col("_place") - 1, lit(0))))
    )
    antecedent = when(is_itemset, col("items")).otherwise(
        array_remove("items", col("consequent"))
    )

    def with_side_count(df: DataFrame, side: str) -> DataFrame:
        window = Window.partitionBy(xxhash64(*by, side), *by, side)
        counts = collect_list(when(is_itemset, struct("freq_union"))).over(window)
        matched = df.withColumn("_counts", counts).filter(
            is_itemset | (F.size("_counts") > 0)
        )
        return matched.withColumn(
            f"freq_{side}", explode_items(when(~is_itemset, col("_counts.freq_union")))
        )

    rows = with_side_count(
        rows.withColumn("antecedent", antecedent).drop("items"), "antecedent"
    )
    is_single_item = is_itemset & (F.size("antecedent") == 1)
    rows = rows.withColumn("confidence", measures.confidence())
    rows = rows.filter(is_single_item | (col("confidence") >= min_confidence))
    return (with_side_count(rows, "consequent") if count_consequents else rows).filter(
        ~is_itemset
    )


def generate_rules_with_measures(
    itemsets: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    by: Sequence[str] = (),
    n_baskets: int | None = None,
) -> DataFrame:
    """Generate the rules meeting ``min_confidence``, with support, lift and both conviction variants.

    The basket count comes from the ``n_baskets`` argument, falling back to the column of that name. There is
    no default, because one would silently turn support into a count.
    """
    if n_baskets is not None:
        if n_baskets < 0:
            raise ValueError(f"n_baskets must not be negative, got {n_baskets}")
        itemsets = itemsets.withColumn("n_baskets", lit(n_baskets).cast("long"))
    elif "n_baskets" not in itemsets.columns:
        raise ValueError("give n_baskets as an argument or as a column of the itemsets")
    return rules_with_lift(itemsets, min_confidence, by).withColumns(
        {
            "support": measures.support(),
            "lift": measures.lift(),
            "conviction": measures.conviction(),
            "conviction_standard": measures.conviction_standard(),
        }
    )


def mine_rules(
    baskets: DataFrame | Patterns,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules, with their support and confidence, from baskets or patterns."""
    validate_fraction("min_confidence", min_confidence)
    rules = rules_with_confidence(
        frequent_itemsets(baskets, min_support), min_confidence
    )
    return rules.select("antecedent", "consequent", "support", "confidence")


def format_rules(rules: DataFrame, *columns: str, by: Sequence[str] = ()) -> DataFrame:
    """Format rules for display: the antecedent as text, the consequent and the requested columns."""
    return rules.select(
        *by, format_set("antecedent").alias("antecedent"), "consequent", *columns
    )


def with_reliability(
    rules: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add ``leverage`` and ``confidence_floor``, a lower bound on confidence, to rules with all count columns.

    A rule ``is_reliable`` if the lower bound meets ``min_confidence`` and exceeds the consequent's support.
    """
    lower_bound = col("confidence_floor")
    is_reliable = (lower_bound >= min_confidence) & (
        lower_bound > try_divide("freq_consequent", "n_baskets")
    )
    scored = rules.withColumns(
        {
            "leverage": measures.leverage(),
            "confidence_floor": measures.confidence_floor(),
        }
    )
    return scored.withColumn("is_reliable", is_reliable)


def nonredundant_rules(
    itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return rules with higher confidence than every subrule (same consequent, proper subset of the antecedent).

    ``best_simpler`` is the highest subrule confidence, using the consequent's support for the empty antecedent.
    Most rules are pruned by a subrule with one item fewer, and only the rest are compared with all subrules.
    """
    baseline_rules = itemsets.filter(F.size("items") == 1).select(
        F.slice("items", 1, 0).alias("simpler"),
        get("items", 0).alias("consequent"),
        col("support").alias("rival"),
    )
    all_rules = rules_with_confidence(itemsets, 0).select(
        col("antecedent").alias("simpler"),
        "consequent",
        col("confidence").alias("rival"),
    )
    rule_cols = [*RULE_KEY, "support", "confidence"]

    def prune_redundant(candidates: DataFrame, subset: Column) -> DataFrame:
        subrules = candidates.select(*rule_cols, subset.alias("simpler")).filter(
            F.size("simpler") < F.size("antecedent")
        )
        grouped = subrules.join(
            all_rules.unionByName(baseline_rules), ["simpler", "consequent"]
        ).groupBy(*rule_cols)
        return grouped.agg(F.max("rival").alias("best_simpler")).filter(
            col("confidence") > col("best_simpler")
        )

    exploded_rules = rules_with_confidence(itemsets, min_confidence).withColumn(
        "left_out", explode_items("antecedent")
    )
    remaining_rules = prune_redundant(
        exploded_rules, array_remove("antecedent", col("left_out"))
    )
    # Explode the power set of each half of the antecedent separately, so no row holds the full power set.
    half_size = ceil(F.size("antecedent") / 2).cast("int")
    first_half_subsets = remaining_rules.withColumn(
        "front", explode(power_set(F.slice("antecedent", 1, half_size)))
    )
    subset_pairs = first_half_subsets.withColumn(
        "back", explode(power_set(F.slice("antecedent", half_size + 1, half_size)))
    )
    return prune_redundant(subset_pairs, concat("front", "back"))


def sweep_thresholds(
    baskets: DataFrame, supports: Sequence[float], confidences: Sequence[float]
) -> DataFrame:
    """Count the itemsets and rules for each pair of thresholds, mining only once at the lowest thresholds."""
    supports = sorted(
        {float(validate_fraction("min_support", support)) for support in supports}
    )
    confidences = sorted(
        {
            float(validate_fraction("min_confidence", confidence))
            for confidence in confidences
        }
    )
    itemsets = frequent_itemsets(baskets, min(supports))
    rules = rules_with_confidence(itemsets, min(confidences))

    # A sentinel row with null support meets no threshold, but guarantees an output row for every threshold pair.
    sentinel_row = baskets.sparkSession.range(1, numPartitions=1).select()
    itemsets_and_rules = (
        itemsets.select("support", F.size("items").cast("long").alias("n_items"))
        .unionByName(rules.select("support", "confidence"), allowMissingColumns=True)
        .unionByName(sentinel_row, allowMissingColumns=True)
    )
    is_frequent = col("support") >= col("min_support")
    return (
        itemsets_and_rules.withColumn("min_support", explode(lit(supports)))
        .withColumn("min_confidence", explode(lit(confidences)))
        .groupBy("min_support", "min_confidence")
        .agg(
            count(when(is_frequent, col("n_items"))).alias("n_itemsets"),
            F.max(when(is_frequent, col("n_items")).otherwise(0)).alias("max_items"),
            count_if(is_frequent & (col("confidence") >= col("min_confidence"))).alias(
                "n_rules"
            ),
        )
    )
