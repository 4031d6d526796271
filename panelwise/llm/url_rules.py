"""Classify URLs with a site allowlist/blocklist, falling back to association rules mined from labelled URLs.

A mined rule blocks URLs that contain all of its tokens (Liu et al., 1998). This module uses only
DataFrame operations, so everything runs in the JVM.
"""

from functools import reduce
from itertools import count

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    format_string,
    get,
    least,
    length,
    lit,
    sequence,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    when,
)

from panelwise.llm.urls import url_host, url_path, url_tokens
from panelwise.runtime.joins import Lookup, lookup_join
from panelwise.runtime.parallel import get_shuffle_partitions
from panelwise.runtime.scratch import (
    create_literal_df,
    materialize,
    materialize_with_metrics,
)

ALLOW, BLOCK = "allow", "block"

_RULE_SCHEMA = "tokens array<string>, n_blocked long, n_labelled long, support double, confidence double"

# FP-growth has no limit on itemset size, so a URL with n frequent tokens can generate 2^n itemsets.
_MAX_TREE_DEPTH = 12

_COPIES_PER_ROW = 4096


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.95,
    min_count: int = 10,
    max_tokens: int | None = None,
) -> DataFrame:
    """Mine blocking rules from rows of ``url`` and boolean ``blocked``.

    Returns ``tokens`` (rarest first), counts, support and confidence. Rule length is unlimited unless
    ``max_tokens`` is set. The blocked URLs matching a rule must number at least ``min_count`` and make up at least
    ``min_support`` of all labelled URLs and ``min_confidence`` of all matching URLs. Supersets of other rules are
    pruned. URLs are deduplicated and count as blocked if any of their rows is labelled blocked.
    Rows with a null in either column are ignored, and the result is empty if there are no blocked URLs.
    """
    smallest_limit = min_count if max_tokens is None else min(min_count, max_tokens)
    if not (0 < min_support <= 1 and 0 < min_confidence <= 1 and smallest_limit >= 1):
        raise ValueError(
            "support and confidence must be above 0 and at most 1, and the counts at least 1"
        )
    url_labels = (
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    examples, totals = materialize_with_metrics(
        url_labels.withColumn("url_tokens", url_tokens("url")),
        n=F.count("*"),
        n_blocked=count_if("blocked"),
    )
    min_freq = max(min_count, min_support * totals["n"])
    if totals["n_blocked"] < min_freq:
        return create_literal_df(labelled.sparkSession, [], _RULE_SCHEMA)

    itemsets = _FrequentTokenSets(examples.filter("blocked"), min_freq)
    is_confident = col("confidence") >= min_confidence
    # A token that excludes no additional allowed URLs is redundant in any longer rule, so those rules are pruned.
    is_extendable = ~is_confident & (
        col("n_labelled") - col("n_blocked") < col("allowed_before")
    )
    candidates = itemsets.singles.withColumn("allowed_before", lit(totals["n"]))
    rules = []
    for size in count(1):
        grouped = _match_token_rules(examples, candidates).groupBy(
            "tokens", "allowed_before"
        )
        scored = grouped.agg(
            count_if("blocked").alias("n_blocked"), F.count("*").alias("n_labelled")
        ).withColumns(
            {
                "support": col("n_blocked") / totals["n"],
                "confidence": col("n_blocked") / col("n_labelled"),
            }
        )
        frequent, metrics = materialize_with_metrics(
            scored.filter(col("n_blocked") >= min_freq), n_open=count_if(is_extendable)
        )
        rules.append(frequent.filter(is_confident).drop("allowed_before"))
        # A rule with one more token has size + 1 subsets of this size, all of which must be extendable.
        if metrics["n_open"] <= size or size == max_tokens:
            return reduce(DataFrame.union, rules)
        candidates = _prune_candidates(
            itemsets.longer(frequent.filter(is_extendable), size),
            frequent.filter(is_extendable),
        )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` for each input row.

    ``listed_rules`` has columns ``host``, ``path`` and ``verdict``. A listed rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest match wins; ties prefer the longer host, then
    a block verdict. If no listed rule matches, the URL is blocked if it matches any of ``mined_rules`` and allowed
    otherwise. ``mined_rule`` holds the tokens of the most confident mined match, even if a listed rule applies.

    A URL that is null or lacks ``://`` has an empty host and path, and no tokens. URLs are never truncated.
    Duplicate rows and rows with a null id are preserved. Listed rules containing nulls are ignored, as are
    extra columns. Empty input produces empty output.
    """
    urls = pages.select("page_id", "url")
    union_inputs = [
        urls.withColumn("n_rows", lit(1)),
        _match_listed_rules(urls, listed_rules),
    ]
    if mined_rules is None:
        mined_rules = create_literal_df(pages.sparkSession, [], _RULE_SCHEMA)
    matches = _match_token_rules(
        urls.withColumn("url_tokens", url_tokens("url")),
        mined_rules.select("tokens", "confidence"),
    )
    union_inputs.append(
        matches.select(*urls.columns, struct("confidence", "tokens").alias("mined"))
    )

    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        union_inputs,
    )
    best_matches = combined.groupBy(*urls.columns).agg(
        F.sum("n_rows").alias("n_rows"),
        F.max("listed").alias("listed"),
        F.max("mined").alias("mined"),
    )
    return _replicate_rows(best_matches).select(
        *urls.columns,
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        col("listed.rule").alias("rule"),
        coalesce(
            "listed.verdict", when(col("mined").isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        array_join(array_sort("mined.tokens"), " ").alias("mined_rule"),
    )


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Join each URL to its matching listed rules. Only host suffixes with the depth of a listed host are probed."""
    rules = listed_rules.select(
        col("host").alias("site"), col("path").alias("prefix"), "verdict"
    ).dropna()
    site_lookup = Lookup(
        rules, ["site"], depths=collect_set(F.size(split("site", r"\.")))
    )
    suffixes = [
        substring_index("host", ".", -depth)
        for depth in site_lookup.measures["depths"] or [1]
    ]
    probes = urls.withColumn("host", url_host("url")).withColumn(
        "site", explode(array_distinct(array(*suffixes)))
    )
    rule = concat("site", "prefix").alias("rule")
    precedence = struct(
        length(rule).alias("length"),
        length("site").alias("host_length"),
        "verdict",
        rule,
    )
    matches = site_lookup.join(probes).filter(startswith(url_path("url"), "prefix"))
    return matches.select(*urls.columns, precedence.alias("listed"))


def _match_token_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of its ``url_tokens``.

    Uses an inverted index keyed only on each rule's first (rarest) token, so very common tokens
    produce few candidate rules.
    """
    index = rules.withColumn("token", get("tokens", 0))
    candidates = lookup_join(
        df.withColumn("token", explode("url_tokens")), index, ["token"]
    )
    return candidates.filter(F.size(array_except("tokens", "url_tokens")) == 0).drop(
        "token"
    )


class _FrequentTokenSets:
    """Candidate ``tokens`` itemsets (rarest token first), including all found in at least ``min_freq`` blocked URLs.

    URLs with too many frequent tokens for FP-growth are mined level-wise, on demand. Both partitions use the same
    relative support, and a globally frequent itemset is frequent in at least one of them (Savasere et al., 1995).
    """

    def __init__(self, blocked: DataFrame, min_freq: float):
        occurrences = blocked.select("url", explode("url_tokens").alias("token"))
        frequent = occurrences.groupBy("token").count().filter(col("count") >= min_freq)
        # Prefix each item with its zero-padded count so that sorting an itemset puts the rarest token first.
        items = Lookup(
            frequent.select(
                "token", format_string("%019d %s", "count", "token").alias("item")
            ),
            ["token"],
        )
        tokens = transform(
            array_sort("items"), lambda item: substring_index(item, " ", -1)
        )
        is_wide = F.size("items") > _MAX_TREE_DEPTH
        baskets, counts = materialize_with_metrics(
            items.join(occurrences)
            .groupBy("url")
            .agg(collect_list("item").alias("items")),
            n=F.count("*"),
            n_wide=count_if(is_wide),
        )
        min_support = min_freq / max(counts["n"], min_freq) * (1 - 1e-9)
        self.singles = items.rows.select(array("token").alias("tokens"))
        self._wide = baskets.filter(is_wide).select(tokens.alias("url_tokens"))
        self._needed_of_wide = min_support * counts["n_wide"]
        self._mined = create_literal_df(
            blocked.sparkSession, [], "tokens array<string>"
        )
        if counts["n_wide"] < counts["n"]:
            fp_growth = FPGrowth(
                minSupport=min_support,
                numPartitions=get_shuffle_partitions(blocked.sparkSession),
            )
            self._mined = materialize(
                fp_growth.fit(baskets.filter(~is_wide)).freqItemsets.select(
                    tokens.alias("tokens")
                )
            )

    def longer(self, prefixes: DataFrame, size: int) -> DataFrame:
        """Return candidates of ``size`` + 1 tokens, including all frequent itemsets that extend one of ``prefixes``."""
        mined = self._mined.filter(F.size("tokens") == size + 1)
        if not self._needed_of_wide:
            return mined
        prefix_end = array_position("url_tokens", get("tokens", size - 1)).cast("int")
        suffix = F.slice("url_tokens", prefix_end + 1, F.size("url_tokens"))
        matches = _match_token_rules(self._wide, prefixes.select("tokens")).withColumn(
            "next", explode(suffix)
        )
        extensions = matches.groupBy(
            array_append("tokens", col("next")).alias("tokens")
        ).count()
        return mined.union(
            extensions.filter(col("count") >= self._needed_of_wide).select("tokens")
        ).distinct()


def _prune_candidates(candidates: DataFrame, parents: DataFrame) -> DataFrame:
    """Keep candidates whose immediate subsets are all in ``parents`` (Apriori pruning).

    ``allowed_before`` is the minimum number of allowed URLs matched by any of those subsets.
    """
    subset = explode(
        transform("tokens", lambda token: array_except("tokens", array(token)))
    )
    allowed_counts = parents.select(
        col("tokens").alias("subset"), (col("n_labelled") - col("n_blocked")).alias("n")
    )
    grouped = (
        candidates.withColumn("subset", subset)
        .join(allowed_counts, "subset")
        .groupBy("tokens")
    )
    subset_stats = grouped.agg(
        F.count("*").alias("n_subsets"), F.min("n").alias("allowed_before")
    )
    return subset_stats.filter(col("n_subsets") == F.size("tokens")).drop("n_subsets")


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``n_rows`` times, exploding in two steps to keep the arrays small."""
    chunk_start = explode(sequence(lit(1), "n_rows", lit(_COPIES_PER_ROW)))
    copy_index = explode(
        sequence("first", least("n_rows", col("first") + _COPIES_PER_ROW - 1))
    )
    return (
        df.withColumn("first", chunk_start)
        .withColumn("copy", copy_index)
        .drop("first", "copy", "n_rows")
    )
