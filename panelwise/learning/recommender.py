"""Recommend items missing from a basket, even when no association rule applies.

The model backs off from specific to general, like an n-gram language model. It first suggests items that
previously completed this exact basket, then items that co-occur most with any of its items, then popular items.
It consists of three count tables, so it trains in a few aggregations and covers every item.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    inline,
    minute,
    size,
    sort_array,
    struct,
    xxhash64,
)

from panelwise.operators.affinity import build_directed_pairs
from panelwise.operators.patterns import Patterns, count_orders_by_item
from panelwise.runtime.joins import lookup_join
from panelwise.runtime.parallel import map_concurrently, spread
from panelwise.runtime.ranking import top_k_per_group
from panelwise.runtime.scratch import materialize_with_metrics
from panelwise.sources.reports import ReportStore

N_SUGGESTIONS = 3

# Added to an item's count, so that a single co-occurrence with a rare item does not get full confidence.
_SHRINKAGE = 5


class Recommender(NamedTuple):
    """A backoff recommender with one table for each of its three levels."""

    completions: DataFrame
    companions: DataFrame
    popularity: DataFrame

    @classmethod
    def train(cls, baskets: DataFrame) -> "Recommender":
        """Build the count tables. Contexts are keyed by hash to avoid copying a large basket for each of its items."""
        patterns = Patterns.of(baskets)
        completions = (
            patterns.rows.filter(size("items") > 1)
            .withColumn("candidate", explode("items"))
            .select(
                xxhash64(array_remove("items", col("candidate"))).alias("context"),
                "candidate",
                "weight",
            )
        )
        confidence = col("n_both") / (col("n_item") + _SHRINKAGE)
        cooccurrences = build_directed_pairs(patterns).select(
            "item", col("other").alias("candidate"), confidence.alias("weight")
        )
        return cls(
            completions,
            cooccurrences,
            count_orders_by_item(patterns.rows).toDF("candidate", "weight"),
        )

    def save(self, reports: ReportStore) -> None:
        """Write each level of the model to the report ``recommender_<level>``."""
        tables = self._asdict()
        map_concurrently(
            reports.spark,
            lambda level: reports.write_table(f"recommender_{level}", tables[level]),
            tables,
        )

    @classmethod
    def load(cls, reports: ReportStore) -> "Recommender":
        """Load a model written by ``save``."""
        return cls(
            *(reports.read_table(f"recommender_{level}") for level in cls._fields)
        )

    def suggest(self, baskets: DataFrame) -> DataFrame:
        """Add ``suggestions``: up to three known items that are not already in the basket, best first.

        A basket of n items can exclude at most n candidates, so truncating each ranking to its top n + 3
        does not change the result.
        """
        contexts, metrics = materialize_with_metrics(
            baskets.select("items").distinct(), widest=F.max(size("items"))
        )
        top_k = (metrics["widest"] or 0) + N_SUGGESTIONS
        exact_matches = _rank_candidates_by_key(
            self.completions, "context", N_SUGGESTIONS
        ).select("context", "ranking.candidate")
        cooccurring_items = self._best_companions(contexts, top_k)
        popular_items = (
            self.popularity.orderBy(desc("weight"), "candidate")
            .limit(top_k)
            .agg(_collect_ranked_candidates()["candidate"])
        )

        empty_array = F.slice("items", 1, 0)
        candidates = concat(
            coalesce("exact", empty_array),
            coalesce("nearby", empty_array),
            popular_items.scalar(),
        )
        suggestions = (
            contexts.withColumn("context", xxhash64("items"))
            .join(exact_matches.toDF("context", "exact"), "context", "left")
            .join(cooccurring_items, "context", "left")
            .select(
                "items",
                F.slice(array_except(candidates, "items"), 1, N_SUGGESTIONS).alias(
                    "suggestions"
                ),
            )
        )
        return lookup_join(baskets, suggestions, ["items"])

    def _best_companions(self, contexts: DataFrame, top_k: int) -> DataFrame:
        """Return each context's top co-occurring items as ``nearby``, excluding items it already contains.

        Contexts are exploded and distributed across all tasks, so no row carries a potentially large item array.
        """
        candidate_limit = (size("items") + N_SUGGESTIONS).alias("reach")
        context_items = contexts.select(
            xxhash64("items").alias("context"), candidate_limit, "items"
        )
        context_items = context_items.select(
            "context", "reach", explode("items").alias("item")
        )
        candidates = (
            lookup_join(
                spread(context_items),
                _rank_candidates_by_key(self.companions, "item", top_k),
                ["item"],
            )
            .select("context", inline(F.slice("ranking", 1, "reach")))
            .groupBy("context", "candidate")
            .agg((-F.min("order")).alias("weight"))
        )
        existing_items = context_items.select("context", col("item").alias("candidate"))
        ranked = _rank_candidates_by_key(
            candidates.join(existing_items, ["context", "candidate"], "anti"),
            "context",
            N_SUGGESTIONS,
        )
        return ranked.select("context", col("ranking.candidate").alias("nearby"))


def _collect_ranked_candidates() -> Column:
    return sort_array(
        collect_list(struct((-col("weight")).alias("order"), "candidate"))
    )


def _rank_candidates_by_key(candidates: DataFrame, key: str, top_k: int) -> DataFrame:
    top_candidates = top_k_per_group(
        candidates, [key], [desc("weight"), "candidate"], top_k
    )
    return top_candidates.groupBy(key).agg(
        _collect_ranked_candidates().alias("ranking")
    )


def hold_out_one_item(baskets: DataFrame) -> DataFrame:
    """Move one item from each basket of two or more into ``hidden_item``, for leave-one-out evaluation.

    The item is selected by the minute of the order's timestamp, which is effectively random but reproducible.
    """
    return (
        baskets.filter(size("items") > 1)
        .withColumn(
            "hidden_item", get("items", minute("ordered_datetime") % size("items"))
        )
        .withColumn("items", array_remove("items", col("hidden_item")))
    )
