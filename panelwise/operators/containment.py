"""Set containment join that finds the itemsets contained in each basket without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
)

from panelwise.functions.vocabulary import Vocabulary
from panelwise.runtime.joins import Lookup
from panelwise.runtime.parallel import spread


class ItemsetIndex:
    """Inverted index of rows with a non-empty frequent itemset in ``itemset_col``, keyed by its rarest item.

    Rows are materialized with a ``set_no`` id, and ``required`` is the itemset's bitmask. The ``vocabulary`` holds
    the items of the indexed sets, or those of ``relevant`` if given. Because these items are frequent, their
    number is bounded by the mean basket size divided by the support threshold.
    """

    def __init__(self, df: DataFrame, itemset_col: str, relevant: Column | None = None):
        lookup = Lookup(
            df.withColumn("set_no", monotonically_increasing_id()), ["set_no"]
        )
        occurrences = lookup.rows.select(
            explode(itemset_col if relevant is None else relevant).alias("item")
        )
        item_counts = sorted(
            occurrences.groupBy("item").count().collect(),
            key=lambda row: (-row["count"], row.item),
        )
        self.vocabulary = Vocabulary(
            [row.item for row in item_counts],
            df.schema[itemset_col].dataType.simpleString(),
        )
        codes = self.vocabulary.codes(itemset_col)
        index_cols = {
            "anchor": array_max(codes),
            "required": self.vocabulary.mask(codes),
        }
        self._filed = lookup.rekeyed(["anchor"], index_cols)
        self.rows = lookup.rows

    def masked(self, baskets: DataFrame) -> DataFrame:
        """Add each basket's bitmask as ``mask``. Out-of-vocabulary items are ignored, so many baskets share a mask."""
        encoded = baskets.withColumn("mask", self.vocabulary.codes("items"))
        return encoded.withColumn("mask", self.vocabulary.mask("mask"))

    def masks(self, patterns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Group weighted baskets by ``by`` and ``mask``, summing ``weight``."""
        return (
            self.masked(patterns)
            .groupBy(*by, "mask")
            .agg(F.sum("weight").alias("weight"))
        )

    def holds(self, code: Column) -> Column:
        """Check whether ``mask`` contains the item with this vocabulary code."""
        return self.vocabulary.has(col("mask"), code)

    def match(self, masks: DataFrame, **derived: Column) -> DataFrame:
        """Join each ``mask`` to every indexed row whose itemset it contains.

        ``derived`` columns are computed once per indexed row rather than once per match.
        """
        probes = (
            spread(masks)
            .withColumn("anchor", explode(sequence(lit(0), lit(len(self.vocabulary)))))
            .filter(self.holds(col("anchor")))
        )
        candidates = self._filed.rekeyed(["anchor"], derived).join(probes)
        return candidates.filter(
            self.vocabulary.covers(col("mask"), col("required"))
        ).drop("anchor")
