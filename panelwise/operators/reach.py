"""Approximate distinct patient counts per item, from monthly summaries that roll up to any longer period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring_index,
    xxhash64,
)

from panelwise.functions.clock import truncate_to_month
from panelwise.operators.baskets import select_order_items

# A HyperLogLog sketch of 2 ** 13 registers takes at most 8 KiB and has a relative error of about 1.2%.
_SKETCH_BITS = 13


def build_monthly_summaries(results: DataFrame) -> DataFrame:
    """Aggregate by item and month into an exact ``n_rows`` and a HyperLogLog sketch of ``patients``.

    MRNs are hashed first, because the sketch would ignore an empty string.
    """
    return (
        select_order_items(results)
        .groupBy("item", truncate_to_month("ordered_datetime").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("patient_mrn"), _SKETCH_BITS).alias("patients"),
        )
    )


def item_reach(summaries: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct patients per item, by month and overall (period ``all``)."""
    month = substring_index(col("month").cast("string"), "-", 2)
    return (
        summaries.withColumn("period", explode(array(month, lit("all"))))
        .groupBy("item", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("n_patients"),
        )
    )
