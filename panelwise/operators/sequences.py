"""Mine frequent sequences of two or three items across patients' successive orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lag,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from panelwise.functions.vocabulary import NO_ITEM
from panelwise.operators.patterns import common_items
from panelwise.runtime.joins import Lookup
from panelwise.runtime.parallel import spread
from panelwise.runtime.scratch import materialize_with_metrics


def mine_frequent_sequences(
    baskets: DataFrame, min_support: float = 0.05, min_patients: int = 10
) -> DataFrame:
    """Return the frequent item sequences with strictly increasing order times. Scans the stored baskets twice.

    A patient supports ``a, b, c`` if some ``b`` occurs after their first ``a`` and before their last ``c``.
    Those first and last times split a history of any length into at most two intervals per frequent item, so
    a full history is never collected or sorted. Items are encoded as their vocabulary indices.
    """
    histories, metrics = materialize_with_metrics(
        baskets.withColumn("item", explode("items"))
        .groupBy("patient_mrn", "item")
        .agg(
            F.min("ordered_datetime").alias("first"),
            F.max("ordered_datetime").alias("last"),
        )
        .groupBy("patient_mrn")
        .agg(collect_list(struct("item", "first", "last")).alias("spans")),
        n_patients=count("*"),
    )
    vocabulary = common_items(
        histories.select(col("spans.item").alias("items")),
        metrics["n_patients"],
        min_support,
    )

    def sort_occurrences(time_field: str, ascending: bool) -> Column:
        encoded = transform(
            "spans",
            lambda span: struct(
                span[time_field].alias("time"),
                vocabulary.code(span["item"]).alias("code"),
            ),
        )
        return sort_array(
            F.filter(encoded, lambda occurrence: occurrence["code"] != NO_ITEM),
            ascending,
        )

    occurrences = histories.select(
        "patient_mrn",
        sort_occurrences("first", True).alias("firsts"),
        sort_occurrences("last", False).alias("lasts"),
    )
    encoded_baskets = baskets.withColumn("items", vocabulary.codes("items"))
    counts = _count_sequences(
        _build_item_contexts(encoded_baskets, Lookup(occurrences, ["patient_mrn"]))
    )
    return (
        counts.withColumn(
            "support", try_divide("n_patients", lit(metrics["n_patients"]))
        )
        .filter((col("n_patients") >= min_patients) & (col("support") >= min_support))
        .withColumns(
            {
                name: vocabulary.item(col(name))
                for name in ("first_item", "second_item", "third_item")
            }
        )
    )


def _build_item_contexts(baskets: DataFrame, occurrences: Lookup) -> DataFrame:
    """Return each item's distinct contexts per patient: the items ordered ``before`` and ``after`` it."""
    order_time = col("ordered_datetime")
    return (
        occurrences.join(baskets)
        .select(
            "patient_mrn",
            F.filter("firsts", lambda first: first["time"] < order_time)["code"].alias(
                "before"
            ),
            F.filter("lasts", lambda last: last["time"] > order_time)["code"].alias(
                "after"
            ),
            "items",
        )
        .withColumn("second_item", explode_outer("items"))
        .filter(col("second_item").isNotNull() & (size("before") > 0))
        .drop("items")
        .distinct()
    )


def _count_sequences(contexts: DataFrame) -> DataFrame:
    """Count patients per sequence.

    ``before`` is append-only, so each context pairs the second item with only the first items added since
    its previous context. This emits each sequence once per patient, which allows partial aggregation.
    """
    time_window = Window.partitionBy("patient_mrn", "second_item").orderBy(
        size("before"), -size("after")
    )
    return (
        spread(contexts, "patient_mrn", "second_item")
        .withColumn("n_paired", lag(size("before"), default=0).over(time_window))
        .select(
            explode(F.slice("before", col("n_paired") + 1, size("before"))).alias(
                "first_item"
            ),
            "second_item",
            "after",
        )
        .withColumn("third_item", explode(array_append("after", NO_ITEM)))
        .groupBy("first_item", "second_item", "third_item")
        .agg(count("*").alias("n_patients"))
    )
