"""Learn an embedding for every battery and test from co-occurrence in baskets.

An item's profile measures how far each other item's co-occurrence rate exceeds its base rate, as a difference
of square roots. The profiles are hashed to a fixed width and projected onto their principal axes (based on
Lebret and Collobert, 2014). Unlike stochastic training, this needs only counts.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from panelwise.functions.vectors import array_literal, dot
from panelwise.operators.affinity import build_directed_pairs
from panelwise.operators.patterns import Patterns, count_orders_by_item
from panelwise.runtime.parallel import spread
from panelwise.runtime.scratch import materialize

_PROFILE_WIDTH = 1024

# Added to observed and expected co-occurrence counts, so that sampling noise is not mistaken for mutual exclusivity.
_SHRINKAGE = 10


def embed_items(baskets: DataFrame, dimensions: int = 32) -> DataFrame:
    """Return one row per item with its unit ``vector`` and its most likely substitute (``stand_in``), however rare.

    A substitute appears in similar contexts but not in the same order. An item's contexts are the orders of
    each item it is positively associated with. ``stand_in_score`` is the cosine ``similarity`` times the
    fraction of the co-occurrences expected there that are not observed. A substitute needs a positive score and
    at least one expected co-occurrence. The last coordinate flags items with no distinctive co-occurrence profile.
    """
    patterns = Patterns.of(baskets)
    excess = sqrt(col("n_both") / col("n_item")) - sqrt(
        col("n_other") / col("n_baskets")
    )
    pairs = materialize(
        build_directed_pairs(patterns).select(
            "item", "other", "n_other", "n_both", excess.alias("excess")
        )
    )
    positive_pairs = pairs.filter(col("excess") > 0)
    vectors = materialize(
        _vectors(count_orders_by_item(patterns.rows), positive_pairs, dimensions)
    )

    cooccurrences = pairs.select(
        "item", col("other").alias("stand_in"), col("n_both").alias("met")
    )
    similarity = dot(col("vector"), col("their_vector"))
    exclusivity = greatest(
        1 - (zeroifnull("met") + _SHRINKAGE) / (col("expected") + _SHRINKAGE), lit(0.0)
    )
    best_substitutes = (
        _compute_expected_cooccurrences(positive_pairs, pairs)
        .join(cooccurrences, ["item", "stand_in"], "left")
        .join(vectors.select("item", "vector"), "item")
        .join(
            vectors.select("item", "vector").toDF("stand_in", "their_vector"),
            "stand_in",
        )
        .withColumns(
            {
                "similarity": similarity,
                "stand_in_score": F.round(similarity * exclusivity, 9),
            }
        )
        .filter(col("stand_in_score") > 0)
        .groupBy("item")
        .agg(F.max(struct("stand_in_score", "stand_in", "similarity")).alias("best"))
    )
    embeddings = vectors.join(best_substitutes, "item", "left")
    return embeddings.select(
        "item",
        "n_orders",
        "vector",
        "best.stand_in",
        "best.similarity",
        "best.stand_in_score",
    )


def _vectors(items: DataFrame, positive_pairs: DataFrame, dimensions: int) -> DataFrame:
    """Return the items with their unit-length embedding vectors."""
    slot = pmod(F.hash("other"), lit(_PROFILE_WIDTH)).alias("slot")
    hashed = (
        positive_pairs.groupBy("item", slot)
        .agg(F.sum("excess").alias("x"))
        .groupBy("item")
    )
    profiles = hashed.agg(
        collect_list(struct("slot", "x")).alias("profile"),
        F.sum(F.pow("x", 2)).alias("energy"),
    )
    profiles = materialize(spread(items.join(profiles, "item", "left")))

    def project_onto(axis: Column) -> Column:
        projection = aggregate(
            "profile",
            lit(0.0),
            lambda acc, entry: acc + entry["x"] * axis[entry["slot"]],
        )
        return F.round(zeroifnull(projection), 12)

    normalized = transform("vector", lambda x: zeroifnull(try_divide(x, "length")))
    return (
        profiles.withColumn(
            "vector",
            transform(
                array_literal(_compute_principal_axes(profiles, dimensions - 1)),
                project_onto,
            ),
        )
        .withColumn("length", sqrt(dot(col("vector"), col("vector"))))
        .select(
            "item",
            "n_orders",
            array_append(normalized, (col("length") == 0).cast("double")).alias(
                "vector"
            ),
        )
    )


def _compute_principal_axes(profiles: DataFrame, dimensions: int) -> np.ndarray:
    """Return the profiles' leading principal axes with deterministic signs, zero-padded if there are too few.

    Spark aggregates the second-moment matrix, whose size depends only on the profile width. Each item is
    weighted by the square root of its order count.
    """
    entries = profiles.select("*", inline("profile")).withColumn(
        "other", explode("profile")
    )
    moment = F.sum(col("x") * col("other.x") * sqrt("n_orders") / col("energy"))
    grouped = entries.filter(col("slot") >= col("other.slot")).groupBy(
        "slot", col("other.slot").alias("second")
    )
    row_idx, col_idx, sums = (
        column.to_numpy() for column in grouped.agg(moment).toArrow()
    )
    moments = np.zeros((_PROFILE_WIDTH, _PROFILE_WIDTH))
    moments[row_idx, col_idx] = sums
    eigenvalues, eigenvectors = np.linalg.eigh(moments)
    axes = np.zeros((dimensions, _PROFILE_WIDTH))
    for index, axis in enumerate(eigenvectors.T[eigenvalues > 1e-9][::-1][:dimensions]):
        axes[index] = axis * np.sign(axis[np.abs(axis).argmax()])
    return axes


def _compute_expected_cooccurrences(contexts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the item pairs expected to co-occur at least once in a shared context, assuming independence.

    Each context's items are bucketed by the log2 of their count in it. An item is joined only to buckets with
    large enough counts, so the many rare items of a common context are never paired with each other.
    """
    candidates = pairs.select(
        "other", col("item").alias("stand_in"), col("n_both").alias("n_theirs")
    )
    buckets = sequence(
        floor(log2(col("n_other") / col("n_both"))), floor(log2("n_other"))
    )
    return (
        contexts.withColumn("bucket", explode(buckets))
        .join(
            candidates.withColumn("bucket", floor(log2("n_theirs"))),
            ["other", "bucket"],
        )
        .withColumn(
            "expected", col("n_both").cast("double") * col("n_theirs") / col("n_other")
        )
        .filter((col("item") != col("stand_in")) & (col("expected") >= 1))
        .groupBy("item", "stand_in")
        .agg(F.max("expected").alias("expected"))
    )
