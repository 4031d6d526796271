"""Cluster unclassified values to identify candidates for new categories."""

from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    map_from_entries,
    min_by,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from panelwise.functions.mentions import has_finding, is_negated
from panelwise.functions.text import tokens, char_trigrams
from panelwise.learning.clustering import with_clusters
from panelwise.operators.wording import count_unclassified_values
from panelwise.runtime.joins import lookup_join
from panelwise.runtime.parallel import spread
from panelwise.runtime.scratch import materialize

_FEATURES_PER_VIEW = 2**9


def cluster_unclassified_values(
    results: DataFrame, k: int = 24, seed: int = 0
) -> DataFrame:
    """Return one row per distinct unclassified value, with its cluster and that cluster's most frequent shape.

    Values are compared by shape, using four equally weighted feature views. Tokens and character trigrams capture
    the wording. The tests that report the value and its statement type (negation, finding, measurement or remark)
    capture the meaning. Shapes are weighted by the square root of their row count so rare ones still form clusters.
    """
    value_counts = materialize(count_unclassified_values(results))
    slot = pmod(F.hash("test_name"), lit(_FEATURES_PER_VIEW)).alias("slot")
    test_usage = value_counts.groupBy("shape", slot).agg(sqrt(F.sum("n")).alias("use"))
    tests_by_shape = test_usage.groupBy("shape").agg(
        map_from_entries(collect_list(struct("slot", "use"))).alias("tests")
    )
    featurized = _with_features(
        spread(
            value_counts.groupBy("shape")
            .agg(F.sum("n").alias("n"))
            .join(tests_by_shape, "shape")
        )
    )
    points = materialize(
        featurized.select("shape", "n", "features", sqrt("n").alias("weight"))
    )
    shapes = materialize(
        with_clusters(points, k, seed).select("shape", "n", "cluster_no")
    )

    clusters = shapes.groupBy("cluster_no").agg(
        min_by("shape", struct(-col("n"), "shape")).alias("cluster_label"),
        F.sum("n").alias("cluster_rows"),
    )
    labelled = shapes.select("shape", "cluster_no").join(clusters, "cluster_no")
    return lookup_join(
        value_counts.groupBy("value", "shape").agg(F.sum("n").alias("n_rows")),
        labelled,
        ["shape"],
    )


def _classify_statement(shape: Column) -> Column:
    return (
        when(is_negated(shape), "negation")
        .when(has_finding(shape), "finding")
        .when(shape.rlike(r"\A\W*9"), "measurement")
        .otherwise("remark")
    )


def _with_features(shapes: DataFrame) -> DataFrame:
    shape = col("shape")
    views = {
        "words": tokens(shape),
        "spelling": char_trigrams(shape),
        "statement": array(_classify_statement(shape)),
    }
    df = shapes.withColumns(views)
    for view in views:
        hashing_tf = HashingTF(
            inputCol=view,
            outputCol=f"{view}_hashed",
            numFeatures=_FEATURES_PER_VIEW,
            binary=True,
        )
        df = Normalizer(inputCol=f"{view}_hashed", outputCol=f"{view}_unit").transform(
            hashing_tf.transform(df)
        )
    slots = sequence(lit(0), lit(_FEATURES_PER_VIEW - 1))
    usage = array_to_vector(
        transform(slots, lambda slot: zeroifnull(col("tests")[slot]))
    )
    df = Normalizer(inputCol="usage", outputCol="usage_unit").transform(
        df.withColumn("usage", usage)
    )
    df = VectorSizeHint(inputCol="usage_unit", size=_FEATURES_PER_VIEW).transform(df)
    normalized_cols = [f"{view}_unit" for view in (*views, "usage")]
    return VectorAssembler(inputCols=normalized_cols, outputCol="features").transform(
        df
    )
