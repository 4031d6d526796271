"""Free-text profiling: frequent patterns in result values and comments, and samples for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from panelwise.functions.results import extract_comment_lines, has_comment
from panelwise.functions.text import shape
from panelwise.operators.profiling import classify_results, unclassified_values
from panelwise.runtime.filters import filter_not_null
from panelwise.runtime.joins import equi_join, is_hot_key_candidate
from panelwise.runtime.ranking import top_k_per_group
from panelwise.runtime.scratch import materialize


def count_unclassified_values(results: DataFrame) -> DataFrame:
    """Return each test's distinct unclassified values with their row count ``n`` and normalized ``shape``."""
    counts = (
        unclassified_values(results)
        .groupBy("test_name", "value")
        .agg(count("*").alias("n"))
    )
    return counts.withColumn("shape", shape(col("value")))


def unclassified_shapes(results: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` unclassified value shapes per test, with their share of its unclassified rows."""
    shape_counts = materialize(
        count_unclassified_values(results)
        .groupBy("test_name", "shape")
        .agg(F.sum("n").alias("n"), count("*").alias("n_values"))
    )
    totals = shape_counts.groupBy("test_name").agg(F.sum("n").alias("n_test"))
    top_shapes = top_k_per_group(shape_counts, ["test_name"], [desc("n"), "shape"], k)
    return equi_join(top_shapes, totals, ["test_name"]).select(
        "test_name",
        "shape",
        col("position").cast("long"),
        "n",
        "n_values",
        (col("n") / col("n_test")).alias("share"),
    )


def count_comment_phrases(results: DataFrame) -> DataFrame:
    """Count the lines, rows and tests containing each phrase (the normalized shape of a comment line).

    Phrases are sorted within each row so that duplicates are adjacent. This counts each row once per phrase
    without assigning row IDs or shuffling the raw rows.
    """
    phrases = sort_array(transform(extract_comment_lines(col("result")), shape))
    is_duplicate = get("phrases", col("position") - 1).eqNullSafe(col("phrase"))
    return (
        results.filter(has_comment(col("result")))
        .select("test_name", phrases.alias("phrases"))
        .select("*", posexplode_outer("phrases").alias("position", "phrase"))
        .filter(col("phrase") != "")
        .groupBy("phrase", "test_name")
        .agg(count("*").alias("n_lines"), count_if(~is_duplicate).alias("n_rows"))
        .groupBy("phrase")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_rows").alias("n_rows"),
            count("test_name").alias("n_tests"),
        )
    )


def find_frequent_values(results: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the (test name, result) pairs that account for at least ``min_share`` of the non-null rows.

    A fixed-size sketch identifies heavy-hitter candidates, and a second scan counts them exactly. The long
    tail of distinct texts is never shuffled.
    """
    if not 0.0002 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.0002 and 1, got {min_share}")
    key_cols = ["test_name", "result"]
    valid_results = filter_not_null(results, *key_cols)
    candidate_key = when(
        is_hot_key_candidate(valid_results, key_cols, min_share / 2), struct(*key_cols)
    )
    counts = materialize(
        valid_results.groupBy(candidate_key.alias("pair")).agg(
            count("*").alias("n_estimate")
        )
    )
    return (
        counts.filter(col("pair").isNotNull())
        .select(
            "pair.*",
            "n_estimate",
            counts.agg(F.sum("n_estimate")).scalar().alias("n_total"),
        )
        .filter(col("n_estimate") / col("n_total") >= min_share)
    )


def review_sample(
    results: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` distinct result texts per test and category.

    Texts are ranked by a seeded hash, so the sample is deterministic regardless of row order, duplicates or retries.
    """
    strata_cols = ["test_name", "category"]
    distinct_texts = (
        results.filter(col("result").isNotNull())
        .select("test_name", "result")
        .distinct()
    )
    classified = materialize(classify_results(distinct_texts).drop("value"))
    sort_key = xxhash64(lit(seed), "test_name", "result")
    sample = top_k_per_group(
        classified.withColumn("lot", sort_key),
        strata_cols,
        ["lot", "result"],
        sample_size,
        name="draw_no",
    )
    strata_sizes = classified.groupBy(*strata_cols).agg(count("*").alias("n_texts"))
    return equi_join(sample, strata_sizes, strata_cols).select(
        *strata_cols, col("draw_no").cast("long"), "result", "n_texts"
    )
