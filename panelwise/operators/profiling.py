"""Profile free-text results: extract comments, classify values and count the categories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    grouping,
    lit,
    when,
)

from panelwise.functions import results as text
from panelwise.functions.clock import truncate_to_month
from panelwise.functions.results import (
    CATEGORIES,
    RESULT_ONLY,
    RESULT_WITH_COMMENT,
    UNCLASSIFIED,
)
from panelwise.runtime.filters import filter_without_pushdown

VALUE_FLAGS = {
    "is_numeric": text.is_numeric,
    "is_digits": text.is_digits,
    "is_posneg": text.is_posneg,
    "is_range": text.is_range,
    "is_unit": text.is_unit,
}


def with_value(results: DataFrame, column: str = "result") -> DataFrame:
    """Add ``value``: the result without its comment."""
    return results.withColumn("value", text.extract_value(col(column)))


def with_comment(results: DataFrame, column: str = "result") -> DataFrame:
    """Add ``comment`` (null if there is none) and the ``result_group`` derived from it."""
    return (
        results.withColumn("comment", text.extract_comment_lines(col(column)))
        .withColumn("comment", text.join_comment_lines(col("comment")))
        .withColumn("result_group", text.result_group(col("comment").isNotNull()))
    )


def split_results(results: DataFrame, column: str = "result") -> DataFrame:
    """Add ``value``, ``comment`` and ``result_group``."""
    return with_comment(with_value(results, column), column)


def partition_by_comment(
    results: DataFrame, column: str = "result"
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames of parsed results: those without a comment and those with one."""
    has_comment = text.has_comment(col(column))
    return split_results(results.filter(~has_comment), column), split_results(
        results.filter(has_comment), column
    )


def flag_values(
    results: DataFrame,
    flags: Sequence[str] = tuple(VALUE_FLAGS),
    column: str = "result",
) -> DataFrame:
    """Add ``value`` and the requested ``VALUE_FLAGS``, each evaluated independently."""
    return with_value(results, column).withColumns(
        {flag: VALUE_FLAGS[flag](col("value")) for flag in flags}
    )


def classify_results(results: DataFrame, column: str = "result") -> DataFrame:
    """Add ``value`` and assign it a single ``category``."""
    return with_value(results, column).withColumn(
        "category", text.classify_value(col("value"))
    )


def unclassified_values(results: DataFrame, column: str = "result") -> DataFrame:
    """Return the rows whose value matches no category, with ``value`` added."""
    return filter_without_pushdown(
        classify_results(results, column), col("category") == UNCLASSIFIED
    ).drop("category")


def select_inspection_columns(results: DataFrame) -> DataFrame:
    """Select the group, value, comment and test name for manual review. The input must already have ``value``."""
    return with_comment(results).select("result_group", "value", "comment", "test_name")


def unclassified_results(results: DataFrame) -> DataFrame:
    """Return the rows that match no category, formatted for manual review."""
    return select_inspection_columns(unclassified_values(results))


def label_results(results: DataFrame) -> DataFrame:
    """Return the non-null results with ``category``, ``is_commented`` and a ``label`` combining both."""
    classified = classify_results(results.filter(col("result").isNotNull()))
    label = concat(text.result_group(col("is_commented")), lit("_"), "category")
    return classified.withColumn(
        "is_commented", text.has_comment(col("result"))
    ).withColumn("label", label)


def label_count_aggregates() -> list[Column]:
    """Build a count expression for each of the ten labels, aliased to the label."""
    groups = {
        RESULT_ONLY: ~col("is_commented"),
        RESULT_WITH_COMMENT: col("is_commented"),
    }
    return [
        count_if(is_in_group & (col("category") == category)).alias(
            f"{group}_{category}"
        )
        for group, is_in_group in groups.items()
        for category in CATEGORIES
    ]


def result_profile(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ten label counts in one scan, including zeros, overall or per group. Supports streaming DataFrames."""
    return (
        label_results(results)
        .groupBy(*by)
        .agg(*label_count_aggregates())
        .unpivot(list(by), None, "label", "n")
    )


def category_count_aggregates() -> list[Column]:
    """Build a count expression for each category, aliased to ``n_<category>``."""
    return [
        count_if(col("category") == category).alias(f"n_{category}")
        for category in CATEGORIES
    ]


def category_summary(results: DataFrame, group: str = "all") -> DataFrame:
    """Count the results in each of the five categories, labelled ``<group>_<category>``."""
    counts = (
        classify_results(results)
        .agg(*category_count_aggregates())
        .toDF(*CATEGORIES)
        .unpivot([], None, "label", "n")
    )
    return counts.withColumn("label", concat(lit(f"{group}_"), "label"))


def category_distribution(
    results: DataFrame, by: Sequence[str] = ("test_name",)
) -> DataFrame:
    """Compute each group's category counts and most frequent category. Ties are broken by ``CATEGORIES`` order."""
    counts = (
        classify_results(results)
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            count_if(col("result").isNull()).alias("n_null"),
            *category_count_aggregates(),
            count_if(text.has_comment(col("result"))).alias("n_with_comment"),
        )
    )
    category_counts = array(*(f"n_{category}" for category in CATEGORIES))
    max_position = array_position(category_counts, array_max(category_counts)).cast(
        "int"
    )
    main_category = element_at(lit(list(CATEGORIES)), max_position)
    return counts.withColumn(
        "main_category", when(col("n_rows") > col("n_null"), main_category)
    )


def profile_rollup(results: DataFrame) -> DataFrame:
    """Roll up category counts by site and month, by site, and overall; ``grain`` identifies the level.

    The rollup runs over pre-aggregated monthly counts to avoid tripling the input rows. A placeholder row
    is unioned in so that the overall level appears with zero counts even when the input is empty.
    """
    group_keys = ["resulting_lab_location", "result_month"]
    count_columns = [f"n_{category}" for category in CATEGORIES]
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns]
    monthly = (
        classify_results(results.filter(col("result").isNotNull()))
        .withColumn("result_month", truncate_to_month("ordered_datetime"))
        .groupBy(*group_keys)
        .agg(*category_count_aggregates())
    )
    grain = (
        when(grouping("resulting_lab_location") == 1, "all")
        .when(grouping("result_month") == 1, "location")
        .otherwise("month")
    )
    rollup = monthly.rollup(*group_keys).agg(grain.alias("grain"), *sums)
    overall_placeholder = results.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("grain")
    )
    return (
        rollup.unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy("grain", *group_keys)
        .agg(*sums)
    )
