"""Count, rank and filter results by test name, and detect name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    lit,
    lower,
    min_by,
    struct,
)

from panelwise.functions.text import remove_spaces
from panelwise.runtime.joins import lookup_join
from panelwise.runtime.ranking import with_row_number
from panelwise.runtime.scratch import materialize


def count_by_test(results: DataFrame) -> DataFrame:
    """Return the row count ``n`` per exact test name, treating null as its own group."""
    return results.groupBy("test_name").agg(count("*").alias("n"))


def rank_tests(results: DataFrame) -> DataFrame:
    """Rank tests by descending row count in a ``position`` column, breaking ties by name."""
    return with_row_number(
        count_by_test(results), [desc("n"), asc_nulls_first("test_name")]
    )


def results_for_test(results: DataFrame, test_name: str) -> DataFrame:
    """Filter results to an exact test name and add the ``label`` used in reports."""
    return results.filter(col("test_name") == test_name).withColumn(
        "label", remove_spaces(lit(test_name))
    )


def find_name_variants(results: DataFrame) -> DataFrame:
    """Find test names that differ only in case or spaces, and map each to the most frequent variant."""
    name_counts = materialize(
        count_by_test(results.filter(col("test_name").isNotNull())).withColumn(
            "folded", remove_spaces(lower("test_name"))
        )
    )
    variant_groups = (
        name_counts.groupBy("folded")
        .agg(
            min_by("test_name", struct(-col("n"), "test_name")).alias("main_name"),
            F.sum("n").alias("n_family"),
            count("*").alias("n_spellings"),
        )
        .filter(col("n_spellings") > 1)
    )
    return lookup_join(name_counts, variant_groups, ["folded"]).select(
        "test_name", "main_name", "n", "n_family"
    )
