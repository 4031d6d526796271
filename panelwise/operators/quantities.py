"""Parse numeric results, summarise them and compare them with reference ranges."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from panelwise.functions.quantities import (
    has_number,
    is_quantity,
    parse_number,
    parse_quantity,
)
from panelwise.operators.profiling import with_value
from panelwise.runtime.filters import filter_without_pushdown
from panelwise.runtime.joins import lookup_join
from panelwise.runtime.ranking import with_running_total
from panelwise.runtime.scratch import materialize

# The median and the bounds of the central 95% interval. Decimals keep ceil(q * n) exact.
QUANTILES = {"p025": Decimal("0.025"), "p500": Decimal("0.5"), "p975": Decimal("0.975")}

NORMAL = "normal"


def filter_numeric_results(results: DataFrame) -> DataFrame:
    """Keep rows whose value is a plain decimal number, and add the parsed value as ``number``."""
    return results.filter(has_number(col("result"))).withColumn(
        "number", parse_number(col("result"))
    )


def parse_quantities(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parse quantity values into comparator, quantity and unit, and flag whether the unit matches the catalog."""
    units = catalog.select(
        col("test_code").alias("test_code_ordered"), col("unit").alias("catalog_unit")
    )
    values = filter_without_pushdown(
        with_value(results), is_quantity(col("value"))
    ).select("test_code_ordered", "value")
    return (
        lookup_join(
            values.withColumns(parse_quantity(col("value"))),
            units,
            ["test_code_ordered"],
            "left",
        )
        .withColumn("unit_matches", col("unit") == col("catalog_unit"))
        .drop("catalog_unit")
    )


def compute_numeric_stats(
    results: DataFrame, by: Sequence[str] = ("test_name",)
) -> DataFrame:
    """Compute the count, min, max, mean, sample standard deviation and exact ``QUANTILES`` per group.

    Values are pre-aggregated into counts and the distinct values are ranked in slices, so even a test with
    billions of distinct readings is never collected in one task. A quantile is the value at position
    ``ceil(q * n)``, without interpolation.
    """
    number, freq = col("number"), col("copies")
    counts = materialize(
        filter_numeric_results(results)
        .groupBy(*by, "number")
        .agg(count("*").alias("copies"))
    )
    group_stats = counts.groupBy(*by).agg(
        F.sum(freq).alias("n"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        least(
            greatest(F.sum(number * freq) / F.sum(freq), F.min(number)), F.max(number)
        ).alias("mean_value"),
    )
    ranked = with_running_total(counts, "last_position", freq, ["number"], by)
    sum_of_squares = F.sum(freq * F.pow(number - col("mean_value"), 2))
    quantiles = [
        F.min(when(col("last_position") >= col("n") * quantile, number)).alias(name)
        for name, quantile in QUANTILES.items()
    ]
    return (
        lookup_join(ranked, group_stats, by)
        .groupBy(*group_stats.columns)
        .agg(
            sqrt(try_divide(sum_of_squares, col("n") - 1)).alias("stddev_value"),
            *quantiles
        )
    )


def approximate_quantiles(
    results: DataFrame, by: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate ``QUANTILES`` per group with mergeable sketches, accurate to within ``rank_error * n`` ranks."""
    estimates = percentile_approx(
        "number", [float(q) for q in QUANTILES.values()], round(1 / rank_error)
    )
    return (
        filter_numeric_results(results)
        .groupBy(*by)
        .agg(count("*").alias("n"), estimates.alias("estimates"))
        .select(
            *by,
            "n",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            )
        )
    )


def with_reference_range(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner-join numeric results to the catalog, adding ``number``, ``catalog_name``, ``ref_low`` and ``ref_high``."""
    ranges = catalog.select(
        col("test_code").alias("test_code_ordered"),
        col("test_name").alias("catalog_name"),
        "ref_low",
        "ref_high",
    )
    return lookup_join(filter_numeric_results(results), ranges, ["test_code_ordered"])


def classify_by_reference_range(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a ``level`` of low, high or normal to numeric results with a known test code. Null bounds are ignored."""
    number = col("number")
    level = (
        when(number < col("ref_low"), "low")
        .when(number > col("ref_high"), "high")
        .otherwise(NORMAL)
    )
    return with_reference_range(results, catalog).withColumn("level", level)


def filter_abnormal_results(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows outside their test's reference range, and add an ``abnormality`` label such as ``Sodium=low``."""
    abnormal = classify_by_reference_range(results, catalog).filter(
        col("level") != NORMAL
    )
    return abnormal.select(
        *results.columns, concat("catalog_name", lit("="), "level").alias("abnormality")
    )
