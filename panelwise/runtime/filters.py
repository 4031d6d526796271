"""Filters that control predicate pushdown: applied in the scan, or after an expensive column is computed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the predicate is pushed down to the scan."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns, evaluating each column only once.

    With a plain ``where``, Spark inlines a column's full expression wherever the condition references it.
    It does not inline into generators, so this uses ``explode`` to emit each row zero or one times.
    """
    return df.withColumn("_kept", explode(when(condition, lit([True])))).drop("_kept")
