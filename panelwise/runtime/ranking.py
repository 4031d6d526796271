"""Ranks and running totals that avoid moving a whole table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, spark_partition_id

from panelwise.runtime.joins import equi_join
from panelwise.runtime.scratch import materialize


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= k)


def with_running_total(
    df: DataFrame,
    name: str,
    amount: Column,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including rows tied with the current row.

    The rows are range-partitioned, and each partition offsets its local running total by the totals of the
    preceding partitions. The partitioned rows are materialized because resampling would change the range boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )
    totals = partitioned.groupBy(*by, "_slice").agg(F.sum(amount).alias("_total"))
    if by:
        offset = F.sum("_total").over(Window.partitionBy(*by).orderBy("_slice")) - col(
            "_total"
        )
        partitioned = equi_join(
            partitioned,
            totals.select(*by, "_slice", offset.alias("_before")),
            [*by, "_slice"],
        )
    else:
        totals_by_id = dict(totals.collect())
        offsets = accumulate(
            (totals_by_id.get(i, 0) for i in range(max(totals_by_id, default=0))),
            initial=0,
        )
        partitioned = partitioned.withColumn(
            "_before", get(lit(list(offsets)), "_slice")
        )
    local_running_total = F.sum(amount).over(
        Window.partitionBy(*by, "_slice").orderBy(*order_by)
    )
    return partitioned.withColumn(name, col("_before") + local_running_total).drop(
        "_slice", "_before"
    )


def with_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global, 1-based row number as ``position``. The ordering must have no ties."""
    return with_running_total(df, "position", lit(1), order_by)
