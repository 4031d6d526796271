"""Repartitioning and concurrent job submission for cases where Spark's defaults underutilize the cluster."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from panelwise.runtime.settings import TASK_ROWS

_MAX_CONCURRENT_JOBS = 4

Argument = TypeVar("Argument")
Outcome = TypeVar("Outcome")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count targeting ``TASK_ROWS`` rows each, but no lower than the shuffle partition count."""
    return max(get_shuffle_partitions(spark), math.ceil(n_rows / TASK_ROWS.get(spark)))


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, either round-robin or by ``keys``.

    Spark sizes tasks by input bytes, so it would process a small table with a large fan-out in a single
    task. Omit ``keys`` right after a ``groupBy``, or Spark optimizes the repartition away as redundant.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Argument], Outcome],
    arguments: Iterable[Argument],
) -> list[Outcome]:
    """Run a Spark job for each argument concurrently, inheriting the caller's job group and scratch directory."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), argument
            )
            for argument in arguments
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
