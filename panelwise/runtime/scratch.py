"""Intermediate tables in the cluster's shared checkpoint directory.

A result that is read more than once, or that feeds the next iteration of a loop, is written as Parquet under
``spark.checkpoint.dir``. Unlike a cache, it survives executor loss, truncates the lineage, uses no
memory, and gives Spark accurate size statistics for planning downstream joins.
"""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from panelwise.runtime import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_temp_dir: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory deleted on process exit.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    fallback_dir = tempfile.mkdtemp(prefix="panelwise-")
    atexit.register(shutil.rmtree, fallback_dir, ignore_errors=True)
    context.setCheckpointDir(fallback_dir)
    return context.getCheckpointDir()


def get_application_dir(spark: SparkSession) -> str:
    """Return this Spark application's subdirectory of the checkpoint directory."""
    return files.join(
        get_checkpoint_dir(spark), f"panelwise-{spark.sparkContext.applicationId}"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the current scratch directory."""
    return files.join(
        _temp_dir.get() or get_application_dir(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a temporary directory that is deleted on exit.

    DataFrames created inside the block must be written or collected before it exits.
    """
    scratch_dir = new_scratch_path(spark, "temporary")
    token = _temp_dir.set(scratch_dir)
    try:
        yield
    finally:
        _temp_dir.reset(token)
        file_system, path = files.resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to a scratch table and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and return them with the values of ``aggregates``, computed in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metrics)), observation.get


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of numbers and strings. Unlike ``createDataFrame``, this starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    df = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )
    return df if rows else df.limit(0)
