"""Helpers for reading tables as streams and writing streams to stored tables."""

import math
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from panelwise.runtime import files
from panelwise.runtime.scratch import temporary_scratch
from panelwise.sources.datasets import read_table, table_path
from panelwise.sources.schemas import TABLE_SCHEMAS
from panelwise.sources.store import Store

_MAX_FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a folder as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(
    store: Store,
    data_dir: str,
    table_name: str,
    columns: Collection[str] | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Replay some or all columns of a dataset table in about ``n_batches`` micro-batches, to backfill a store.

    A stream cannot split a file across batches, so a table with too few files is first copied once into the
    store as smaller files, preserving its rows and their order. A very large table takes more batches.
    """
    spark = store.spark
    schema = StructType(
        [
            field
            for field in TABLE_SCHEMAS[table_name]
            if columns is None or field.name in columns
        ]
    )
    df = read_table(spark, data_dir, table_name).select(*schema.names)
    folder, n_files = table_path(data_dir, table_name), len(df.inputFiles())
    if n_files < max(n_batches, 2):
        folder = files.join(store.folder, "replay", table_name)
        if not files.exists(spark, files.join(folder, "_SUCCESS")):
            rows_per_file = math.ceil(df.count() / n_batches)
            df.write.mode("overwrite").option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(folder)
        n_files = sum(
            name.endswith(".parquet") for name in files.list_names(spark, folder)
        )
    return read_parquet_stream(
        spark,
        folder,
        schema,
        min(max(1, round(n_files / n_batches)), _MAX_FILES_PER_BATCH),
    )


def for_each_batch(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its ID, and checkpoints to the store.

    After a restart, Spark retries the unfinished batch with the same ID. ``process_batch`` must use that
    ID as the version of its table writes to get exactly-once semantics.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(store.spark):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", store.checkpoint(stream_name)
    )
    return writer.foreachBatch(run_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
