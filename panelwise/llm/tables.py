"""Helpers for reading corpus tables, preparing operator inputs and resolving folder paths."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from panelwise.runtime import files
from panelwise.sources.datasets import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that tasks can always decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``, pruning other columns to avoid extra reads and name collisions."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text("text").alias("text")
    )


def resolve_folder_uri(spark: SparkSession, folder: str, create: bool = False) -> str:
    """Return a folder's fully qualified URI, so that Spark and ``pyarrow.fs`` in tasks resolve the same location."""
    file_system, path = files.resolve_hadoop_path(spark, folder)
    if create:
        file_system.mkdirs(path)
    return file_system.makeQualified(path).toUri().toASCIIString()
