"""Dataset readers. A dataset is a directory with one Parquet table per declared table name."""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

from panelwise.runtime import files
from panelwise.sources.schemas import TABLE_SCHEMAS, validate_schema


def check_dataset_name(dataset: str) -> str:
    """Validate that the dataset name is safe to use in a directory name, and return it."""
    if not isinstance(dataset, str) or not re.fullmatch(r"\w[\w.-]*", dataset):
        raise ValueError(
            f"a dataset name is made of letters, digits, '_', '.' and '-', got {dataset!r}"
        )
    return dataset


def dataset_name(data_dir: str) -> str:
    """Derive the dataset name used for reports from its directory name, replacing unsafe characters."""
    dir_name = posixpath.basename(str(data_dir).rstrip("/"))
    return check_dataset_name(re.sub(r"^\W|[^\w.-]", "_", dir_name))


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a dataset table, which may be a single file or a directory."""
    if not data_dir:
        raise ValueError("a dataset folder is required")
    return files.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table with its declared schema, after validating the files against that schema."""
    path = table_path(data_dir, table)
    schema = TABLE_SCHEMAS[table]
    validate_schema(spark.read.parquet(path).schema, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's laboratory results, one row per reported test result."""
    return read_table(spark, data_dir, "lab_results")
