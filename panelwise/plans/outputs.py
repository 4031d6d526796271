"""Output stores for the named queries, with default locations when no output directory is given."""

import hashlib

from pyspark.sql import SparkSession

from panelwise.runtime import files
from panelwise.runtime.scratch import get_application_dir, new_scratch_path
from panelwise.sources.datasets import dataset_name
from panelwise.sources.reports import ReportStore
from panelwise.sources.store import Store


def open_report_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, query: str
) -> ReportStore:
    """Open the dataset's report store. Reruns of a query in one Spark application share a default directory."""
    if output_dir is None:
        source_hash = hashlib.sha256(str(data_dir).encode()).hexdigest()[:12]
        output_dir = files.join(get_application_dir(spark), f"{query}-{source_hash}")
    return ReportStore(spark, output_dir, dataset_name(data_dir))


def open_table_store(spark: SparkSession, output_dir: str | None, query: str) -> Store:
    """Open the table store to resume from, or an empty one in a new scratch directory if ``output_dir`` is None."""
    return Store(
        spark, new_scratch_path(spark, query) if output_dir is None else output_dir
    )
