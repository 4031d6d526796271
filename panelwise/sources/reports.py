"""Dataset reports, stored as directories of tab-separated UTF-8 text or Parquet and overwritten on rerun.

Text reports have no header, quoting or escaping. Numbers are written at full precision, and parsing is
anchored on the fixed trailing fields, so any item name without a line feed round-trips unchanged.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    regexp_extract,
    when,
)

from panelwise.functions.sets import format_set
from panelwise.runtime import files
from panelwise.sources.datasets import check_dataset_name

# Rule line format: [antecedent], the arrow, [consequent], then these measures.
RULE_ARROW = "==>"
RULE_MEASURES = ("support", "confidence", "lift", "conviction")

_SET_FIELD = (r"\[.*\]", "string")
_MEASURE_FIELD = (r"[^\t]+", "double")
_COUNT_FIELD = ("[0-9]+", "bigint")

_log = logging.getLogger(__name__)


def _wrap_in_brackets(text: Column) -> Column:
    return concat(lit("["), text, lit("]"))


class ReportStore:
    """Reads and writes a dataset's reports, each in its own directory ``<output_dir>/<report>_<dataset>``.

    Writing a report overwrites that directory and leaves the rest of ``output_dir`` untouched.
    """

    def __init__(self, spark: SparkSession, output_dir: str, dataset: str):
        if not output_dir:
            raise ValueError("an output folder is required")
        self.spark = spark
        self.output_dir = output_dir
        self.dataset = check_dataset_name(dataset)

    def path(self, report: str) -> str:
        """Return the report's directory."""
        return files.join(self.output_dir, f"{report}_{self.dataset}")

    def write_table(
        self, report: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(self.path(report), partitionBy=partition_by)
        _log.info("wrote %s", self.path(report))
        return self.spark.read.schema(df.schema).parquet(self.path(report))

    def read_table(self, report: str) -> DataFrame:
        """Read a report written by ``write_table``."""
        return self.spark.read.parquet(self.path(report))

    def write_itemsets(self, itemsets: DataFrame) -> None:
        """Write one line per itemset: ``[a::b]`` and its support."""
        self._write_lines(
            "itemsets", itemsets, _wrap_in_brackets(format_set("items")), col("support")
        )

    def read_itemsets(self) -> DataFrame:
        """Read the itemset report as ``itemset`` (including brackets) and ``support`` columns."""
        return self._read_lines("itemsets", itemset=_SET_FIELD, support=_MEASURE_FIELD)

    def write_rules(self, rules: DataFrame) -> None:
        """Write one line per rule: ``[a::b]``, ``==>``, ``[c]`` and the four measures."""
        antecedent = _wrap_in_brackets(format_set("antecedent"))
        consequent = _wrap_in_brackets(col("consequent").cast("string"))
        self._write_lines(
            "rules",
            rules,
            antecedent,
            lit(RULE_ARROW),
            consequent,
            *map(col, RULE_MEASURES),
        )

    def read_rules(self) -> DataFrame:
        """Read the rule report with one column per field. The antecedent and consequent keep their brackets."""
        measures = dict.fromkeys(RULE_MEASURES, _MEASURE_FIELD)
        return self._read_lines(
            "rules",
            antecedent=_SET_FIELD,
            arrow=(RULE_ARROW, "string"),
            consequent=_SET_FIELD,
            **measures,
        )

    def write_histogram(self, report: str, histogram: DataFrame) -> DataFrame:
        """Write one line of non-negative integers per row and return a DataFrame that reads the written files."""
        self._write_lines(report, histogram, *map(col, histogram.columns))
        return self._read_lines(
            report, **dict.fromkeys(histogram.columns, _COUNT_FIELD)
        )

    def _write_lines(self, report: str, df: DataFrame, *fields: Column) -> None:
        line = concat_ws("\t", *(field.cast("string") for field in fields))
        df.select(line).write.mode("overwrite").text(self.path(report), lineSep="\n")
        _log.info("wrote %s", self.path(report))

    def _read_lines(self, report: str, **fields: tuple[str, str]) -> DataFrame:
        """Parse lines using each field's regex and data type. A malformed line fails the query."""
        pattern = (
            r"(?s)\A"
            + r"\t".join(f"({field_pattern})" for field_pattern, _ in fields.values())
            + r"\z"
        )
        error_message = concat(lit(f"malformed line in the {report} report: "), "value")
        line = when(col("value").rlike(pattern), col("value")).otherwise(
            raise_error(error_message)
        )
        columns = [
            regexp_extract(line, pattern, group).cast(data_type).alias(name)
            for group, (name, (_, data_type)) in enumerate(fields.items(), start=1)
        ]
        return self.spark.read.text(self.path(report), lineSep="\n").select(*columns)
