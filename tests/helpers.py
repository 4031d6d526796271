"""Helpers for creating small DataFrames and comparing results against DuckDB or brute-force references."""

import math
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwise.sources.datasets import table_path
from panelwise.sources.reports import ReportStore
from panelwise.sources.schemas import TABLE_SCHEMAS


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Missing dict keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_baskets_df(spark, baskets, item_type="string"):
    """Create a DataFrame of baskets. A string is treated as a basket of its characters."""
    return create_df(
        spark, f"items array<{item_type}>", [(list(basket),) for basket in baskets]
    )


def create_reports(spark, reports_dir):
    """Create a report store for a dataset named ``trial``."""
    return ReportStore(spark, str(reports_dir), "trial")


def create_session(spark, conf_overrides):
    """Create a session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in conf_overrides.items():
        session.conf.set(key, str(value))
    # A new session registers itself as the default; re-wrap the original session to restore it.
    SparkSession(spark.sparkContext, spark._jsparkSession)
    return session


def plain(value):
    """Recursively convert structs and arrays to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def _row_sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def sort_rows(rows):
    return sorted(map(plain, rows), key=_row_sort_key)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(df, expected):
    """Assert that a DataFrame has exactly the expected rows, ignoring order and within floating-point tolerance."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def connect(data_dir):
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
        )
    return connection


def run_sql(data_dir, query):
    """Run a query against the dataset in DuckDB and return the column names and rows."""
    with connect(data_dir) as connection:
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, data_dir, query):
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(df, expected)


def count_subsets(baskets, min_count=1, max_size=None):
    """Count itemsets by enumerating every subset of every basket."""
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, (max_size or len(basket)) + 1)
        for subset in combinations(sorted(set(basket)), size)
    )
    return {subset: n for subset, n in counts.items() if n >= min_count}


def get_physical_plan(df, capsys):
    """Return the physical plan printed by ``explain()``."""
    df.explain()
    return capsys.readouterr().out


def measure_shuffles(df, capsys):
    """Execute a DataFrame and return the total rows and bytes shuffled."""
    df.collect()
    df.explain("formatted")
    stage_pattern = r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=(\S+) (\w+), rowCount=([\d.E+]+)"
    stages = re.findall(stage_pattern, capsys.readouterr().out)
    units = ["B", "KiB", "MiB", "GiB"]
    n_bytes = sum(float(size) * 1024 ** units.index(unit) for size, unit, _ in stages)
    return sum(float(n_rows) for _, _, n_rows in stages), n_bytes


def with_row_counter(df):
    """Return a pass-through DataFrame and an accumulator counting the rows computed, including by eager steps."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def count_stored_rows(directory):
    """Count the rows in all Parquet files under a directory, including files that are no longer referenced."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("part-*.parquet")
    )
