"""Named queries: functions of ``(spark, data_dir)`` that read tables and apply operators.

``data_dir`` is a dataset directory containing one Parquet table per table name. Queries that write output
also accept an ``output_dir``, which defaults to the cluster's shared directory. Companion ``*_sql`` modules
define the equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
