"""Readers and writers: declared schemas, Parquet, JDBC, text reports and updatable tables."""
