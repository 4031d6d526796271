"""Spark session setup for the CLI. Library functions work with any session."""

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for skewed joins and fast planning. Master and sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_DEFAULT_SETTINGS | (settings or {}))
        .getOrCreate()
    )
