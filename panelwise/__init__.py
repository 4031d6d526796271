"""Profile medical laboratory results and mine ordering patterns with Apache Spark."""

__version__ = "0.1.0"
