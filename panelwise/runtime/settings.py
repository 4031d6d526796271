"""Library settings. They are read from the Spark session config, so they can be set with ``--conf``."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """A Spark config key and its default value."""

    name: str
    default: int | str

    def get(self, spark: SparkSession):
        """Return the session's value, cast to the type of the default."""
        return type(self.default)(spark.conf.get(self.name, str(self.default)))


# Maximum estimated size in bytes of a broadcast table. Larger tables use a shuffle join that splits hot keys.
BROADCAST_LIMIT = Setting("spark.panelwise.broadcastLimitBytes", 64 * 1024 * 1024)

# Maximum number of basket items or edge endpoints that one task loads into memory. Larger workloads are split further.
TASK_LIMIT = Setting("spark.panelwise.taskLimitEntries", 2_000_000)

# Target number of rows that one task groups or sorts in fan-out stages. The task count scales with the row count.
TASK_ROWS = Setting("spark.panelwise.taskRows", 500_000)

# Time granularity for partitioning and compacting new stored tables: day, week, month or year.
TABLE_GRAIN = Setting("spark.panelwise.tableGrain", "month")
