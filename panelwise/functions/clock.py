"""Wall-clock arithmetic on ``timestamp_ntz``.

``date_trunc``, ``unix_timestamp`` and Python ``datetime`` literals all apply a time zone conversion and can
shift values around daylight saving transitions. These helpers are time zone independent.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, lit, trunc


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal that can be added to a timestamp."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def truncate_to_day(timestamp_col: str) -> Column:
    """Return the date part of a timestamp."""
    return col(timestamp_col).cast("date")


def truncate_to_week(timestamp_col: str) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(truncate_to_day(timestamp_col), "week")


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp_col), "month")


def time_bucket(timestamp_col: str, duration: timedelta) -> Column:
    """Return the timestamp's bucket index. Timestamps in the same bucket are less than ``duration`` apart."""
    bucket_seconds, remainder = divmod(duration, timedelta(seconds=1))
    if bucket_seconds < 1 or remainder:
        raise ValueError(
            f"a length of time must be a positive number of whole seconds, got {duration}"
        )
    elapsed_seconds = (col(timestamp_col) - timestamp_ntz_literal(datetime.min)).cast(
        "long"
    )
    return floor(elapsed_seconds / bucket_seconds)
