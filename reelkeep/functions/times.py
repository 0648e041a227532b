"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, typeof, unix_micros, when


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive `datetime` to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(20, 6)").cast("double")


def descending_time_key(time_col: Column) -> Column:
    """Return a numeric key that orders dates or timestamps latest first when sorted ascending."""
    wall_clock_interval = time_col.cast("timestamp_ntz") - timestamp_literal(
        datetime(1970, 1, 1)
    )
    # Wall-clock time would misorder time-zone-aware timestamps during the repeated DST hour.
    epoch_micros = when(
        typeof(time_col) == "timestamp", unix_micros(time_col.cast("timestamp"))
    )
    return -epoch_micros.otherwise(
        (wall_clock_interval.cast("decimal(20, 6)") * 1_000_000).cast("bigint")
    )
