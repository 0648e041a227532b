"""Calendar of snapshot dates.

The calendar has one entry per day regardless of catalogue size, so it is safe to collect and
broadcast.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reelkeep.sources.tables import create_literal_df


def count_snapshot_rows(snapshots: DataFrame) -> dict[date, int]:
    """Return the row count for each snapshot_date, in date order."""
    return dict(sorted(snapshots.groupBy("snapshot_date").count().collect()))


def build_snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot_date with its row count and adjacent snapshots, skipping date gaps."""
    row_counts = count_snapshot_rows(snapshots)
    days = [None, *row_counts, None]
    entries = [
        (day, row_counts[day], previous_day, row_counts.get(previous_day, 0), next_day)
        for previous_day, day, next_day in zip(days, days[1:], days[2:])
    ]
    schema = (
        "snapshot_date date, n_rows bigint, "
        "previous_date date, previous_rows bigint, next_date date"
    )
    return broadcast(create_literal_df(snapshots.sparkSession, entries, schema))
