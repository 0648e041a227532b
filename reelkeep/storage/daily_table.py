"""Append-only table partitioned by day, so a batch reads and writes only the relevant days."""

from collections import Counter
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelkeep.storage.lake import Lake

DAY = "day"
MAX_FOLDERS_PER_DAY = 30


class DailyTable:
    """Table partitioned by a time column's date, with idempotent appends of numbered batches."""

    def __init__(self, lake: Lake, name: str, time_column: str) -> None:
        self.store = lake.partitioned_store(name, DAY)
        self._day = col(time_column).cast("date")

    def has_appended(self, batch_id: int) -> bool:
        """Return whether the batch has already been appended."""
        last_batch_id = self.store.current_tag("position")
        return last_batch_id is not None and batch_id <= last_batch_id

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Atomically append a batch and record its ID. Replayed batches are ignored.

        Any day that has reached the folder limit is compacted into one folder in the same commit.
        """
        if self.has_appended(batch_id):
            return
        df = df.withColumn(DAY, self._day)
        path_days = self._day_of_folders()
        counts = Counter(path_days.values())
        to_compact = [
            path
            for path, day in path_days.items()
            if counts[day] >= MAX_FOLDERS_PER_DAY
        ]
        combined_df = df.unionByName(self.store.read_folders(to_compact, df.schema))
        staged = self.store.stage(combined_df.hint("rebalance", DAY))
        folders = [*sorted(path_days.keys() - to_compact), *staged.folders]
        self.store.commit("append", folders, staged.schema, {"position": batch_id})

    def read(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``days`` without listing other partitions."""
        if days is None:
            return self.store.read().drop(DAY)
        partition_values = {day and day.isoformat() for day in days}
        folders = [
            path
            for path, day in self._day_of_folders().items()
            if day in partition_values
        ]
        return self.store.read_folders(folders, self.store.current().schema).drop(DAY)

    def days_of(self, df: DataFrame) -> list[date | None]:
        """Return the distinct partition dates in ``df``."""
        return [day for (day,) in df.select(self._day).distinct().collect()]

    def unseen(self, batch_df: DataFrame, key: str) -> DataFrame:
        """Deduplicate ``batch_df`` by ``key`` and drop keys that are already in the table.

        Rows with the same key must have the same timestamp, as only the batch's days are checked.
        """
        deduped_df = batch_df.dropDuplicates([key])
        if self.store.current() is None:
            return deduped_df
        return deduped_df.join(
            self.read(self.days_of(batch_df)).select(key), key, "anti"
        )

    def _day_of_folders(self) -> dict[str, str | None]:
        current = self.store.current()
        return (
            {path: self.store.partition_of(path) for path in current.folders}
            if current
            else {}
        )
