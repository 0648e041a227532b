"""Merge-on-read table that ingests small batches without a full rewrite for each."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelkeep.storage.snapshots import SnapshotStore, Tags, Version

MAX_PENDING_FOLDERS = 30

# Retain enough versions for a slow reader to finish before its version is deleted.
_RETAINED_VERSIONS = 100


class MergeTable:
    """Stores batches as deltas and merges them with the base data at read time.

    The base is rewritten only when the deltas exceed its row count; until then, they are
    periodically compacted into one folder. ``combine`` must accept its own output and give the same
    result regardless of batching, such as a sum or keeping the latest row per key.
    """

    def __init__(
        self, store: SnapshotStore, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.store = store
        self._combine = combine

    @property
    def position(self) -> int | str | None:
        """The position of the last merged batch."""
        return self.store.current_tag("position")

    def exists(self) -> bool:
        """Return whether the table has been seeded or has merged a batch."""
        return self.store.current() is not None

    def has_merged(self, position: int | str) -> bool:
        """Return whether the batch at ``position`` has already been merged."""
        last_position = self.position
        return last_position is not None and position <= last_position

    def seed(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` if it does not exist."""
        if not self.exists():
            self._replace(df, {})

    def merge(
        self, batch_df: DataFrame, position: int | str, tags: Tags | None = None
    ) -> None:
        """Atomically merge a batch and record its position. Replayed batches are ignored."""
        if self.has_merged(position):
            return
        tags = {**(tags or {}), "position": position}
        current = self.store.current()
        if current is None:
            self._replace(self._combine(batch_df), tags)
        elif current.tags["pending_rows"] > current.tags["base_rows"]:
            self._replace(self._combine(self.store.read().unionByName(batch_df)), tags)
        else:
            self._append(current, batch_df, tags)
        if current and current.number % _RETAINED_VERSIONS == 0:
            self.store.expire(keep=_RETAINED_VERSIONS)

    def read(self) -> DataFrame:
        """Read the table with all deltas applied."""
        return self._combine(self.store.read())

    def _append(self, current: Version, batch_df: DataFrame, tags: Tags) -> None:
        base, *deltas = current.folders
        pending_rows = current.tags["pending_rows"]
        if len(deltas) >= MAX_PENDING_FOLDERS:
            batch_df = self.store.read_folders(deltas, current.schema).unionByName(
                batch_df
            )
            deltas, pending_rows = [], 0
        staged = self.store.stage(self._combine(batch_df))
        row_counts = {
            "base_rows": current.tags["base_rows"],
            "pending_rows": pending_rows + staged.n_rows,
        }
        folders = [base, *deltas, *staged.folders]
        self.store.commit("append", folders, current.schema, {**tags, **row_counts})

    def _replace(self, df: DataFrame, tags: Tags) -> None:
        staged = self.store.stage(df)
        row_counts = {"base_rows": staged.n_rows, "pending_rows": 0}
        self.store.publish(staged, {**tags, **row_counts})


def create_append_only_table(store: SnapshotStore) -> MergeTable:
    """Create a table that appends each batch exactly once, without combining rows."""
    return MergeTable(store, combine=lambda df: df)
