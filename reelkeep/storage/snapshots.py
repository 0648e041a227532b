"""Versioned Parquet snapshots with atomic commits.

Overwriting a folder deletes the old data before the new data is durable. Instead, Spark writes each
result to a new folder, and a small JSON commit log entry lists the folders visible to readers::

    <path>/data/reelkeep_write=<id>/part-*.parquet
    <path>/log/0000000007.json

A failed write is never committed, so the previous version stays current. Each entry can include
tags, which lets a job record its progress atomically with its data. A store supports one writer at
a time and any number of readers.
"""

import io
import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from reelkeep.functions.rows import column
from reelkeep.operators.measure import observe_metrics
from reelkeep.sources.tables import create_literal_df
from reelkeep.storage import files

Tags = Mapping[str, Any]

# Spark infers a partition column from this prefix, so it must not collide with a data column.
_WRITE_PREFIX = "reelkeep_write="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingVersionError(LookupError):
    """Raised when the requested version was never published or has expired."""


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but is not yet visible to readers."""

    folders: Sequence[str]
    schema: StructType
    n_rows: int


@dataclass(frozen=True)
class Version:
    """A commit log entry. Folder paths are relative to the store's data folder."""

    number: int
    operation: str
    folders: Sequence[str]
    schema: StructType
    tags: Tags


class SnapshotStore:
    """A versioned Parquet dataset."""

    partition_by: str | None = None

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = files.qualify(spark, path)
        self._retention_path = f"{self.path}/oldest_retained.json"
        self._own = files.FolderManager()
        self._latest_seen = 0

    def publish(
        self, rows: DataFrame | StagedWrite, tags: Tags | None = None
    ) -> Version:
        """Commit a new version that replaces all rows."""
        staged = rows if isinstance(rows, StagedWrite) else self.stage(rows)
        return self.commit("load", staged.folders, staged.schema, tags)

    def publish_measured(self, rows: DataFrame, **metrics: Column) -> Version:
        """Replace all rows, tagging the version with metrics computed during the write."""
        observed_df, observation = observe_metrics(rows, **metrics)
        return self.publish(self.stage(observed_df), observation.get)

    def stage(self, rows: DataFrame) -> StagedWrite:
        """Write rows to a new folder that becomes visible on a later `publish` or `commit`."""
        path = self._own.new(self.locate(_WRITE_PREFIX))
        observed_df, observation = observe_metrics(rows, n_rows=count("*"))
        observed_df.write.parquet(path, partitionBy=self.partition_by)
        folder = path.rpartition("/")[2]
        return StagedWrite(
            self._data_folders(folder), rows.schema, observation.get["n_rows"]
        )

    def commit(
        self,
        operation: str,
        folders: Sequence[str],
        schema: StructType,
        tags: Tags | None = None,
    ) -> Version:
        """Commit a new version that points readers to the given folders."""
        version_no = self._latest_number() + 1
        entry = {
            "operation": operation,
            "folders": list(folders),
            "schema": schema.jsonValue(),
            "tags": dict(tags or {}),
        }
        self._write(self._entry_path(version_no), entry)
        return self.version(version_no)

    def restore(self, version_no: int) -> Version:
        """Commit a new version with the data and tags of an earlier one. No data is copied."""
        target = self._retained(version_no)
        return self.commit("rollback", target.folders, target.schema, target.tags)

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest ``keep`` versions and delete unreferenced data.

        This includes orphans from failed or unpublished writes. Only data written by this instance
        is deleted; other unreferenced folders are returned for their owner to remove.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        if self.current() is None:
            return []
        oldest = max(self._oldest_retained(), self._latest_number() - keep + 1)
        self._write(self._retention_path, oldest)
        retained = {
            folder
            for version in self.history(since=oldest)
            for folder in version.folders
        }
        unowned_paths = []
        for path in map(self.locate, sorted(self._folders_other_than(retained))):
            if self._own.owns(path):
                self._own.delete(path)
            else:
                unowned_paths.append(path)
        return unowned_paths

    def read(self, version_no: int | None = None) -> DataFrame:
        """Read a retained version, defaulting to the current one."""
        version = self._retained(
            self._latest_number() if version_no is None else version_no
        )
        return self.read_folders(version.folders, version.schema)

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read staged rows so they can be validated before publishing."""
        return self.read_folders(staged.folders, staged.schema)

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given staged or committed folders."""
        if not folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*map(self.locate, folders)).select(
            *map(column, schema.names)
        )

    def current(self) -> Version | None:
        """Return the current version, or None if nothing has been published."""
        version_no = self._latest_number()
        return self.version(version_no) if version_no else None

    def current_tag(self, name: str) -> Any:
        """Return a tag value from the current version, or None if it is not set."""
        version = self.current()
        return version.tags.get(name) if version else None

    def history(self, since: int = 1) -> list[Version]:
        """Return all versions starting at ``since``, oldest first, including expired ones."""
        return [
            self.version(number) for number in range(since, self._latest_number() + 1)
        ]

    def version(self, version_no: int) -> Version:
        """Read the commit log entry for a version."""
        entry = self._read(self._entry_path(version_no))
        schema = StructType.fromJson(entry["schema"])
        return Version(
            version_no, entry["operation"], entry["folders"], schema, entry["tags"]
        )

    def is_retained(self, version_no: int) -> bool:
        """Return whether a version exists and has not expired."""
        return self._oldest_retained() <= version_no <= self._latest_number()

    def locate(self, folder: str) -> str:
        """Return the full path of a data folder."""
        return f"{self.path}/data/{folder}"

    def _data_folders(self, write_folder: str) -> list[str]:
        return [write_folder]

    def _folders_other_than(self, retained: set[str]) -> Iterator[str]:
        names = (entry.base_name for entry in files.list_folder(f"{self.path}/data"))
        for write_folder in (name for name in names if name.startswith(_WRITE_PREFIX)):
            data_folders = set(self._data_folders(write_folder))
            yield from (
                data_folders - retained if data_folders & retained else [write_folder]
            )

    def _retained(self, version_no: int) -> Version:
        if not self.is_retained(version_no):
            raise MissingVersionError(
                f"{self.path} has no readable version {version_no}"
            )
        return self.version(version_no)

    def _latest_number(self) -> int:
        if not self._latest_seen:
            names = (entry.base_name for entry in files.list_folder(f"{self.path}/log"))
            stems = (name.removesuffix(".json") for name in names)
            self._latest_seen = max(
                (int(stem) for stem in stems if stem.isdigit()), default=0
            )
        while files.exists(self._entry_path(self._latest_seen + 1)):
            self._latest_seen += 1
        return self._latest_seen

    def _oldest_retained(self) -> int:
        return (
            self._read(self._retention_path)
            if files.exists(self._retention_path)
            else 1
        )

    def _entry_path(self, version_no: int) -> str:
        return f"{self.path}/log/{version_no:010d}.json"

    @staticmethod
    def _read(path: str) -> Any:
        with files.open_file(path) as stream:
            return json.load(stream)

    def _write(self, path: str, payload: object) -> None:
        files.write_file(
            io.BytesIO(json.dumps(payload).encode()), path, f"{self.path}/staging"
        )


class PartitionedStore(SnapshotStore):
    """A snapshot store partitioned by one column, with support for partition-level overwrites.

    Partitions are identified by their value as a string, or None for null. Filters on the column
    use partition pruning, as with any partitioned Parquet table.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str) -> None:
        super().__init__(spark, path)
        self.partition_by = partition_by

    def replace_partitions(
        self, rows: DataFrame, drop: Collection[str | None] = ()
    ) -> Version:
        """Overwrite the partitions present in ``rows``, remove those in ``drop``, keep the rest."""
        staged = self.stage(rows)
        stale = {*drop, *map(self.partition_of, staged.folders)}
        unchanged = [
            folder for value, folder in self.partitions().items() if value not in stale
        ]
        return self.commit("replace", [*unchanged, *staged.folders], staged.schema)

    def partitions(self) -> dict[str | None, str]:
        """Map each partition value in the current version to its folder."""
        version = self.current()
        return (
            {self.partition_of(folder): folder for folder in version.folders}
            if version
            else {}
        )

    @staticmethod
    def partition_of(folder: str) -> str | None:
        """Parse the partition value from a folder path."""
        value = folder.rpartition("=")[2]
        return None if value == _NULL_PARTITION else unquote(value)

    def _data_folders(self, write_folder: str) -> list[str]:
        entries = files.list_folder(self.locate(write_folder))
        names = (entry.base_name for entry in entries if not entry.is_file)
        return sorted(f"{write_folder}/{name}" for name in names if "=" in name)
