"""Read the inbox, which has one download folder per source, as a DataFrame with one row per file.

Every row has source_name, file_name and modified_at. File content is either inline in file_bytes
or left in storage and described by file_path and file_size. The latter has no size limit because
tasks stream the content.
"""

import io
from collections.abc import Iterator
from datetime import UTC
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, max_by, struct, when

from reelkeep.operators.per_file import FileRow, for_each_file
from reelkeep.storage import files
from reelkeep.storage.scratch import materialize

_LISTING_SCHEMA = (
    "source_name string, file_name string, modified_at timestamp_ntz, "
    "file_size bigint, file_path string"
)


class StorageError(Exception):
    """Raised when a storage read fails. This does not imply that the file is corrupt."""


class _StoredFile(io.BufferedIOBase):
    """File reader that wraps read errors to distinguish them from a decompressor's `OSError`."""

    def __init__(self, uri: str) -> None:
        self._stream = files.open_file(uri)
        self.seek, self.tell, self.close = (
            self._stream.seek,
            self._stream.tell,
            self._stream.close,
        )

    def seekable(self) -> bool:
        return True

    def read(self, size: int | None = -1) -> bytes:
        remaining = max(self._stream.size() - self.tell(), 0)
        try:
            return self._stream.read(
                remaining if size in (None, -1) else min(size, remaining)
            )
        except OSError as error:
            raise StorageError(str(error)) from error


def list_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder non-recursively, returning ``name`` and ``is_file`` for each entry."""

    def iter_entries(_: FileRow) -> Iterator[FileRow]:
        for entry in files.list_folder(folder):
            yield {"name": entry.base_name, "is_file": entry.is_file}

    return for_each_file(spark.range(1), iter_entries, "name string, is_file boolean")


def list_inbox(spark: SparkSession, root: str) -> DataFrame:
    """List the top-level files of each source folder under ``root``.

    The listing runs in parallel and is materialized. A folder with no files produces one row with
    only source_name set, so that it can be reported.
    """
    root = files.qualify(spark, root)

    def list_source_files(source: FileRow) -> Iterator[FileRow]:
        folder = f"{root}/{source['source_name']}"
        entries = [entry for entry in files.list_folder(folder) if entry.is_file]
        if not entries:
            yield {}
        for entry in entries:
            yield {
                "file_name": entry.base_name,
                "modified_at": entry.mtime.astimezone(UTC).replace(tzinfo=None),
                "file_size": entry.size,
                "file_path": f"{folder}/{entry.base_name}",
            }

    sources_df = (
        list_entries(spark, root)
        .filter("NOT is_file")
        .selectExpr("name AS source_name")
    )
    inbox_df = materialize(
        for_each_file(sources_df, list_source_files, _LISTING_SCHEMA), "inbox"
    )
    if inbox_df.isEmpty():
        raise FileNotFoundError(f"{root} holds no source folders")
    return inbox_df


def open_content(file_row: FileRow) -> BinaryIO:
    """Open an inbox row's content as a binary stream inside a task."""
    if "file_bytes" in file_row:
        return io.BytesIO(file_row["file_bytes"])
    return _StoredFile(file_row["file_path"])


def file_size(inbox_df: DataFrame) -> Column:
    """Return a column with each file's size in bytes."""
    is_inline = "file_bytes" in inbox_df.columns
    return length("file_bytes").cast("bigint") if is_inline else col("file_size")


def is_top_level(suffix: str) -> Column:
    """Match files that end with ``suffix`` (case-sensitive) and are not in a subfolder."""
    return col("file_name").endswith(suffix) & ~col("file_name").contains("/")


def select_top_file_per_source(inbox_df: DataFrame, rank: Column) -> DataFrame:
    """Return each source's file with the highest non-null ``rank``, or nulls if it has none.

    The selected file names are materialized so Spark knows whether it can broadcast them, which
    avoids shuffling file content. Otherwise, the shuffle is not skewed because names are unique.
    """
    top_df = inbox_df.groupBy("source_name").agg(
        max_by("file_name", rank).alias("file_name")
    )
    selected_df = materialize(top_df, "chosen_files")
    return inbox_df.join(selected_df, selected_df.columns, "semi").unionByName(
        selected_df.filter(col("file_name").isNull()), allowMissingColumns=True
    )


def recency_rank(suffix: str) -> Column:
    """Rank top-level files ending in ``suffix`` by modification time, then name; null otherwise."""
    return when(is_top_level(suffix), struct("modified_at", "file_name"))
