"""Raw zone that stores an exact copy of each source's latest CSV under a fixed name."""

import io
import json
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from reelkeep.operators.per_file import FileRow, for_each_file
from reelkeep.sources.inbox import list_entries, open_content
from reelkeep.storage import files
from reelkeep.storage.snapshots import SnapshotStore

# Possible origins of a landed file.
FROM_ARCHIVE = "archive"
LOOSE = "loose"

_FILE_NAME = re.compile(r"titles\.((?:[\w-]|~[0-9A-F]{2})*+)\.csv", re.ASCII)
_LANDING_SCHEMA = "source_name string, file_name string, n_bytes bigint, sha256 string, raw_path string"


def stage_landing(
    staged: files.StagedFiles,
    stream: BinaryIO,
    raw_path: str,
    source_name: str,
    origin: str,
) -> files.Fingerprint:
    """Stage a source file and a sidecar with metadata its name cannot encode. Runs in a task."""
    metadata_json = json.dumps({"source_name": source_name, "raw_origin": origin})
    staged.write(io.BytesIO(metadata_json.encode()), _get_sidecar_path(raw_path))
    return staged.write(stream, raw_path)


def _get_sidecar_path(raw_path: str) -> str:
    folder, _, name = raw_path.rpartition("/")
    return f"{folder}/_notes/{name}.json"


class RawZone:
    """A flat folder of ``titles.<source>.csv`` files, which Spark reads in a single scan."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = files.qualify(spark, path)
        # Spark skips folders with a leading underscore when scanning the zone.
        self.staging = f"{self.path}/_staging"
        self.manifests = SnapshotStore(spark, f"{self.path}/_manifests")

    def path_of(self, source: Column | str) -> Column:
        """Return the path for a source's file, escaping the name to prevent path traversal."""
        return concat(lit(f"{self.path}/titles."), files.safe_name(source), lit(".csv"))

    def list_files(self, with_checksums: bool = False) -> DataFrame:
        """List the full source_name, raw_origin and raw_path of every file, including empty files.

        A file without a sidecar has no origin, and its source_name is derived from its file name.
        With ``with_checksums``, each file is also read to compute its sha256.
        """
        folder = self.path

        def describe(entry: FileRow) -> Iterator[FileRow]:
            if not (match := _FILE_NAME.fullmatch(entry["name"])):
                return
            path = f"{folder}/{match[0]}"
            metadata = {
                "source_name": unquote(match[1].replace("~", "%")),
                "raw_path": path,
            }
            if files.exists(_get_sidecar_path(path)):
                with files.open_file(_get_sidecar_path(path)) as sidecar:
                    metadata |= json.load(sidecar)
            if with_checksums:
                with files.open_file(path) as stream:
                    metadata["sha256"] = files.fingerprint(stream)["sha256"]
            yield metadata

        schema = "source_name string, raw_origin string, raw_path string, sha256 string"
        df = for_each_file(
            list_entries(self.spark, folder).filter("is_file"), describe, schema
        )
        return df if with_checksums else df.drop("sha256")

    def land(self, selected_df: DataFrame, origin: str = LOOSE) -> DataFrame:
        """Copy one inbox file per source into the zone, overwriting the source's previous file.

        Returns source_name, file_name, n_bytes, sha256 and raw_path for each row. Nothing is copied
        for rows with a null file_name.
        """
        return self.record(self.copies(selected_df, origin, _LANDING_SCHEMA))

    def copies(self, selected_df: DataFrame, origin: str, schema: str) -> DataFrame:
        """Build the lazy copy plan for `land`, passing through input columns in ``schema``."""
        staging = self.staging

        def copy_file(row: FileRow) -> Iterator[FileRow]:
            if row["file_name"] is None:
                yield {"raw_path": None}
                return
            with open_content(row) as stream, files.StagedFiles(staging) as staged:
                stats = stage_landing(
                    staged, stream, row["raw_path"], row["source_name"], origin
                )
            yield {"raw_origin": origin, **stats}

        with_paths_df = selected_df.withColumn("raw_path", self.path_of("source_name"))
        return for_each_file(with_paths_df, copy_file, schema)

    def record(self, landing_df: DataFrame) -> DataFrame:
        """Execute a file landing plan once and publish its output as the latest manifest."""
        self.manifests.publish(landing_df)
        return self.manifests.read()
