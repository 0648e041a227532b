"""Unpack the ZIP archives of an inbox on the executors, streaming each member exactly once."""

import lzma
import struct
import zipfile
import zlib
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, sha2

from reelkeep.operators.per_file import FileRow, for_each_file
from reelkeep.sources.inbox import open_content
from reelkeep.storage import files
from reelkeep.storage.raw_zone import FROM_ARCHIVE, RawZone, stage_landing

# Archive status values.
USABLE = "usable"
NO_ARCHIVE = "no_archive"
DAMAGED = "damaged"
UNSAFE = "unsafe"
NO_CSV = "no_csv"
EXTRACTED = "extracted"

_CSV_SCHEMA = (
    "source_name string, archive_name string, modified_at timestamp_ntz, status string, "
    "member_name string, n_bytes bigint, sha256 string, raw_path string"
)
_MEMBER_SCHEMA = (
    "source_name string, archive_name string, status string, member_name string, "
    "member_time timestamp_ntz, n_bytes bigint, sha256 string, member_path string"
)

# Raised by zipfile and its decompressors for truncated, corrupt, encrypted or non-ZIP input.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_MAX_SEGMENT_BYTES = 255
_MAX_PATH_BYTES = 700


class _ArchiveRejectedError(Exception):
    """Raised when an archive is rejected. The message is its status."""


@contextmanager
def _translate_read_errors() -> Iterator[None]:
    try:
        yield
    except _ARCHIVE_READ_ERRORS as error:
        raise _ArchiveRejectedError(DAMAGED) from error


class _MemberStream:
    """A member stream that maps read errors to `DAMAGED` without masking destination errors."""

    def __init__(self, archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> None:
        with _translate_read_errors():
            self._stream = archive.open(member)

    def read(self, size: int) -> bytes:
        with _translate_read_errors():
            return self._stream.read(size)

    def verify(self) -> None:
        while self.read(files.CHUNK_BYTES):
            pass


@contextmanager
def _open_safe_archive(file: FileRow) -> Iterator[zipfile.ZipFile]:
    """Open an archive, rejecting path traversal. `DAMAGED` takes precedence over `UNSAFE`."""
    if file["archive_name"] is None:
        raise _ArchiveRejectedError(NO_ARCHIVE)
    with open_content(file) as content:
        with _translate_read_errors():
            archive = zipfile.ZipFile(content)
        if any(
            name.startswith("/") or ".." in name.split("/")
            for name in archive.namelist()
        ):
            _verify_other_members(archive, ())
            raise _ArchiveRejectedError(UNSAFE)
        yield archive


def _verify_other_members(
    archive: zipfile.ZipFile, excluded: Collection[zipfile.ZipInfo | None]
) -> None:
    """Verify member checksums, skipping ``excluded`` members, which are verified when read."""
    for member in archive.infolist():
        if member not in excluded:
            _MemberStream(archive, member).verify()


def _find_newest_csv(archive: zipfile.ZipFile) -> zipfile.ZipInfo | None:
    candidates = (
        member
        for member in archive.infolist()
        if member.filename.endswith(".csv") and "/" not in member.filename
    )
    return max(
        candidates, key=lambda member: (member.date_time, member.filename), default=None
    )


def _parse_member_timestamp(member: zipfile.ZipInfo) -> datetime | None:
    try:
        return datetime(*member.date_time)
    except ValueError:
        return None


def _build_member_paths(names: Sequence[str]) -> list[str]:
    """Build a unique relative path for each member.

    Member names can be duplicated, used for both a file and a folder, or exceed storage length
    limits. Such members are stored by their position instead of failing the job.
    """
    paths = [PurePosixPath(name) for name in names]
    path_counts = Counter(paths) + Counter(
        {parent for path in paths for parent in path.parents}
    )

    def is_storable(path: PurePosixPath) -> bool:
        sizes = [len(part.encode()) for part in path.parts]
        within_limits = (
            0 < len(sizes) + sum(sizes) <= _MAX_PATH_BYTES
            and max(sizes) <= _MAX_SEGMENT_BYTES
        )
        return within_limits and path_counts[path] == 1

    return [
        f"members/{path}" if is_storable(path) else f"numbered/{position}"
        for position, path in enumerate(paths)
    ]


def _with_archive_name(archives: DataFrame) -> DataFrame:
    return archives.withColumnRenamed("file_name", "archive_name")


def unpack_csv(file: FileRow, staging: str | None = None) -> Iterator[FileRow]:
    """Yield the newest CSV's metadata, extracting it to the row's ``_target`` if ``staging`` is set."""
    try:
        with _open_safe_archive(file) as archive:
            member = _find_newest_csv(archive)
            _verify_other_members(archive, [member])
            if member is None:
                raise _ArchiveRejectedError(NO_CSV)
            csv_stream = _MemberStream(archive, member)
            target = file.get("_target")
            if staging is None:
                metadata = files.fingerprint(csv_stream)
            else:
                with files.StagedFiles(staging) as staged:
                    source = file["source_name"]
                    metadata = stage_landing(
                        staged, csv_stream, target, source, FROM_ARCHIVE
                    )
        yield {
            "status": USABLE,
            "member_name": member.filename,
            "raw_path": target,
            **metadata,
        }
    except _ArchiveRejectedError as error:
        yield {"status": str(error)}


def unpack_all(file: FileRow, staging: str) -> Iterator[FileRow]:
    """Stage all files of an archive, and move them to its ``folder`` once all are verified."""
    try:
        with _open_safe_archive(file) as archive, files.StagedFiles(staging) as staged:
            members = [member for member in archive.infolist() if not member.is_dir()]
            _verify_other_members(archive, set(members))
            paths = _build_member_paths([member.filename for member in members])
            extracted = [
                {
                    "status": EXTRACTED,
                    "member_name": member.filename,
                    "member_time": _parse_member_timestamp(member),
                    "member_path": f"{file['folder']}/{path}",
                    **staged.write(
                        _MemberStream(archive, member), f"{file['folder']}/{path}"
                    ),
                }
                for member, path in zip(members, paths, strict=True)
            ]
        yield from extracted
    except _ArchiveRejectedError as error:
        yield {"status": str(error)}


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Return each archive's status and, if `USABLE`, its newest CSV's name, size and digest."""
    return for_each_file(_with_archive_name(archives), unpack_csv, _CSV_SCHEMA).drop(
        "raw_path"
    )


def land_archives(
    archives: DataFrame, zone: RawZone, one_per_source: bool = True
) -> DataFrame:
    """Like `inspect_archives`, but also extract each newest CSV to a raw_path in the raw zone.

    There is one path per source, or one per archive if ``one_per_source`` is false. Files are
    written lazily, when the result is evaluated.
    """
    delivery_id = sha2(
        concat_ws("/", "source_name", "archive_name", "modified_at"), 256
    )
    target = zone.path_of("source_name" if one_per_source else delivery_id)
    with_target = _with_archive_name(archives).withColumn("_target", target)
    return for_each_file(
        with_target, partial(unpack_csv, staging=zone.staging), _CSV_SCHEMA
    )


def extract_members(archives: DataFrame, staging: str) -> DataFrame:
    """Extract each archive's files to the row's ``folder`` and return one row per member.

    A damaged or unsafe archive produces a single row with that status and no output files. Files
    are written lazily, when the result is evaluated.
    """
    return for_each_file(
        _with_archive_name(archives),
        partial(unpack_all, staging=staging),
        _MEMBER_SCHEMA,
    )
