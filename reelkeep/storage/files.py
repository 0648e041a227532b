"""File-level access to shared storage, usable on both the driver and executors."""

import hashlib
import os
import re
import uuid
from typing import BinaryIO, Self, TypedDict

from pyarrow import fs
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    replace,
    sha2,
    url_decode,
    url_encode,
    when,
)

CHUNK_BYTES = 1 << 20

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_MAX_NAME_LENGTH = 220

_connections: dict[str, tuple[fs.FileSystem, str]] = {}


class Fingerprint(TypedDict):
    """Size and checksum of a file's content."""

    n_bytes: int
    sha256: str


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def qualify(spark: SparkSession, path: str, known_shared: bool = False) -> str:
    """Qualify a path with Spark's default filesystem so it resolves identically on every node.

    On a cluster, a path without a scheme that would resolve to each node's local disk is rejected
    unless ``known_shared`` is set. Prefix the path with ``file:`` to mark it as a shared mount.
    """
    if _URI.fullmatch(path):
        return path.rstrip("/")
    default_fs = spark.sql("SET fs.defaultFS").collect()[0].value
    if default_fs.startswith("file:"):
        if not known_shared and not is_local(spark):
            raise ValueError(f"{path!r} would be local to each machine; give a URI")
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"{path!r} must be an absolute path or a URI")
    return default_fs.rstrip("/") + path.rstrip("/")


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified URI to a filesystem and a path within it."""
    parts = _URI.fullmatch(uri)
    if parts is None:
        raise ValueError(f"{uri!r} has no scheme")
    if parts["scheme"] == "file":
        return fs.LocalFileSystem(), parts["path"]
    base_uri = f"{_ARROW_SCHEMES.get(parts['scheme'], parts['scheme'])}://{parts['host'] or ''}"
    if base_uri not in _connections:
        _connections[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _connections[base_uri]
    return filesystem, root.rstrip("/") + parts["path"]


def safe_name(name: Column | str) -> Column:
    """Encode a string as one path segment of letters, digits, ``_``, ``-`` and ``~XX`` escapes.

    A result too long for a file name is truncated and given a hash suffix to keep it unique.
    """
    escaped = url_encode(name)
    for char, replacement in (("+", "%20"), ("*", "%2A"), (".", "%2E"), ("%", "~")):
        escaped = replace(escaped, lit(char), lit(replacement))
    prefix = regexp_extract(escaped, "(?:[^~]|~..){0,40}", 0)
    truncated = concat(prefix, lit("-"), sha2(name, 256))
    return when(length(escaped) > _MAX_NAME_LENGTH, truncated).otherwise(escaped)


def original_name(segment: Column) -> Column:
    """Decode a segment produced by `safe_name`. Truncated names cannot be fully recovered."""
    return url_decode(replace(segment, lit("~"), lit("%")))


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at ``uri``."""
    filesystem, path = resolve(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_folder(uri: str) -> list[fs.FileInfo]:
    """List a folder non-recursively, returning an empty list if it does not exist."""
    filesystem, path = resolve(uri)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def open_file(uri: str) -> BinaryIO:
    """Open a file for reading and seeking."""
    filesystem, path = resolve(uri)
    return filesystem.open_input_file(path)


def fingerprint(stream: BinaryIO, copy_to: BinaryIO | None = None) -> Fingerprint:
    """Consume a stream in chunks to compute its size and SHA-256, optionally copying it."""
    digest, n_bytes = hashlib.sha256(), 0
    while chunk := stream.read(CHUNK_BYTES):
        digest.update(chunk)
        n_bytes += len(chunk)
        if copy_to is not None:
            copy_to.write(chunk)
    return {"n_bytes": n_bytes, "sha256": digest.hexdigest()}


class StagedFiles:
    """Context manager that writes temp files to ``staging`` and moves them into place on success.

    Readers see either the previous file or the complete new one. Temp files are deleted on failure,
    so tasks can be retried safely.
    """

    def __init__(self, staging: str) -> None:
        self._system, self._folder = resolve(staging)
        self._moves: list[tuple[str, str]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        n_moved = 0
        try:
            for temp_path, target_path in () if exc_type else self._moves:
                self._system.create_dir(target_path.rpartition("/")[0])
                self._system.move(temp_path, target_path)
                n_moved += 1
        finally:
            for temp_path, _ in self._moves[n_moved:]:
                self._system.delete_file(temp_path)

    def write(self, stream: BinaryIO, uri: str) -> Fingerprint:
        """Stage a stream to be committed to ``uri``. Files are committed in staging order."""
        temp_path = f"{self._folder}/{uuid.uuid4().hex}.partial"
        self._system.create_dir(self._folder)
        with self._system.open_output_stream(temp_path, compression=None) as sink:
            self._moves.append((temp_path, resolve(uri)[1]))
            return fingerprint(stream, copy_to=sink)


def write_file(stream: BinaryIO, uri: str, staging: str) -> Fingerprint:
    """Write a single file using `StagedFiles`."""
    with StagedFiles(staging) as staged:
        return staged.write(stream, uri)


class FolderManager:
    """Allocates unique folder paths and handles all folder deletion in the library.

    It only deletes paths that it allocated, so a bad argument or log entry cannot remove data that
    predates the current run or belongs to another writer.
    """

    def __init__(self) -> None:
        self._made: set[str] = set()

    def new(self, prefix: str) -> str:
        """Allocate a unique path starting with ``prefix``."""
        folder = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(folder)
        return folder

    def owns(self, uri: str) -> bool:
        """Return whether ``uri`` is a folder allocated by this manager or a direct child of one."""
        parent, _, name = uri.rpartition("/")
        return uri in self._made or (
            parent in self._made and name not in ("", ".", "..")
        )

    def delete(self, uri: str) -> None:
        """Recursively delete a folder owned by this manager."""
        if not self.owns(uri):
            raise PermissionError(f"{uri} was not made by this run")
        if exists(uri):
            filesystem, path = resolve(uri)
            filesystem.delete_dir(path)
        self._made.discard(uri)
