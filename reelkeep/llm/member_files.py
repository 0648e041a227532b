"""Files made of separate gzip members, which tasks write as streams and read by byte range."""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkeep.storage.files import open_file, resolve

Record = dict[str, Any]

_RECORDS_PER_BATCH = 256
_COMPRESSION_LEVEL = 3
_CHUNK_BYTES = 1 << 16


class GzipMember(NamedTuple):
    """A member's byte range in its file, and the ``size`` and ``opening`` of its content."""

    offset: int
    length: int
    size: int
    opening: bytes


def map_records(
    rows: DataFrame, work: Callable[[Iterator[Record]], Iterator[Record]], schema: str
) -> DataFrame:
    """Stream each partition through ``work``, with few rows held as Python objects at a time."""
    declared = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(declared)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = work(
            record
            for batch in batches
            for at in range(0, len(batch), _RECORDS_PER_BATCH)
            for record in batch.slice(at, _RECORDS_PER_BATCH).to_pylist()
        )
        while some := list(islice(results, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(some, arrow_schema)

    return rows.mapInArrow(run, declared)


class GzipMemberWriter:
    """Writes under a hidden name. On success the file moves to ``uri``, named for its content."""

    def __init__(self, folder: str, suffix: str) -> None:
        self._folder, self._suffix = folder, suffix
        self._system, path = resolve(folder)
        self._system.create_dir(path)
        self._partial = f"{path}/.{uuid.uuid4().hex}.open"
        self._sink = self._system.open_output_stream(
            self._partial, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0
        self.uri: str | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, failure: type[BaseException] | None, *_: object) -> None:
        self._sink.close()
        if failure:
            self._system.delete_file(self._partial)
        else:
            self.uri = f"{self._folder}/{self._digest.hexdigest()[:32]}{self._suffix}"
            self._system.move(self._partial, resolve(self.uri)[1])

    def append(self, content: bytes) -> tuple[int, int]:
        """Add a member, and return its offset and length in the file."""
        member = gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)
        self._sink.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)


def read_members(places: Iterable[Record]) -> Iterator[tuple[Record, bytes]]:
    """Each place (``file``, ``offset``, ``length``) with the content of the member there.

    Sorted places open each file once and read each member once.
    """
    for uri, in_file in groupby(places, itemgetter("file")):
        with open_file(uri) as source:
            for (offset, length), same in groupby(
                in_file, itemgetter("offset", "length")
            ):
                content = gzip.decompress(source.read_at(length, offset))
                for place in same:
                    yield place, content


def scan_members(uri: str, until: bytes) -> Iterator[GzipMember]:
    """Stream through a file's members, holding no more of each than it takes to reach ``until``."""
    with open_file(uri) as source:
        offset, pending = 0, b""
        while pending := pending or source.read(_CHUNK_BYTES):
            inflater, size, opening = zlib.decompressobj(16 + zlib.MAX_WBITS), 0, b""
            while not inflater.eof:
                pending = pending or source.read(_CHUNK_BYTES)
                try:
                    content = inflater.decompress(pending, _CHUNK_BYTES)
                except zlib.error as error:
                    raise ValueError(
                        f"the member at byte {offset} of {uri} is damaged"
                    ) from error
                if not (pending or content or inflater.eof):
                    raise ValueError(
                        f"the member at byte {offset} of {uri} is cut short"
                    )
                size += len(content)
                if until not in opening:
                    opening += content
                pending = (
                    inflater.unused_data if inflater.eof else inflater.unconsumed_tail
                )
            end = source.tell() - len(pending)
            yield GzipMember(offset, end - offset, size, opening)
            offset = end
