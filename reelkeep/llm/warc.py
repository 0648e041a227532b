"""Write web pages to WARC 1.1 archives, and read individual records by byte range.

Each record is a separate gzip member, so it can be read without the rest of its archive. A page
whose payload duplicates an earlier page's is stored as a headers-only revisit record. WARC 1.0 and
1.1 archives written by crawlers in this layout can also be listed and read.

Tasks stream archives directly to shared storage. Files are content-addressed and become visible
only when complete, so a retried task cannot change the bytes that a finished task has reported.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, octet_length, sha2, struct, unhex

from reelkeep.llm.expressions import text_or_empty
from reelkeep.llm.member_files import (
    GzipMemberWriter,
    Record,
    map_records,
    read_members,
    scan_members,
)
from reelkeep.operators.skew import lookup_join, spread
from reelkeep.storage.files import qualify
from reelkeep.storage.scratch import Scratch, materialize

NO_URL = "about:blank"

# Constants defined by the WARC 1.1 format.
_WARC_VERSION = "WARC/1.1"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

# Hex digest length for each algorithm that crawlers use.
_DIGEST_HEX_LENGTHS = {"md5": 32, "sha1": 40, "sha256": 64, "sha512": 128}

_READ_SPAN_BYTES = 1 << 20
_CAPTURE_SCHEMA = "page_id long, url string, file string, offset long, length long"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    archive_pages: int = 200_000,
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in ``folder`` and return their locations.

    The result has each page's ``page_id`` and ``url`` with the ``file``, ``offset`` and ``length``
    of its record. Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest
    ``page_id`` gets the response record and the others get revisit records. The writer rolls over
    to a new archive after ``archive_bytes`` or ``archive_pages``. The page limit bounds the number
    of record locations that a task buffers until the archive's file name is known.

    Null html becomes an empty payload, and a null URL is archived as ``about:blank``. Duplicate
    rows each get a record, and a row with a null ``page_id`` is always a response. Other columns
    are ignored, and empty input writes no files.
    """
    spark = pages.sparkSession
    payload = text_or_empty("html").cast("binary")
    payloads_df = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    ).withColumn("digest", unhex(sha2("payload", 256)))
    write_partition = partial(
        _write_records,
        folder=qualify(spark, folder),
        date=(captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        archive_bytes=archive_bytes,
        archive_pages=archive_pages,
    )
    with Scratch(spark, "warc") as scratch:
        eligible_df = payloads_df.filter(octet_length("payload") >= min_revisit_bytes)
        digests_df = scratch.save(
            eligible_df.drop("payload").filter(col("page_id").isNotNull())
        )
        originals_df = (
            digests_df.groupBy("digest")
            .agg(
                F.min(struct("page_id", "url")).alias("original"),
                count("*").alias("copies"),
            )
            .filter("copies > 1")
        )
        revisits_df = scratch.save(
            lookup_join(digests_df.drop("url"), originals_df, ["digest"])
            .filter("page_id != original.page_id")
            .select("page_id", "digest", "original")
            .distinct()
        )
        records_df = payloads_df.join(revisits_df, ["page_id", "digest"], "left")
        return scratch.keep(map_records(records_df, write_partition, _CAPTURE_SCHEMA))


def list_captures(archives: DataFrame) -> DataFrame:
    """Index the archives whose URIs are in ``file``, with the same schema as `write_archives`.

    Each archive is streamed once by one task. Only response and revisit records are listed, and
    those from other writers have no ``page_id``. File URIs are deduplicated and nulls are ignored.
    An archive that is corrupt, truncated or not compressed per record fails the job.
    """
    files_df = spread(archives.select("file").dropna().distinct(), "file")
    return materialize(
        map_records(files_df, _scan_archives, _CAPTURE_SCHEMA), "captures"
    )


def read_records(captures: DataFrame) -> DataFrame:
    """Read the records at the given ``file``, ``offset`` and ``length``, with one range read each.

    Each record has a ``page_id``, ``url``, ``record_type`` and ``payload``. A revisit has no
    payload but references its response in ``refers_to`` and ``refers_to_url``. ``payload_bytes``
    and the SHA-256 ``payload_digest`` describe the full payload in both cases, and are null when
    another writer's revisit omits them. ``stated_digest`` is the digest from the record header, as
    ``algorithm:hex``. Payloads are returned as stored, without decoding HTTP encodings. A corrupt
    record fails the job.
    """
    locations_df = captures.select("file", "offset", "length")
    partitioned_df = spread(
        locations_df, "file", expr(f"offset div {_READ_SPAN_BYTES}")
    )
    return map_records(
        partitioned_df.sortWithinPartitions("file", "offset"),
        _read_records,
        "page_id long, url string, record_type string, payload binary, payload_bytes long,"
        " payload_digest string, refers_to long, refers_to_url string, stated_digest string",
    )


def _build_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    """Split ``content`` into its header fields, keyed by lowercase name, and its body."""
    header, _, body = content.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _build_record(fields: dict[str, object], block: bytes) -> bytes:
    return (
        _build_header(_WARC_VERSION, fields | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _target(url: str | None) -> str:
    return quote(url or NO_URL, safe=_URI_PUNCTUATION)


def _build_record_id(page: Record, digest: bytes, date: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest.hex()} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_warcinfo_record(first_page: Record, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _build_record_id(first_page, b"warcinfo", date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: reelkeep\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: Record, date: str) -> bytes:
    original = page["original"]
    digest = page["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page["url"]),
        "WARC-Payload-Digest": f"sha256:{base64.b32encode(digest).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _build_header("HTTP/1.1 200 OK", http_headers)
    if not original:
        return _build_record(fields, block + page["payload"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _build_record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _target(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_record(fields | revisit_fields, block)


def _write_records(
    pages: Iterator[Record],
    folder: str,
    date: str,
    archive_bytes: int,
    archive_pages: int,
) -> Iterator[Record]:
    page = next(pages, None)
    while page:
        locations = []
        with GzipMemberWriter(folder, ".warc.gz") as archive:
            archive.append(_build_warcinfo_record(page, date))
            while page:
                offset, length = archive.append(_build_page_record(page, date))
                locations.append((page["page_id"], page["url"], offset, length))
                page = next(pages, None)
                if archive.size >= archive_bytes or len(locations) >= archive_pages:
                    break
        for location in locations:
            yield dict(
                zip(("page_id", "url", "offset", "length"), location), file=archive.uri
            )


def _scan_archives(archives: Iterable[Record]) -> Iterator[Record]:
    for archive in archives:
        for member in scan_members(archive["file"], until=_BLANK_LINE):
            fields, body = _split_header(member.opening)
            record_end = (
                len(member.opening)
                - len(body)
                + (_parse_int_field(fields, "content-length") or 0)
            )
            if "warc-type" not in fields or not 0 <= member.size - record_end <= len(
                _BLANK_LINE
            ):
                raise ValueError(
                    f"the member at byte {member.offset} of {archive['file']} is not one record"
                )
            if fields["warc-type"] in ("response", "revisit"):
                yield archive | {
                    "page_id": _parse_int_field(fields, "page-id"),
                    "url": _parse_url_field(fields, "warc-target-uri"),
                    "offset": member.offset,
                    "length": member.length,
                }


def _read_records(places: Iterable[Record]) -> Iterator[Record]:
    for location, content in read_members(places):
        fields, body = _split_header(content)
        block = body[: int(fields["content-length"])]
        is_http = fields.get("content-type", "").startswith("application/http")
        http_headers, payload = _split_header(block) if is_http else ({}, block)
        algorithm, digest = _parse_payload_digest(fields)
        record = {
            "page_id": _parse_int_field(fields, "page-id"),
            "url": _parse_url_field(fields, "warc-target-uri"),
            "record_type": fields["warc-type"],
            "stated_digest": digest and f"{algorithm}:{digest}",
        }
        if record["record_type"] == "revisit":
            yield record | {
                "payload_bytes": _parse_int_field(http_headers, "content-length"),
                "payload_digest": digest if algorithm == "sha256" else None,
                "refers_to": _parse_int_field(fields, "refers-to-page-id"),
                "refers_to_url": _parse_url_field(fields, "warc-refers-to-target-uri")
                or record["url"],
            }
            continue
        actual_digests = {
            name: hashlib.new(name, payload).hexdigest()
            for name in {algorithm, "sha256"}
        }
        # Crawlers disagree on whether the digest of a chunked payload covers the chunk headers.
        if (
            digest not in (None, actual_digests[algorithm])
            and "transfer-encoding" not in http_headers
        ):
            raise ValueError(
                f"the payload at byte {location['offset']} of {location['file']} is damaged"
            )
        yield record | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": actual_digests["sha256"],
        }


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    text = fields.get(name, "")
    return int(text) if text.removeprefix("-").isdecimal() else None


def _parse_url_field(fields: dict[str, str], name: str) -> str | None:
    """Parse a URI field, stripping the angle brackets that WARC 1.0 allows."""
    return fields.get(name, "").strip("<>") or None


def _parse_payload_digest(fields: dict[str, str]) -> tuple[str, str | None]:
    """Return the payload digest's algorithm and hex value (None if missing or unsupported)."""
    label, _, value = fields.get("warc-payload-digest", "").partition(":")
    algorithm = label.lower().replace("-", "")
    value = value.rstrip("=")
    if algorithm not in _DIGEST_HEX_LENGTHS:
        return "sha256", None
    if len(value) == _DIGEST_HEX_LENGTHS[algorithm]:
        return algorithm, value.lower()
    return (
        algorithm,
        base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
    )
