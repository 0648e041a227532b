"""Tests for indexing and reading existing WARC archives. All records are synthetic."""

import base64
import gzip
import hashlib
import random
from itertools import accumulate

import pytest

from reelkeep.llm.capture_index import CaptureIndex
from reelkeep.llm.member_files import scan_members
from reelkeep.llm.warc import list_captures, read_records, write_archives
from reelkeep.sources.tables import create_literal_df, read_table
from tests.llm.corpus import collect_sorted, with_conflicting_columns

PAGE = b"<p>caf\xe9</p>\r\n\r\nWARC/1.0\r\n"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nserver:caf\xe9\r\nX-Empty:\r\nX-Folded: a\r\n b\r\n\r\n"
)
SHA1 = hashlib.sha1(PAGE).digest()


def record(
    record_type,
    url,
    block,
    digest=None,
    content_type="application/http;msgtype=response",
):
    header_lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"warc-target-uri:\r\n <{url}>",
        f"Content-Type: {content_type}",
        f"Content-Length:{len(block)}",
        *([f"WARC-Payload-Digest: {digest}"] if digest else []),
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def sha256(payload):
    return hashlib.sha256(payload).hexdigest()


def write_archive_input(spark, path, content):
    path.write_bytes(content)
    return with_conflicting_columns(
        create_literal_df(spark, zip([path.as_uri()] * 2 + [None]), "file string")
    )


def test_scans_members_of_any_size_with_bounded_buffering(tmp_path):
    rng = random.Random(0)
    bodies = [
        b"",
        bytes(5_000_000),
        *map(rng.randbytes, [1, *range(65_490, 65_540), 300_000]),
    ]
    members = [gzip.compress(b"head;" + body) for body in bodies]
    (path := tmp_path / "members.gz").write_bytes(b"".join(members))
    scanned = list(scan_members(path.as_uri(), until=b";"))
    offsets = accumulate(map(len, members), initial=0)
    assert [member[:3] for member in scanned] == [
        (offset, len(member), 5 + len(body))
        for offset, member, body in zip(offsets, members, bodies)
    ]
    assert all(
        m.opening.startswith(b"head;") and len(m.opening) < 140_000 for m in scanned
    )


def test_listed_captures_match_written_locations(spark, odd_corpus, tmp_path):
    written_df = write_archives(
        read_table(spark, odd_corpus, "pages"), str(tmp_path), archive_pages=3
    )
    assert (
        max(row["count"] for row in written_df.groupBy("file").count().collect()) == 3
    )
    assert collect_sorted(list_captures(written_df).drop("url")) == collect_sorted(
        written_df.drop("url")
    )
    assert list_captures(written_df.filter("false")).isEmpty()


def test_indexes_and_fetches_third_party_archive(spark, tmp_path):
    url = "http://a.example/page"
    records = [
        record(
            "warcinfo", "", b"software: other", content_type="application/warc-fields"
        ),
        record("request", url, b"GET /page HTTP/1.1\r\n\r\n"),
        record(
            "response", url, HTTP_HEAD + PAGE, f"sha1:{base64.b32encode(SHA1).decode()}"
        ),
        record("revisit", url, b"", f"SHA-1:{SHA1.hex()}"),
        record(
            "response", "ftp://a.example/raw", b"1\r\n\r\n2", content_type="text/plain"
        ),
        record("response", "http://b.example/", HTTP_HEAD),
    ]
    archives_df = write_archive_input(
        spark, tmp_path / "a.warc.gz", b"".join(map(gzip.compress, records))
    )
    index = CaptureIndex.build(list_captures(archives_df), str(tmp_path / "index"))
    fetched_df = index.fetch(
        create_literal_df(spark, [("a.example",)], "url string"), by_prefix=True
    )
    columns = ["url", "record_type", "payload", "payload_digest"]
    assert sorted(map(tuple, fetched_df.select(columns).collect())) == [
        ("ftp://a.example/raw", "response", b"1\r\n\r\n2", sha256(b"1\r\n\r\n2")),
        (url, "response", PAGE, sha256(PAGE)),
        (url, "revisit", PAGE, None),
    ]


@pytest.mark.parametrize(
    "fault", ["is cut short", "is damaged", "is not one record", "payload at"]
)
def test_corrupt_archive_raises_instead_of_dropping_records(spark, tmp_path, fault):
    # These archives are corrupted on purpose.
    valid_record = record(
        "response", "http://a.example/", HTTP_HEAD + PAGE, f"sha1:{SHA1.hex()}"
    )
    content = {
        "is cut short": gzip.compress(valid_record) + gzip.compress(valid_record)[:-3],
        "is damaged": gzip.compress(valid_record)[:-8] + bytes(8),
        "is not one record": gzip.compress(valid_record * 2),
        "payload at": gzip.compress(valid_record.replace(b"<p>", b"<b>")),
    }[fault]
    with pytest.raises(Exception, match=fault):
        read_records(
            list_captures(write_archive_input(spark, tmp_path / "a.warc.gz", content))
        ).collect()
