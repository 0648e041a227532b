"""Tests for WARC archives and the capture index."""

import gzip
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from reelkeep.llm.capture_index import CaptureIndex, url_key
from reelkeep.llm.jobs import archived_pages
from reelkeep.llm.warc import read_records, write_archives
from reelkeep.sources.tables import create_literal_df
from tests.llm.corpus import (
    assert_matches_sql,
    collect_sorted,
    generate_prose,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 1, 2, 12, tzinfo=UTC)


def make_urls_df(spark, *urls):
    return create_literal_df(spark, zip(urls), "url string")


def test_job_round_trips_source_table(spark, corpus_dir):
    assert_matches_sql(archived_pages(spark, corpus_dir), "archived_pages", corpus_dir)


def test_url_key_reverses_host_labels(spark):
    expected_keys = {
        "https://www.Example.com:443/a/B?q=1#top": "com,example)/a/B?q=1",
        "http://user@blog.example.com:8080": "com,example,blog:8080)/",
        "example.org?q": "org,example)/?q",
        "http://example.org/%C3%BC+%zz%20%": "org,example)/ü+%zz %",
        None: "about:blank)/",
    }
    assert (
        dict(
            make_urls_df(spark, *expected_keys).select("url", url_key("url")).collect()
        )
        == expected_keys
    )


def test_archive_is_valid_warc_and_write_is_idempotent(spark, tmp_path):
    html = "é" * 60
    rows = [(2, "http://b.example/", html), (1, "http://a.example/ x\r\n", html)]
    for _ in range(2):
        write_archives(
            create_literal_df(spark, rows, PAGE_SCHEMA).coalesce(1), str(tmp_path), NOON
        )
    (archive,) = tmp_path.iterdir()
    remaining = gzip.decompress(archive.read_bytes())
    records = {}
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (version, remaining[length : length + 4]) == ("WARC/1.1", b"\r\n\r\n")
        records[fields["WARC-Type"]], remaining = (
            fields | {"block": remaining[:length]},
            remaining[length + 4 :],
        )
    assert set(records) == {"warcinfo", "response", "revisit"}
    assert records["response"]["WARC-Target-URI"] == "http://a.example/%20x%0D%0A"
    assert records["response"]["block"].endswith(b"\r\n\r\n" + html.encode())
    assert records["revisit"]["block"].endswith(b"Content-Length: 120\r\n\r\n")
    assert records["revisit"]["WARC-Refers-To"] == records["response"]["WARC-Record-ID"]
    assert records["revisit"]["WARC-Date"] == "2025-01-02T12:00:00Z"


def test_lookups_span_blocks_part_files_and_archives(
    spark, without_broadcasts, tmp_path
):
    rows = [
        (i, f"http://s{i % 7}.example.org/{i}", generate_prose(i, 30))
        for i in range(200)
    ]
    rows += [
        (i, "http://hot.example.com/", generate_prose(0, 30)) for i in range(200, 300)
    ]
    rows += [(None, "http://odd.example.net/", generate_prose(0, 30))] * 2
    pages = with_conflicting_columns(create_literal_df(spark, rows, PAGE_SCHEMA))
    captures = write_archives(pages, str(tmp_path / "archives"), archive_bytes=4_000)
    CaptureIndex.build(captures, str(tmp_path / "index"), block_lines=4)
    index = CaptureIndex(spark, str(tmp_path / "index"))

    def fetch_records(*urls, by_prefix=False):
        return collect_sorted(
            read_records(index.lookup(make_urls_df(spark, *urls), by_prefix))
        )

    exact_matches = fetch_records(
        "https://S3.example.org/10", "http://s3.example.org/10#x", "http://a.aa", "z.zz"
    )
    assert [(row.page_id, row.payload.decode()) for row in exact_matches] == [
        (10, generate_prose(10, 30))
    ]
    duplicates = fetch_records("hot.example.com", "odd.example.net")
    assert [(row.page_id, row.refers_to) for row in duplicates] == [
        *((i, 0) for i in range(200, 300)),
        *[(None, None)] * 2,
    ]
    prefix_matches = fetch_records("http://s3.example.org/", by_prefix=True)
    assert [row.page_id for row in prefix_matches] == list(range(3, 200, 7))


def test_fetch_resolves_revisit_to_response_payload(spark, tmp_path):
    edge_case_urls = [None, "http://Ü.example/a b+%", "http://plain.example/%41"]
    rows = [(i, url, generate_prose(i)) for i, url in enumerate(edge_case_urls)]
    rows += [(10 + i, "http://copy.example/", generate_prose(i)) for i in range(4)]
    captures = write_archives(
        create_literal_df(spark, rows, PAGE_SCHEMA), str(tmp_path / "archives")
    )
    index = CaptureIndex.build(captures, str(tmp_path / "index"))
    fetched_df = index.fetch(make_urls_df(spark, "copy.example"))
    assert [
        (row.refers_to, row.payload.decode()) for row in collect_sorted(fetched_df)
    ] == [(i if i < 3 else None, generate_prose(i)) for i in range(4)]


def test_reading_corrupt_record_raises_crc_error(spark, tmp_path):
    captures = write_archives(
        create_literal_df(spark, [(1, "u", generate_prose(0))], PAGE_SCHEMA),
        str(tmp_path),
    )
    (archive,) = tmp_path.iterdir()
    # Deliberately corrupt the checksum in the record's gzip trailer.
    archive.write_bytes(archive.read_bytes()[:-8] + bytes(8))
    with pytest.raises(PythonException, match="CRC"):
        read_records(captures).collect()
