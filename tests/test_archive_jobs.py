"""Test the archive ingestion jobs against plain Python reference implementations."""

from datetime import datetime, timedelta
from unittest.mock import patch
from zipfile import ZipFile

import pytest

from reelkeep.plans.deliveries.backfill import backfill_archive_history
from reelkeep.plans.deliveries.discover import (
    detect_unchanged_deliveries,
    compute_freshness,
    source_freshness,
)
from reelkeep.plans.deliveries.ingest import (
    extract_all_archives,
    ingest_newest_archive,
    land_raw_with_fallback,
)
from reelkeep.plans.deliveries.refresh import refresh_catalogues, refresh_run_report
from reelkeep.schemas import INBOX_SCHEMA
from reelkeep.sources.archives import unpack_all, unpack_csv
from reelkeep.streaming.deliveries import stream_land_archives
from tests import brute_force as slow
from tests.support import (
    MONDAY,
    assert_rows_equal,
    make_dataframe,
    make_inbox_file,
    to_local_path,
    collect_sorted_rows,
    read_table_records,
    make_zip,
)


def read_files_by_source(data_dir):
    return slow.group_files_by_source(read_table_records(data_dir, "inbox_files"))


def get_valid_archives(files):
    return [
        (file, *csv)
        for file in slow.filter_archives(files)
        if (csv := slow.extract_csv(file))
    ]


def get_latest_delivery(files):
    """Return (status, archive name, member name, content) for a source's latest archive."""
    archives = slow.filter_archives(files)
    if not archives:
        return "no_archive", None, None, None
    latest = archives[-1]
    if csv := slow.extract_csv(latest):
        return "landed", latest["file_name"], *csv
    is_valid = slow.unzip(latest)[0] == "extracted"
    return "no_csv" if is_valid else "bad_archive", latest["file_name"], None, None


def test_ingest_lands_latest_csv_from_latest_archive_unchanged(spark, data_dir):
    deliveries = {
        source: get_latest_delivery(files)
        for source, files in read_files_by_source(data_dir).items()
    }
    result = ingest_newest_archive(spark, data_dir)
    assert_rows_equal(
        result.drop("raw_path"),
        [
            (
                source,
                *metadata,
                *((None, None) if content is None else slow.digest(content)),
            )
            for source, (*metadata, content) in deliveries.items()
        ],
    )
    for row in result.collect():
        landed_bytes = row.raw_path and to_local_path(row.raw_path).read_bytes()
        assert landed_bytes == deliveries[row.source_name][-1]


def test_refresh_loads_curated_rows_from_every_valid_source(spark, data_dir):
    expected = []
    for source, files in read_files_by_source(data_dir).items():
        content = get_latest_delivery(files)[-1] or b""
        expected += [(source, *row) for row in slow.curate_text(content.decode())[0]]
    assert_rows_equal(refresh_catalogues(spark, data_dir), expected)


def test_refresh_reports_every_source(spark, data_dir):
    expected = []
    for source, files in read_files_by_source(data_dir).items():
        status, *_, content = get_latest_delivery(files)
        dedup_key, counts = None, (None, None, None)
        if status == "landed":
            dedup_key = slow.choose_dedup_key(slow.parse_csv(content.decode())[0])
            counts = slow.curate_text(content.decode())[1]
            status = "loaded" if dedup_key else "missing_columns"
        failed_stage = {"loaded": None, "missing_columns": "transform"}.get(
            status, "unpack"
        )
        expected.append((source, status, failed_stage, dedup_key, *counts))
    report = refresh_run_report(spark, data_dir)
    detail_columns = "archive_name", "member_name", "raw_origin", "missing_columns"
    assert_rows_equal(report.drop(*detail_columns), expected)


def test_extracts_all_members_of_valid_archives(spark, data_dir):
    expected = []
    for file in slow.filter_archives(read_table_records(data_dir, "inbox_files")):
        status, members = slow.unzip(file)
        metadata = (file["source_name"], file["file_name"], status)
        if status != "extracted":
            expected.append((*metadata, None, None, None, None))
        for member, content in members:
            modified_at = datetime(*member.date_time)
            expected.append(
                (*metadata, member.filename, modified_at, *slow.digest(content))
            )
    assert_rows_equal(extract_all_archives(spark, data_dir), expected)


def test_missing_requested_file_falls_back_to_default(spark, data_dir):
    expected = []
    for source, files in read_files_by_source(data_dir).items():
        contents = {file["file_name"]: file["file_bytes"] for file in files}
        candidates = [
            (source, status, name, *slow.digest(contents[name]))
            for status, name in (
                ("requested", "export.csv"),
                ("fallback", "titles.csv"),
            )
            if name in contents
        ]
        expected.append(
            candidates[0] if candidates else (source, "missing", None, None, None)
        )
    assert_rows_equal(land_raw_with_fallback(spark, data_dir), expected)


def test_detects_unchanged_deliveries_by_csv_content_only(spark, data_dir):
    expected = []
    for source, files in read_files_by_source(data_dir).items():
        previous_name = previous_content = None
        for file, _, content in get_valid_archives(files):
            name = file["file_name"]
            sha256 = slow.digest(content)[1]
            expected.append(
                (source, name, sha256, previous_name, content == previous_content)
            )
            previous_name, previous_content = name, content
    assert_rows_equal(detect_unchanged_deliveries(spark, data_dir), expected)


def test_freshness_counts_archives_per_source(spark, data_dir):
    expected = []
    for source, files in read_files_by_source(data_dir).items():
        archives = slow.filter_archives(files)
        valid_archives = get_valid_archives(files)
        last_valid_at = valid_archives[-1][0]["modified_at"] if valid_archives else None
        expected.append((source, len(archives), len(valid_archives), last_valid_at, 0))
    assert_rows_equal(
        source_freshness(spark, data_dir).drop("status", "days_behind"), expected
    )


def test_freshness_is_relative_to_as_of_time(spark):
    # Synthetic inputs: a valid archive and bytes that are not a ZIP file.
    valid_zip = make_zip(("t.csv", "x"))
    invalid_zip = b"broken"
    files = [
        make_inbox_file("daily", "1.zip", valid_zip, day=10),
        make_inbox_file("on the limit", "1.zip", valid_zip, day=8),
        make_inbox_file("stopped", "1.zip", valid_zip, day=7),
        make_inbox_file("unusable", "1.zip", valid_zip, day=4),
        make_inbox_file("unusable", "2.zip", invalid_zip, day=10),
        make_inbox_file("without archives", "t.csv", b"", day=10),
        make_inbox_file("wrong clock", "1.zip", valid_zip, day=1),
        make_inbox_file("wrong clock", "2.zip", valid_zip, day=400),
    ]
    inbox_df = make_dataframe(spark, files, INBOX_SCHEMA)
    freshness_df = compute_freshness(inbox_df, MONDAY + timedelta(days=10, hours=12))
    assert collect_sorted_rows(
        freshness_df, "source_name", "status", "days_behind", "n_future"
    ) == [
        ("daily", "healthy", 0, 0),
        ("on the limit", "healthy", 2, 0),
        ("stopped", "silent", 3, 0),
        ("unusable", "failing", 6, 0),
        ("without archives", "silent", None, 0),
        ("wrong clock", "silent", 9, 1),
    ]
    after_outage_df = compute_freshness(inbox_df, MONDAY + timedelta(days=13))
    assert set(collect_sorted_rows(after_outage_df, "status")) == {("silent",)}


def run_unpack(folder, unpack, content):
    file = {"source_name": "north", "archive_name": "t.zip", "file_bytes": content}
    file |= {"folder": f"file:{folder}", "_target": f"file:{folder}/titles.csv"}
    return {row["status"] for row in unpack(file, f"file:{folder}/staging")}


@pytest.mark.parametrize("unpack", [unpack_csv, unpack_all])
def test_each_member_is_unpacked_once(unpack, tmp_path):
    content = make_zip(("a.csv", "a"), ("b.csv", "b"), ("c.txt", "c"))
    with patch.object(
        ZipFile, "open", autospec=True, side_effect=ZipFile.open
    ) as mock_open:
        assert run_unpack(tmp_path, unpack, content) <= {"usable", "extracted"}
    opened_names = [call.args[1].filename for call in mock_open.call_args_list]
    assert sorted(opened_names) == ["a.csv", "b.csv", "c.txt"]


@pytest.mark.parametrize("unpack", [unpack_csv, unpack_all])
@pytest.mark.parametrize("last_name", ["z.csv", "z.txt", "../z.txt"])
def test_bad_checksum_in_last_member_leaves_no_files(unpack, last_name, tmp_path):
    valid_zip = make_zip(("a.csv", "first"), (last_name, "intact"), compressed=False)
    # Corrupt the last member so that its checksum fails.
    assert run_unpack(tmp_path, unpack, valid_zip.replace(b"intact", b"broken")) == {
        "damaged"
    }
    assert not any(path.is_file() for path in tmp_path.rglob("*"))


def test_backfill_reports_counts_for_every_valid_archive(spark, data_dir):
    expected = [
        (
            source,
            file["file_name"],
            file["modified_at"].date(),
            *slow.curate_text(content.decode())[1],
        )
        for source, files in read_files_by_source(data_dir).items()
        for file, _, content in get_valid_archives(files)
    ]
    assert_rows_equal(backfill_archive_history(spark, data_dir), expected)


def test_stream_final_state_matches_latest_valid_archive(spark, data_dir):
    expected = []
    for source, files in read_files_by_source(data_dir).items():
        if valid_archives := get_valid_archives(files):
            file, member, content = valid_archives[-1]
            metadata = (
                file["file_name"],
                file["modified_at"],
                member,
                *slow.digest(content),
            )
            expected.append((source, *metadata, len(valid_archives)))
    assert_rows_equal(stream_land_archives(spark, data_dir), expected)
