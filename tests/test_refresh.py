"""Integration tests for the refresh on a real filesystem, including reruns and interruptions."""

import os
import zipfile
from datetime import date
from unittest.mock import Mock, patch

import pytest
from pyspark.sql.functions import col

from reelkeep.cli import EXIT_PARTIAL_FAILURE, main
from reelkeep.operators.conform import SchemaMismatchError
from reelkeep.plans.curation.titles import curate_csv
from reelkeep.plans.deliveries.backfill import backfill
from reelkeep.plans.deliveries.discover import summarize_inbox
from reelkeep.plans.deliveries.ingest import extract_archives, land_loose_files
from reelkeep.plans.deliveries.load import load_folder
from reelkeep.plans.deliveries.refresh import refresh
from reelkeep.plans.deliveries.resume import STAGES, ResumableRefresh
from reelkeep.plans.deliveries.transform import (
    harmonise_raw_files,
    land_csv_texts,
    transform,
)
from reelkeep.schemas import INBOX_SCHEMA, RAW_SCHEMA, WAREHOUSE_SCHEMA
from reelkeep.session import temporary_settings
from reelkeep.sources import csv_files
from reelkeep.sources.inbox import StorageError, list_inbox, open_content
from reelkeep.sources.tables import create_literal_df, read_table
from reelkeep.storage.files import open_file
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    make_inbox_file,
    to_local_path,
    published_title,
    raw_title,
    collect_sorted_rows,
    make_zip,
)

# Synthetic bytes that simulate an interrupted download.
TRUNCATED_ARCHIVE = b"PK\x03\x04"


def make_titles_zip(*titles):
    lines = (f"s{index},{title},2020\n" for index, title in enumerate(titles))
    return make_zip(("titles.csv", "show_id,title,release_year\n" + "".join(lines)))


def make_inbox_df(spark, *files):
    return make_dataframe(
        spark, [make_inbox_file(*file) for file in files], INBOX_SCHEMA
    )


def collect_statuses(report_df):
    return collect_sorted_rows(report_df, "source_name", "status", "failed_stage")


def list_files(folder):
    return sorted(path for path in to_local_path(folder).rglob("*") if path.is_file())


def test_second_refresh_overwrites_only_successful_sources(spark, lake):
    initial_files = [
        ("north", "1.zip", make_titles_zip("A", "B")),
        ("south", "1.zip", make_titles_zip("C")),
    ]
    refresh(make_inbox_df(spark, *initial_files), lake)
    new_files = [
        ("north", "2.zip", make_titles_zip("D"), 1),
        ("south", "2.zip", TRUNCATED_ARCHIVE, 1),
    ]
    report_df = refresh(make_inbox_df(spark, *initial_files, *new_files), lake)
    assert collect_statuses(report_df) == [
        ("north", "loaded", None),
        ("south", "bad_archive", "unpack"),
    ]
    for zone_df in (lake.processed.read(), spark.table(lake.table_name)):
        assert collect_sorted_rows(zone_df, "source_name", "title", "archive_name") == [
            ("north", "D", "2.zip"),
            ("south", "C", "1.zip"),
        ]
    assert collect_sorted_rows(lake.raw.list_files(), "source_name") == [
        ("north",),
        ("south",),
    ]
    assert list_files(lake.raw.staging) == []


def test_cli_refreshes_from_download_folders(spark, lake, tmp_path):
    downloads = {
        "north/z.zip": (make_titles_zip("Old"), 1),
        "north/a.zip": (make_titles_zip("New"), 2),
        "north/deeper/later.zip": (make_titles_zip("Hidden"), 3),
        "south/good.zip": (make_titles_zip("Stale"), 1),
        "south/empty.zip": (b"", 2),
        "west/cut.zip": (make_titles_zip("Cut")[:-5], 1),
    }
    inbox_dir = tmp_path / "inbox"
    (inbox_dir / "east").mkdir(parents=True)
    for name, (content, mtime) in downloads.items():
        (inbox_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox_dir / name).write_bytes(content)
        os.utime(inbox_dir / name, (mtime, mtime))
    exit_code = main(["refresh", str(inbox_dir), lake.root, "--table", lake.table_name])
    assert exit_code == EXIT_PARTIAL_FAILURE
    assert collect_sorted_rows(spark.table(lake.table_name), "title") == [("New",)]
    assert dict(
        collect_sorted_rows(
            lake.store("reports/refresh").read(), "source_name", "status"
        )
    ) == {
        "north": "loaded",
        "east": "no_archive",
        "south": "bad_archive",
        "west": "bad_archive",
    }
    assert main(["backfill", str(inbox_dir), lake.root]) == 0
    history_df = lake.partitioned_store("history", "delivered_on").read()
    assert collect_sorted_rows(history_df, "title") == [("New",), ("Old",), ("Stale",)]
    summary_df = summarize_inbox(list_inbox(spark, str(inbox_dir)), [".zip"])
    assert collect_sorted_rows(summary_df, "n_files") == [(0,), (1,), (2,), (2,)]


def test_cli_runs_stages_individually(spark, lake, tmp_path, capsys):
    csv_path = tmp_path / "titles.csv"
    csv_path.write_text("type,title,cast,year\nMovie,A,Bo,2020\nMovie, a,Cy,2020\n")
    rename_args = ["--rename", "year=release_year"]
    for _ in range(2):
        assert main(["curate", str(csv_path), lake.processed.path, *rename_args]) == 0
    old_folder, new_folder = capsys.readouterr().out.split()
    assert main(["load", new_folder, lake.root, "--table", lake.table_name]) == 0
    assert collect_sorted_rows(
        spark.table(lake.table_name), "show_type", "cast_list"
    ) == [("Movie", "Bo")]
    assert main(["expire", lake.processed.path, "--keep", "1"]) == 0
    assert capsys.readouterr().out.split() == [old_folder]


def test_refresh_applies_custom_column_mapping(spark, lake):
    archive = make_zip(("titles.csv", "type,title,release_year\nMovie,A,2020\n"))
    refresh(
        make_inbox_df(spark, ("north", "1.zip", archive)),
        lake,
        renames={"type": "show_type"},
    )
    assert collect_sorted_rows(spark.table(lake.table_name), "show_type", "title") == [
        ("Movie", "A")
    ]


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "curate_titles\n" in capsys.readouterr().out
    assert (
        main(
            ["run", "curation_stage_counts", odd_dir, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_inbox_without_sources_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_inbox(spark, str(tmp_path))


def test_storage_failure_is_not_reported_as_corrupt_archive(tmp_path):
    (tmp_path / "t.zip").write_bytes(make_titles_zip("A"))
    failing_file = Mock(
        wraps=open_file(f"file:{tmp_path}/t.zip"), **{"read.side_effect": OSError}
    )
    with patch(
        "reelkeep.storage.files.open_file", return_value=failing_file
    ), pytest.raises(StorageError):
        zipfile.ZipFile(open_content({"file_path": "anywhere"}))


def test_transform_returns_same_rows_above_broadcast_limit(
    spark, lake, odd_dir, monkeypatch
):
    land_csv_texts(read_table(spark, odd_dir, "raw_csv_files"), lake.raw)
    expected = collect_sorted_rows(transform(lake)), collect_sorted_rows(
        lake.processed.read()
    )
    monkeypatch.setattr(csv_files, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(csv_files, "BYTES_PER_SLICE", 10_000)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "7000"}):
        assert (
            collect_sorted_rows(transform(lake)),
            collect_sorted_rows(lake.processed.read()),
        ) == expected


def test_bare_carriage_return_does_not_end_record(spark, lake):
    refresh(
        make_inbox_df(spark, ("north", "1.zip", make_titles_zip("A\rB", '"C\rD"'))),
        lake,
    )
    assert collect_sorted_rows(spark.table(lake.table_name), "title") == [
        ("A\rB",),
        ("C\rD",),
    ]


def test_csv_round_trip_preserves_values(spark, lake):
    values = [
        " padded ",
        " ",
        "\t",
        'a, "b"',
        '"',
        "back\\",
        '\\"',
        "#1",
        "two\nlines",
        None,
    ]
    df = create_literal_df(spark, zip(values, reversed(values)), "a string, b string")
    csv_files.write_csv(df, lake.path("csv"))
    round_trip_df = csv_files.read_csv(
        spark, lake.path("csv"), df.schema, multiline=True
    )
    assert collect_sorted_rows(round_trip_df) == collect_sorted_rows(df)


def test_extraction_writes_exactly_the_reported_members(spark, lake, odd_dir, tmp_path):
    members_df = extract_archives(
        read_table(spark, odd_dir, "inbox_files"), lake.path("out")
    )
    extracted = members_df.filter(col("status") == "extracted").collect()
    files_on_disk = [(path, path.stat().st_size) for path in list_files(str(tmp_path))]
    assert files_on_disk == sorted(
        (to_local_path(row.member_path), row.n_bytes) for row in extracted
    )
    assert all(
        path.is_relative_to(to_local_path(lake.path("out")))
        for path, _ in files_on_disk
    )


def test_landing_again_overwrites_loose_file(spark, lake):
    for name, content in (("default.csv", b"a long first file"), ("wanted.csv", b"")):
        inbox_df = make_inbox_df(
            spark, ("north", name, content), ("south", "other.csv", b"x")
        )
        land_loose_files(inbox_df, lake.raw, "wanted.csv", "default.csv")
        landed_paths = to_local_path(lake.raw.path).glob("[!_]*")
        assert [path.read_bytes() for path in landed_paths] == [content]
        assert list_files(lake.raw.staging) == []


def test_backfill_is_idempotent_and_reports_skipped_archives(spark, lake):
    valid_archives = [
        ("n", "1.zip", make_titles_zip("A")),
        ("n", "2.zip", make_titles_zip("B"), 1),
    ]
    for _ in range(2):
        backfill(
            make_inbox_df(spark, *valid_archives, ("n", "3.zip", TRUNCATED_ARCHIVE)),
            lake,
        )
    history_store = lake.partitioned_store("history", "delivered_on")
    assert set(history_store.partitions()) == {"2025-10-06", "2025-10-07"}
    assert collect_sorted_rows(
        history_store.read(), "archive_name", "delivered_on", "title"
    ) == [
        ("1.zip", date(2025, 10, 6), "A"),
        ("2.zip", date(2025, 10, 7), "B"),
    ]
    assert_rows_equal(
        lake.store("reports/skipped_archives").read(), [("n", "3.zip", "damaged")]
    )


def test_load_folder_ignores_non_parquet_files(spark, lake):
    titles_df = make_dataframe(
        spark, [published_title("s1"), published_title("s2")], WAREHOUSE_SCHEMA
    )
    titles_df.write.parquet(lake.path("export"))
    to_local_path(lake.path("export/notes.txt")).write_text("not Parquet")
    table = lake.warehouse(WAREHOUSE_SCHEMA)
    for _ in range(2):
        load_folder(table, lake.path("export"))
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(titles_df)


def test_resume_completes_load_that_was_committed_but_not_served(spark, lake):
    table = lake.warehouse(WAREHOUSE_SCHEMA)
    titles_df = make_dataframe(spark, [raw_title()], RAW_SCHEMA)
    job = ResumableRefresh(lake.store("landed"), lake.processed, table)
    serve_patch = patch.object(table, "serve", side_effect=InterruptedError)
    with serve_patch, pytest.raises(InterruptedError):
        job.run(titles_df, "monday")
    assert not table.exists()
    assert job.run(titles_df, "monday") == ()
    assert table.read().count() == 1


@pytest.mark.parametrize("stopped_in", range(len(STAGES)), ids=STAGES)
def test_interrupted_refresh_resumes_from_failed_stage(spark, lake, stopped_in):
    def make_job():
        table = lake.warehouse(WAREHOUSE_SCHEMA)
        return ResumableRefresh(lake.store("landed"), lake.store("processed"), table)

    def raise_interrupted(*_):
        raise InterruptedError

    make_job().run(make_dataframe(spark, [raw_title("s0")], RAW_SCHEMA), "monday")
    titles_df = make_dataframe(
        spark, [raw_title(), raw_title(), raw_title("s2", country=None)], RAW_SCHEMA
    )
    job = make_job()
    (job.raw, job.processed, job.table.store)[stopped_in].commit = raise_interrupted
    with pytest.raises(InterruptedError):
        job.run(titles_df, "tuesday")
    assert make_job().run(titles_df, "tuesday") == STAGES[stopped_in:]
    assert make_job().run(titles_df, "tuesday") == ()
    assert collect_sorted_rows(spark.table(lake.table_name), "show_id") == [("s1",)]


def test_refresh_leaves_rows_unchanged_when_all_sources_fail(spark, lake):
    refresh(
        make_inbox_df(
            spark, *((name, "1.zip", make_titles_zip(name)) for name in "abcd")
        ),
        lake,
    )
    rows_before = collect_sorted_rows(spark.table(lake.table_name))
    invalid_files = [
        ("a", "2.zip", TRUNCATED_ARCHIVE),
        ("b", "2.zip", make_zip(("titles.csv", "show_id,name\ns1,B\n"))),
        ("c", "titles.csv", b"show_id,title,release_year\n"),
    ]
    assert collect_statuses(
        refresh(make_inbox_df(spark, *invalid_files), lake, fallback="titles.csv")
    ) == [
        ("a", "bad_archive", "unpack"),
        ("b", "missing_columns", "transform"),
        ("c", "no_archive", "unpack"),
    ]
    assert len(rows_before) == 4
    assert (
        collect_sorted_rows(spark.table(lake.table_name))
        == collect_sorted_rows(lake.processed.read())
        == rows_before
    )


def test_valid_empty_delivery_clears_source_rows(spark, lake):
    for archive in (make_titles_zip("A"), make_titles_zip()):
        refresh(make_inbox_df(spark, ("north", "1.zip", archive)), lake)
    assert spark.table(lake.table_name).isEmpty()


def test_cli_resumes_without_inbox_and_applies_default_aliases(spark, lake, tmp_path):
    archive = make_zip(
        ("titles.csv", "type,title,cast,release_year\nMovie,A,Bo,2020\n")
    )
    report_df = refresh(
        make_inbox_df(spark, ("north", "1.zip", archive)), lake, through="land"
    )
    assert (
        collect_statuses(report_df) == [("north", "landed", None)]
        and lake.processed.current() is None
    )

    def get_mtimes():
        paths = list_files(lake.unpacked.path) + list_files(lake.raw.path)
        return {path: path.stat().st_mtime_ns for path in paths}

    mtimes_before = get_mtimes()
    cli_args = [
        "refresh",
        str(tmp_path / "gone"),
        lake.root,
        "--table",
        lake.table_name,
    ]
    for _ in range(2):
        assert main([*cli_args, "--resume"]) == 0
    assert main([*cli_args, "--from", "load"]) == 0
    assert collect_sorted_rows(
        spark.table(lake.table_name), "show_type", "cast_list"
    ) == [("Movie", "Bo")]
    assert get_mtimes() == mtimes_before
    assert (len(lake.processed.history()), len(lake.store("warehouse").history())) == (
        1,
        2,
    )


def test_refresh_falls_back_to_loose_files_when_nothing_was_unpacked(spark, lake):
    loose_file = ("north", "titles.csv", b"show_id,title,release_year\ns1,Loose,2020\n")
    inbox_df = make_inbox_df(
        spark, loose_file, ("south", "1.zip", make_titles_zip("A"))
    )
    report_df = refresh(inbox_df, lake, start="land", fallback="titles.csv")
    assert collect_statuses(report_df) == [
        ("north", "loaded", None),
        ("south", "no_file", "land"),
    ]
    assert collect_sorted_rows(lake.raw.list_files(), "raw_origin") == [("loose",)]
    assert collect_sorted_rows(spark.table(lake.table_name), "title") == [("Loose",)]


def make_csv_texts_df(spark, **csv_by_source):
    return create_literal_df(
        spark, csv_by_source.items(), "source_name string, csv_text string"
    )


def test_raw_zone_preserves_long_source_names(spark, lake):
    source_names = ["東京" * 20 + suffix for suffix in "ab"]
    csv_text = "show_id,title,release_year\ns1,A,2020\n"
    land_csv_texts(
        make_csv_texts_df(spark, **dict.fromkeys(source_names, csv_text)), lake.raw
    )
    to_local_path(f"{lake.raw.path}/titles.by~20hand.csv").write_text(csv_text)
    transform(lake)
    assert collect_sorted_rows(lake.processed.read(), "source_name") == list(
        zip(["by hand", *source_names])
    )


def test_aliases_map_to_standard_columns_and_extra_columns_are_preserved(spark, lake):
    lines = [
        "show_id,type,title,released,show_type,rating,stars",
        "s1,Movie,A,2020,film,12+,5",
        "s1,Movie,A,2020,film,12+, 4",
        "s2,Movie,B,2020,film,12+,",
    ]
    land_csv_texts(
        make_csv_texts_df(spark, north="\n".join(lines), south="type,title\nMovie,C"),
        lake.raw,
    )
    assert collect_sorted_rows(harmonise_raw_files(lake), "dedup_key") == [
        ("show_id",),
        (None,),
    ]
    assert collect_sorted_rows(
        lake.processed.read(), "show_type", "release_year", "added_fields"
    ) == [("Movie", 2020, ["show_type=film", "stars= 4"])]
    assert spark.table(lake.table_name).columns == [
        "source_name",
        *WAREHOUSE_SCHEMA.names,
    ]


def test_folder_with_mismatched_schema_does_not_overwrite_table(spark, lake):
    table = lake.warehouse(WAREHOUSE_SCHEMA)
    table.load(make_dataframe(spark, [published_title()], WAREHOUSE_SCHEMA))
    spark.range(25).write.parquet(lake.path("foreign"))
    with pytest.raises(SchemaMismatchError, match="title, release_year"):
        load_folder(table, lake.path("foreign"))
    assert collect_sorted_rows(table.read(), "title") == [("Low Tide",)]


def test_standard_string_columns_skip_type_inference(spark, lake, tmp_path):
    csv_path = tmp_path / "titles.csv"
    csv_path.write_text(
        "show_id,title,date_added,release_year,n\n007,1,2021-03-05,1e3,1\n"
    )
    csv_path.write_text(csv_path.read_text() + "7,2,2021-03-06,2020,2\n")
    curate_csv(str(csv_path), lake.processed)
    assert collect_sorted_rows(lake.processed.read()) == [
        ("007", "1", "2021-03-05", None, 1),
        ("7", "2", "2021-03-06", 2020, 2),
    ]
    table = lake.warehouse(WAREHOUSE_SCHEMA)
    load_folder(table, lake.processed.locate(*lake.processed.current().folders))
    assert table.read().count() == 2
