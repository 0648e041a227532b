"""Tests that streaming results are unaffected by batching, arrival order or crash recovery."""

import random
import re

import pytest

from reelkeep.cli import main
from reelkeep.plans.history import changes as feed
from reelkeep.schemas import CHANGE_SCHEMA, CSV_TEXT_SCHEMA, INBOX_SCHEMA
from reelkeep.sources.tables import read_table
from reelkeep.streaming import changes, deliveries, monitoring
from reelkeep.streaming.runner import process_available_data, replay
from tests.support import (
    MONDAY,
    change,
    make_dataframe,
    make_inbox_file,
    to_local_path,
    collect_sorted_rows,
    make_zip,
)


def run_batches_with_crash(job, lake, schema, *batches):
    """Run the job on each batch, simulating a crash and restart on the second.

    The crash occurs after the output is written but before the checkpoint is committed.
    """
    for batch_index, batch in enumerate(batches):
        make_dataframe(lake.spark, batch, schema).write.mode("append").parquet(
            lake.path("feed")
        )
        stream_df = lake.spark.readStream.schema(schema).parquet(lake.path("feed"))
        process_available_data(job, lake, stream_df)
        if batch_index == 1:
            commit_files = list(
                to_local_path(lake.path("checkpoints")).glob("*/commits/*1*")
            )
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()
            process_available_data(job, lake, stream_df)


def read_current_catalogue(lake):
    return feed.get_active_titles(feed.get_state_table(lake.store("catalogue")).read())


def test_replay_runs_multiple_batches_without_state_store(spark, lake):
    rows = [change(change_id, "s1", "upsert", hour=change_id) for change_id in range(9)]
    rows.append(
        change(9, "s1", "upsert", hour=9) | {"received_at": None, "changed_at": None}
    )
    history_df = make_dataframe(spark, rows, CHANGE_SCHEMA)
    replay(
        changes.clean_arriving_changes, lake, history_df, CHANGE_SCHEMA, "received_at"
    )
    checkpoint_dir = to_local_path(lake.path("checkpoints/clean_changes"))
    assert len(list(checkpoint_dir.glob("commits/[0-9]*"))) == 3
    assert not (checkpoint_dir / "state").exists() and spark.streams.active == []
    assert collect_sorted_rows(changes.read_change_verdicts(lake), "change_id") == list(
        zip(range(10))
    )


def get_scanned_day_partitions(df):
    return {re.search(r"day=([\d-]+)", path)[1] for path in df.inputFiles()}


def test_batch_scans_only_relevant_day_partitions(spark, lake):
    events = [change(day, "s1", "upsert", hour=24 * day) for day in range(60)]
    table = changes.get_change_table(lake, "events")
    table.append(make_dataframe(spark, events, CHANGE_SCHEMA), 0)
    batch_with_late_event = make_dataframe(
        spark, [events[0], events[-1]], CHANGE_SCHEMA
    )
    assert get_scanned_day_partitions(
        table.unseen(batch_with_late_event, "change_id")
    ) == {"2025-10-06", "2025-12-04"}
    candidates_df = monitoring.get_candidate_events(batch_with_late_event, table)
    assert len(get_scanned_day_partitions(candidates_df)) == 16
    assert {row.change_id for row in candidates_df.collect()} == {
        *range(8),
        *range(52, 60),
    }


def test_day_with_many_batches_is_compacted_without_rewriting_other_days(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("reelkeep.storage.daily_table.MAX_FOLDERS_PER_DAY", 2)
    table = changes.get_change_table(lake, "events")
    for batch_id, hour in enumerate([-1, 0, 0, 0]):
        table.append(
            make_dataframe(
                spark, [change(batch_id, "s1", "upsert", hour)], CHANGE_SCHEMA
            ),
            batch_id,
        )
    assert collect_sorted_rows(table.read(), "change_id") == list(zip(range(4)))
    first_version, *_, last_version = table.store.history()
    assert (
        len(last_version.folders) == 2
        and first_version.folders[0] in last_version.folders
    )


def test_late_change_merges_two_sessions(lake):
    first, middle, last = (
        change(change_id, "s1", "upsert", hour=change_id / 2) for change_id in range(3)
    )
    run_batches_with_crash(
        monitoring.track_edit_sessions, lake, CHANGE_SCHEMA, [first, last]
    )
    assert monitoring.get_session_table(lake).read().count() == 2
    run_batches_with_crash(
        monitoring.track_edit_sessions, lake, CHANGE_SCHEMA, [middle, first]
    )
    assert collect_sorted_rows(
        monitoring.get_session_table(lake).read(), "first_at", "n_changes"
    ) == [(MONDAY, 3)]


def test_cli_resumes_feed_from_checkpoint(spark, lake):
    for hour in (0, 5):
        batch_df = make_dataframe(
            spark, [change(hour, "s1", "upsert", hour)], CHANGE_SCHEMA
        )
        batch_df.write.mode("append").parquet(lake.path("feed"))
        assert main(["follow", "sessions", lake.path("feed"), lake.root]) == 0
    assert collect_sorted_rows(
        monitoring.get_session_table(lake).read(), "n_changes"
    ) == [(1,), (1,)]


def test_stale_upsert_does_not_restore_deleted_title(spark, lake):
    invalid_change = change(3, "s1", "upsert", hour=9, director=None)
    upsert = change(1, "s1", "upsert", hour=1)
    delete = change(2, "s1", "delete", hour=2)
    batches = [delete, invalid_change], [upsert, invalid_change]
    run_batches_with_crash(
        changes.apply_arriving_changes, lake, CHANGE_SCHEMA, *batches
    )
    assert read_current_catalogue(lake).isEmpty()
    quarantined_df = changes.get_quarantine_table(lake).read()
    assert collect_sorted_rows(quarantined_df, "change_id", "verdict") == [
        (3, "incomplete")
    ]


def test_only_newer_valid_archive_overwrites_landed_file(lake):
    def make_archive(day):
        return make_inbox_file(
            "north", f"{day}.zip", make_zip(("t.csv", f"day {day}")), day
        )

    # Synthetic corrupt input: the newest file is not a ZIP archive.
    corrupt_archive = make_inbox_file("north", "9.zip", b"broken", day=9)
    batches = [make_archive(2)], [make_archive(3), corrupt_archive], [make_archive(1)]
    run_batches_with_crash(
        deliveries.land_arriving_archives, lake, INBOX_SCHEMA, *batches
    )
    assert to_local_path(lake.path("raw/titles.north.csv")).read_text() == "day 3"
    landings_df = deliveries.get_landing_table(lake).read()
    assert collect_sorted_rows(landings_df, "archive_name", "n_usable") == [
        ("3.zip", 3)
    ]
    rejected_df = lake.store("unusable_archives").read()
    assert collect_sorted_rows(rejected_df, "archive_name", "status") == [
        ("9.zip", "damaged")
    ]


def test_older_download_with_same_name_does_not_overwrite_newer_file(lake):
    batches = (
        [make_inbox_file("north", "t.zip", make_zip(("t.csv", str(day))), day)]
        for day in (2, 1)
    )
    run_batches_with_crash(
        deliveries.land_arriving_archives, lake, INBOX_SCHEMA, *batches
    )
    assert to_local_path(lake.path("raw/titles.north.csv")).read_text() == "2"


def test_records_are_appended_exactly_once_and_aligned_by_column_name(spark, lake):
    csv_by_source = {
        "north": "title,show_id\nA,s1\nA,s1\n",
        "south": "show_id,x\ns2,\n",
    }
    batches = [
        [{"source_name": source, "landed_at": MONDAY, "csv_text": csv_text}]
        for source, csv_text in csv_by_source.items()
    ]
    run_batches_with_crash(
        deliveries.append_arriving_csv, lake, CSV_TEXT_SCHEMA, *batches
    )
    records_df = spark.read.parquet(lake.path("records"))
    assert collect_sorted_rows(
        records_df, "source_name", "show_id", "title", "is_complete"
    ) == [
        ("north", "s1", "A", True),
        ("north", "s1", "A", True),
        ("south", "s2", None, False),
    ]
    assert to_local_path(lake.path("records/landed_on=2025-10-06")).is_dir()
