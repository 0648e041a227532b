"""Tests for the persisted state and integrity of tables maintained by jobs."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from reelkeep.plans.history import changes as feed
from reelkeep.plans.history.incremental import load_new_changes
from reelkeep.plans.insights import tables
from reelkeep.plans.quality.snapshot_checks import gate_snapshots
from reelkeep.schemas import CHANGE_SCHEMA, WAREHOUSE_SCHEMA
from reelkeep.sources.tables import create_literal_df
from reelkeep.storage.merge_table import create_append_only_table
from tests.brute_force import split_entries
from tests.support import (
    MONDAY,
    assert_rows_equal,
    change,
    make_dataframe,
    published_title,
    collect_sorted_rows,
    read_table_records,
)

HOURS_PER_WEEK = 168


def test_incremental_load_resumes_mid_week_and_is_idempotent(spark, lake):
    def run_load(changes):
        table = feed.get_state_table(lake.store("catalogue"))
        table.seed(
            feed.states_from_published(
                make_dataframe(spark, [published_title()], WAREHOUSE_SCHEMA)
            )
        )
        quarantine = create_append_only_table(lake.store("quarantine"))
        return collect_sorted_rows(
            load_new_changes(
                make_dataframe(spark, changes, CHANGE_SCHEMA), table, quarantine
            )
        )

    first_batch = [change(1, "s1", "delete", hour=5), change(2, None, "upsert", hour=6)]
    second_batch = [
        change(3, "s2", "upsert", hour=7, title=" New ", release_year="2020.0"),
        change(4, "s1", "upsert", hour=1, delay=HOURS_PER_WEEK),
        change(5, "s2", "touch", hour=HOURS_PER_WEEK + 2),
    ]
    this_week = MONDAY.date()
    next_week = MONDAY.date() + timedelta(days=7)
    assert run_load(first_batch) == [(this_week, 1, 1, 0, 0, 1, 0)]
    assert sorted(run_load(first_batch + second_batch * 2)) == [
        (this_week, 1, 0, 0, 1, 0, 1),
        (next_week, 1, 1, 1, 0, 0, 1),
    ]
    versions = lake.store("catalogue").history()
    assert run_load(first_batch + second_batch) == []
    assert lake.store("catalogue").history() == versions

    titles_df = feed.get_active_titles(
        feed.get_state_table(lake.store("catalogue")).read()
    )
    assert collect_sorted_rows(titles_df, "show_id", "title", "release_year") == [
        ("s2", "New", 2020)
    ]
    quarantined_df = lake.store("quarantine").read()
    assert collect_sorted_rows(quarantined_df, "change_id", "verdict") == [
        (2, "no_id"),
        (5, "bad_kind"),
    ]


def test_quality_gate_rejects_snapshots_with_low_row_counts(spark, lake):
    row_counts = {1: 10, 2: 9, 3: 8, 4: 8}
    rows = [
        (date(2025, 9, day), f"day {day}")
        for day, count in row_counts.items()
        for _ in range(count)
    ]
    table = lake.warehouse(WAREHOUSE_SCHEMA)
    gate_snapshots(
        create_literal_df(spark, rows, "snapshot_date date, title string"), table
    )
    assert collect_sorted_rows(table.read(), "title") == [("day 2",)] * 9
    assert [version.tags for version in table.store.history()] == [
        {"snapshot_date": "2025-09-02"}
    ]


def test_credits_include_every_person_with_one_unique_id(spark, data_dir):
    expected_credits = [
        (title["show_id"], role, person, position)
        for title in read_table_records(data_dir, "titles_published")
        for role, column in (("director", "director"), ("actor", "cast_list"))
        for position, person in enumerate(split_entries(title[column]), start=1)
    ]
    title_counts = Counter(
        person for _, person in {(credit[0], credit[2]) for credit in expected_credits}
    )
    result_df = tables.build_credit_tables(spark, data_dir)
    assert_rows_equal(
        result_df.drop("person_id"),
        [(*credit, title_counts[credit[2]]) for credit in expected_credits],
    )
    person_ids = set(collect_sorted_rows(result_df, "person", "person_id"))
    assert (
        len(person_ids)
        == len(title_counts)
        == len({person_id for _, person_id in person_ids} - {None})
    )


def test_person_id_is_stable_when_people_are_added(spark):
    def get_person_ids(cast_list):
        titles_df = make_dataframe(
            spark, [published_title(cast_list=cast_list)], WAREHOUSE_SCHEMA
        )
        return set(
            collect_sorted_rows(
                tables.build_people_table(titles_df), "person", "person_id"
            )
        )

    assert get_person_ids("Cy Dale") < get_person_ids("Abe Ash, Cy Dale, Zoe Young")


def test_person_ids_are_unique_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda name: length(name).cast("bigint"))
    titles_df = make_dataframe(
        spark, [published_title(director="Ann", cast_list="Bob, Cat")], WAREHOUSE_SCHEMA
    )
    assert (
        len(set(collect_sorted_rows(tables.build_people_table(titles_df), "person_id")))
        == 3
    )


def test_check_credits_rejects_orphaned_credits(spark):
    credits_df = create_literal_df(spark, [("s1", 1)], "show_id string, person_id int")
    tables.check_credits(credits_df, credits_df, credits_df)
    for people_df, titles_df in (
        (credits_df.limit(0), credits_df),
        (credits_df, credits_df.limit(0)),
    ):
        with pytest.raises(tables.OrphanedCreditsError):
            tables.check_credits(credits_df, people_df, titles_df)
