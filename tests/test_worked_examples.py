"""Tests for history and insight jobs using small inputs and hand-calculated results."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructField, StructType

from reelkeep.jobs import discover_jobs
from reelkeep.plans.deliveries.reconcile import reconcile
from reelkeep.plans.history.merge import MERGED_SCHEMA, upsert
from reelkeep.plans.history.purge import purge
from reelkeep.schemas import CHANGE_SCHEMA, RAW_SCHEMA, WAREHOUSE_SCHEMA
from tests.support import (
    assert_rows_equal,
    change,
    list_data_files,
    make_dataframe,
    published_title,
    raw_title,
    collect_sorted_rows,
)

SCHEMAS = {
    "titles_raw": RAW_SCHEMA,
    "titles_published": WAREHOUSE_SCHEMA,
    "title_changes": CHANGE_SCHEMA,
    "title_snapshots": StructType(
        [StructField("snapshot_date", DateType()), *WAREHOUSE_SCHEMA]
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes input tables to Parquet and runs the named job."""

    def run_job(job_name, **tables):
        for table_name, records in tables.items():
            arrow_table = pa.Table.from_pylist(
                records, to_arrow_schema(SCHEMAS[table_name])
            )
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return discover_jobs()[job_name](spark, str(tmp_path))

    return run_job


def september(day):
    return date(2025, 9, day)


def make_snapshot_row(day, show_id, **fields):
    return published_title(show_id, snapshot_date=september(day), **fields)


PUBLISHED_AND_INCOMING_TABLES = {
    "titles_published": [
        published_title("edited"),
        published_title("gone"),
        published_title("same", release_year=None),
    ],
    "titles_raw": [
        raw_title("edited", title=" High Tide ", country="Sudland"),
        raw_title("gone", rating=None),
        raw_title("new"),
        raw_title("same", release_year="unknown"),
    ],
}

# s2 is deleted on the 2nd and reinserted in the next snapshot, on the 5th.
DELETE_AND_REINSERT_SNAPSHOTS = [
    make_snapshot_row(1, "s1"),
    make_snapshot_row(1, "s2"),
    make_snapshot_row(2, "s1"),
    make_snapshot_row(5, "s1", title="Renamed"),
    make_snapshot_row(5, "s2"),
    make_snapshot_row(5, "s3"),
]


def test_diff_lists_changed_columns_and_marks_incomplete_titles_removed(run):
    assert collect_sorted_rows(
        run("diff_delivery_against_warehouse", **PUBLISHED_AND_INCOMING_TABLES)
    ) == [
        ("edited", "changed", "title,country", "Low Tide", "High Tide"),
        ("gone", "removed", None, "Low Tide", None),
        ("new", "added", None, None, "Low Tide"),
    ]


def test_upsert_does_not_delete_rows(run):
    merged_df = run("upsert_delivery", **PUBLISHED_AND_INCOMING_TABLES)
    assert collect_sorted_rows(merged_df, "show_id", "title", "merge_action") == [
        ("edited", "High Tide", "updated"),
        ("gone", "Low Tide", "retained"),
        ("new", "Low Tide", "inserted"),
        ("same", "Low Tide", "unchanged"),
    ]


def test_repeated_upsert_leaves_titles_unchanged(spark, lake):
    table = lake.warehouse(MERGED_SCHEMA)
    table.load(
        make_dataframe(spark, map(published_title, ["s1", "s2"]), WAREHOUSE_SCHEMA)
    )
    incoming_rows = [
        published_title("s2", title="New"),
        published_title("s3", release_year=None),
    ]
    for _ in range(2):
        upsert(table, make_dataframe(spark, incoming_rows, WAREHOUSE_SCHEMA))
    assert collect_sorted_rows(
        table.read(), "show_id", "title", "release_year", "merge_action"
    ) == [
        ("s1", "Low Tide", 2019, "retained"),
        ("s2", "New", 2019, "unchanged"),
        ("s3", "Low Tide", None, "unchanged"),
    ]


def test_noon_cutoff_is_inclusive_and_follows_daylight_saving(run):
    # Noon in Warsaw is 10:00 UTC on 25 October 2025, and 11:00 UTC from the 26th.
    cutoff = datetime(2025, 10, 25, 10)
    on_time = change(1, "s1", "upsert", 0) | {
        "changed_at": cutoff,
        "received_at": cutoff,
    }
    late = on_time | {"change_id": 2, "received_at": cutoff + timedelta(microseconds=1)}
    after_dst_end = datetime(2025, 10, 26, 10, 30)
    missing_id = change(3, None, "other", 0) | {
        "changed_at": after_dst_end,
        "received_at": after_dst_end,
    }
    runs_df = run(
        "changes_by_refresh_run", title_changes=[on_time, late, late, missing_id]
    )
    assert collect_sorted_rows(runs_df) == [
        (date(2025, 10, 25), cutoff, 1, 1, 0, 0.0),
        (date(2025, 10, 26), datetime(2025, 10, 26, 11), 2, 1, 1, 25 * 3600.0),
    ]


def test_audit_orders_by_event_time_and_resets_after_delete(run):
    changes = [
        change(2, "s1", "upsert", hour=1, delay=99),
        *[change(1, "s1", "upsert", hour=2, title="Second", rating=None)] * 2,
        change(3, "s1", "delete", hour=3),
        change(4, "s1", "upsert", hour=4, title="Third"),
    ]
    audit_df = run("change_field_audit", title_changes=changes)
    assert collect_sorted_rows(
        audit_df, "change_id", "field_name", "old_value", "new_value"
    ) == [
        (1, "rating", "12+", None),
        (1, "title", "Low Tide", "Second"),
    ]


def test_weekly_loads_count_stale_changes_and_reinserted_titles(run):
    hours_per_week = 7 * 24
    changes = [
        change(1, "s1", "delete", hour=5),
        change(2, "s2", "upsert", hour=6),
        change(3, "s2", "upsert", hour=7),
        change(4, "s1", "upsert", hour=4, delay=hours_per_week),
        change(5, None, "upsert", hour=2 * hours_per_week),
        change(6, "s1", "upsert", hour=3 * hours_per_week),
    ]
    tables = {"title_changes": changes, "titles_published": [published_title("s1")]}
    assert_rows_equal(
        run("load_changes_incrementally", **tables),
        [
            (date(2025, 10, 6), 3, 0, 0, 1, 1, 1),
            (date(2025, 10, 13), 1, 0, 1, 0, 0, 1),
            (date(2025, 10, 20), 0, 1, 0, 0, 0, 1),
            (date(2025, 10, 27), 1, 0, 0, 1, 0, 2),
        ],
    )


def test_churn_does_not_count_reinserted_title_as_new(run):
    assert collect_sorted_rows(
        run("daily_catalogue_churn", title_snapshots=DELETE_AND_REINSERT_SNAPSHOTS)
    ) == [
        (september(1), 2, 2, 0, 0, 0, 0),
        (september(2), 1, 0, 0, 0, 1, 1),
        (september(5), 3, 1, 1, 1, 0, 0),
    ]


def test_change_feed_emits_delete_then_upsert_for_reinserted_title(run):
    feed_df = run(
        "snapshots_to_change_feed", title_snapshots=DELETE_AND_REINSERT_SNAPSHOTS
    )
    assert collect_sorted_rows(
        feed_df, "snapshot_date", "show_id", "change_kind", "title"
    ) == [
        (september(1), "s1", "upsert", "Low Tide"),
        (september(1), "s2", "upsert", "Low Tide"),
        (september(2), "s2", "delete", None),
        (september(5), "s1", "upsert", "Renamed"),
        (september(5), "s2", "upsert", "Low Tide"),
        (september(5), "s3", "upsert", "Low Tide"),
    ]


def test_drift_equals_total_variation_distance(run):
    countries_by_day = {1: "AABC", 4: "AD"}
    snapshots = [
        make_snapshot_row(
            day, f"s{i}", country=country, release_year=None if day == 4 else 2019
        )
        for day, countries in countries_by_day.items()
        for i, country in enumerate(countries)
    ]
    drift_df = run("snapshot_distribution_drift", title_snapshots=snapshots)
    assert set(collect_sorted_rows(drift_df, "snapshot_date", "previous_date")) == {
        (september(4), september(1))
    }
    assert collect_sorted_rows(
        drift_df, "column_name", "drift", "n_new_values", "n_lost_values"
    ) == [
        ("country", 0.5, 1, 2),
        ("duration", 0.0, 0, 0),
        ("listed_in", 0.0, 0, 0),
        ("release_year", 1.0, 1, 1),
        ("show_type", 0.0, 0, 0),
    ]


def test_monthly_additions_include_empty_months_and_rolling_12_month_total(run):
    dates_added = [
        "january 31, 2020",
        " 2020-01-01 ",
        "February 30, 2020",
        "January 5, 2021",
    ]
    titles = [
        published_title(f"s{i}", date_added=date_str, release_year=year)
        for i, (date_str, year) in enumerate(zip(dates_added, [2010, 2021, 2000, None]))
    ]
    assert_rows_equal(
        run("monthly_additions", titles_published=titles).drop("show_type"),
        [
            (date(2020, 1, 1), 2, 2, 2, 4.5),
            *((date(2020, month, 1), 0, 2, 2, None) for month in range(2, 13)),
            (date(2021, 1, 1), 1, 3, 1, None),
        ],
    )


def test_cube_subtotals_count_distinct_titles(run):
    titles = [
        published_title("s1", country="A, B, A", listed_in="Drama"),
        published_title("s2", country="A", listed_in=" , "),
    ]
    expected_cells = [
        ("A", "Drama", 1, 1),
        ("A", "(none)", 1, 0),
        ("B", "Drama", 1, 1),
        ("A", None, 2, 1),
        ("B", None, 1, 1),
        (None, "Drama", 1, 1),
        (None, "(none)", 1, 0),
        (None, None, 2, 1),
    ]
    assert_rows_equal(
        run("country_genre_cube", titles_published=titles),
        [
            (*cell[:2], show_type, *cell[2:])
            for cell in expected_cells
            for show_type in ("Movie", None)
        ],
    )


def test_frequent_genre_sets_require_two_titles_and_include_subsets(run):
    genre_lists = ["A, B, C", "C,B,A,A", "A, D", ""]
    titles = [
        published_title(f"s{i}", listed_in=genres)
        for i, genres in enumerate(genre_lists)
    ]
    assert_rows_equal(
        run("frequent_genre_sets", titles_published=titles),
        [
            ("A,B", 2, 2, 0.5, 4 / 3),
            ("A,C", 2, 2, 0.5, 4 / 3),
            ("B,C", 2, 2, 0.5, 2.0),
            ("A,B,C", 3, 2, 0.5, 8 / 3),
        ],
    )


def test_warehouse_matches_raw_zone_only_after_load(run):
    report_df = run("reconcile_zones", **PUBLISHED_AND_INCOMING_TABLES)
    assert collect_sorted_rows(report_df.drop("digest")) == [
        (1, "processed", 3, 3, 0, 0, True),
        (1, "raw", 4, 3, 0, 0, True),
        (1, "warehouse", 3, 3, 2, 2, False),
        (2, "processed", 3, 3, 0, 0, True),
        (2, "raw", 4, 3, 0, 0, True),
        (2, "warehouse", 3, 3, 0, 0, True),
    ]
    assert len(set(collect_sorted_rows(report_df, "digest"))) == 2
    assert len(set(collect_sorted_rows(report_df, "is_consistent", "digest"))) == 2


def test_reconcile_distinguishes_duplicate_rows_from_empty_zone(spark):
    rows_by_zone = {"doubled": [published_title()] * 2, "empty": []}
    zone_dfs = {
        name: make_dataframe(spark, rows, WAREHOUSE_SCHEMA)
        for name, rows in rows_by_zone.items()
    }
    report_df = reconcile(make_dataframe(spark, [raw_title()], RAW_SCHEMA), zone_dfs)
    assert collect_sorted_rows(report_df, "zone_name", "n_missing", "n_extra") == [
        ("doubled", 0, 1),
        ("empty", 1, 0),
        ("raw", 0, 0),
    ]
    assert [
        len(digest) for (digest,) in set(collect_sorted_rows(report_df, "digest"))
    ] == [64] * 3


def test_purge_is_retryable_and_removes_rows_from_all_data_files(spark, lake):
    changes = [
        change(1, "s1", "upsert", hour=1, title="Withdrawn"),
        change(2, "s1", "delete", hour=2),
        change(3, "s1", "upsert", hour=3, title="Withdrawn", rating=None),
        change(4, "s2", "delete", hour=1),
        change(5, "s2", "upsert", hour=1),
    ]
    titles = [
        *[raw_title("s1", title="Withdrawn")] * 2,
        *map(raw_title, ["S1", "s2", None]),
    ]
    stores = {"feed": lake.store("feed"), "titles": lake.store("titles")}
    stores["feed"].publish(make_dataframe(spark, changes, CHANGE_SCHEMA))
    with pytest.raises(LookupError):
        purge(stores, "feed")
    for _ in range(2):
        stores["titles"].publish(make_dataframe(spark, titles, RAW_SCHEMA))
    assert collect_sorted_rows(purge(stores, "feed")) == [
        ("feed", 3, 0, 3, 0),
        ("titles", 5, 2, 3, 1),
    ]
    assert collect_sorted_rows(purge(stores, "feed"), "rows_removed") == [(0,), (0,)]
    for path in (*list_data_files(stores["feed"]), *list_data_files(stores["titles"])):
        assert "Withdrawn" not in pq.read_table(path)["title"].to_pylist()
