"""Test cleaning and deduplication rules, and the output and report of a curation run."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkeep.operators.cleaning import cast_integers, drop_incomplete
from reelkeep.operators.curation import CurationSpec, curate
from reelkeep.operators.dedup import DedupKey, MissingColumnError, deduplicate
from reelkeep.plans.curation.rejects import curate_with_quarantine
from reelkeep.plans.curation.titles import (
    TITLE_CURATION,
    CurationReport,
    curate_csv,
    publish_curated,
)
from reelkeep.plans.quality.rules import TITLE_RULES, validate
from reelkeep.schemas import RAW_SCHEMA, WAREHOUSE_COLUMNS
from reelkeep.sources.tables import create_literal_df, read_table
from tests.support import (
    assert_rows_equal,
    list_data_files,
    make_dataframe,
    raw_title,
    collect_sorted_rows,
)

NUMBERS = st.none() | st.integers(0, 2)
TEXTS = st.none() | st.text("aZé", max_size=2)


def curated(spark, *titles, without=()):
    return curate(
        make_dataframe(spark, titles, RAW_SCHEMA).drop(*without), TITLE_CURATION
    )


def test_null_rating_drops_row_even_though_rating_is_not_in_output(spark):
    result = curated(spark, raw_title("s1", rating=None), raw_title("s2"))
    assert collect_sorted_rows(result, "show_id") == [("s2",)]
    assert tuple(result.columns) == WAREHOUSE_COLUMNS


def test_keeps_rows_with_unparseable_years_and_blank_titles(spark):
    result = curated(spark, raw_title(title="  ", release_year="unknown"))
    assert collect_sorted_rows(result, "title", "release_year") == [("", None)]


def test_incomplete_duplicate_never_replaces_complete_row(spark):
    result = curated(spark, raw_title(title="A", director=None), raw_title(title="B"))
    assert collect_sorted_rows(result, "title") == [("B",)]


def test_duplicates_are_ranked_after_cleaning_with_null_years_last(spark):
    duplicates = [(" B", "1"), ("A", "x"), ("A ", "10"), ("A", "9")]
    result = curated(
        spark,
        *(raw_title(title=title, release_year=year) for title, year in duplicates),
    )
    assert collect_sorted_rows(result, "title", "release_year") == [("A", 9)]


def test_uses_natural_key_only_when_id_column_is_missing(spark):
    titles = raw_title("s1", title="LOW TIDE", release_year="?"), raw_title(
        "s2", release_year="!"
    )
    assert curated(spark, *titles).count() == 2
    assert collect_sorted_rows(
        curated(spark, *titles, without=["show_id"]), "title"
    ) == [("LOW TIDE",)]


@pytest.mark.parametrize(
    "without", [["title"], ["release_year"], ["show_id", "show_type"]]
)
def test_raises_when_required_columns_are_missing(spark, without):
    with pytest.raises(MissingColumnError):
        curated(spark, raw_title(), without=without)


@pytest.mark.parametrize(
    ("earlier", "later"),
    [
        ("DATE '1969-12-31'", "DATE '2024-01-01'"),
        (
            "TIMESTAMP_NTZ '2024-03-10 02:30'",
            "TIMESTAMP_NTZ '2024-03-10 02:30:00.000001'",
        ),
        ("TIMESTAMP '2024-11-03 08:45:00Z'", "TIMESTAMP '2024-11-03 09:15:00Z'"),
    ],
)
def test_keeps_latest_row_for_date_and_timestamp_types(spark, earlier, later):
    df = spark.sql(f"VALUES (1, {earlier}, 'a'), (1, {later}, 'b')").toDF(
        "id", "at", "text"
    )
    spec = CurationSpec(keys=(DedupKey("id", ("id",)),), newest_by="at")
    assert collect_sorted_rows(curate(df, spec), "text") == [("b",)]


def test_nan_counts_as_missing_and_doubles_are_truncated_to_integers(spark):
    df = create_literal_df(
        spark, zip([1e7, -3.9, 1e12, float("nan"), None]), "x double"
    )
    assert_rows_equal(cast_integers(drop_incomplete(df), ["x"]), zip([10**7, -3, None]))


@settings(max_examples=12, deadline=None, database=None)
@given(st.lists(st.tuples(NUMBERS, NUMBERS, TEXTS)), st.integers(1, 5))
def test_deduplicate_keeps_minimum_row_regardless_of_partitioning(
    spark, rows, partitions
):
    expected = []
    for key in {row[0] for row in rows}:
        duplicates = [row for row in rows if row[0] == key]
        min_row = min(
            duplicates, key=lambda row: [(value is None, value) for value in row]
        )
        expected.append((*min_row, len(duplicates)))
    df = create_literal_df(spark, rows, "key int, x int, y string").repartition(
        partitions
    )
    assert_rows_equal(deduplicate(df, ["key"], copies="n"), expected)


def test_publish_reports_row_counts_and_stores_them_with_snapshot(spark, lake):
    titles = [
        raw_title(),
        raw_title(),
        raw_title("s2"),
        raw_title(None),
        raw_title(title=None),
    ]
    report = publish_curated(
        make_dataframe(spark, titles, RAW_SCHEMA), TITLE_CURATION, lake.processed
    )
    assert report == CurationReport("show_id", rows_read=5, rows_clean=3, rows_kept=2)
    assert report.duplicates_removed == 1
    assert lake.processed.current_tag("rows_read") == 5

    empty_df = make_dataframe(spark, [], RAW_SCHEMA)
    report = publish_curated(empty_df, TITLE_CURATION, lake.processed, n_files=1)
    assert report == CurationReport("show_id", 0, 0, 0)
    assert lake.processed.read().isEmpty()


def test_extra_csv_columns_pass_through_with_inferred_types(lake, tmp_path):
    csv_path = tmp_path / "titles.csv"
    csv_path.write_text(
        "show_id,title,release_year,rating,avg.score,is_new\n"
        's1," A, ""B"" ",2019.5,PG,7.5,true\ns2,C,2020,PG,,false\ns3,D,2021,PG,8,false\n'
    )
    curate_csv(str(csv_path), lake.processed, n_files=1)
    expected = [("s1", 'A, "B"', 2019, 7.5, True), ("s3", "D", 2021, 8.0, False)]
    assert_rows_equal(lake.processed.read(), expected)
    assert len(list_data_files(lake.processed)) == 1


def test_quarantine_does_not_change_curated_output(spark, lake, odd_dir):
    raw_df = read_table(spark, odd_dir, "titles_raw")
    quarantine = lake.partitioned_store("quarantine", "reason")
    curate_with_quarantine(raw_df, TITLE_CURATION, lake.processed, quarantine)
    assert collect_sorted_rows(lake.processed.read()) == collect_sorted_rows(
        curate(raw_df, TITLE_CURATION)
    )
    assert lake.processed.read().count() + quarantine.read().count() == raw_df.count()
    assert set(quarantine.partitions()) == {"duplicate", "incomplete"}


def test_invalid_rows_are_quarantined_once_with_all_violated_rules(spark, lake):
    titles = [
        raw_title("x", title=" "),
        raw_title("x"),
        raw_title(None),
        raw_title(None),
    ]
    quarantine = lake.store("quarantine")
    validate(
        make_dataframe(spark, [*titles, raw_title()], RAW_SCHEMA),
        TITLE_RULES,
        quarantine,
    )
    assert collect_sorted_rows(quarantine.read(), "title", "broken_rules") == [
        (" ", ["id_format", "id_unique", "title_present"]),
        ("Low Tide", ["id_format", "id_unique"]),
    ]


def test_deduplicate_keeps_rows_with_map_columns_intact(spark):
    df = spark.sql("""
        VALUES (1, map('b', 1), array(map(1, 'x'))), (1, map('a', 2), array(map(2, 'y'))),
               (1, NULL, NULL), (2, NULL, NULL) AS titles(id, tags, nested)
    """)
    expected = [(1, {"a": 2}, [{2: "y"}], 3), (2, None, None, 1)]
    assert collect_sorted_rows(deduplicate(df, ["id"], copies="n")) == expected
