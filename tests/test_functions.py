"""Test column expressions on edge cases."""

import csv
import io
from datetime import date
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform

from reelkeep.functions import csv as csv_text
from reelkeep.functions.aggregates import content_digest
from reelkeep.functions.text import lenient_int, match_key, split_list, words
from reelkeep.functions.titles import parse_date
from reelkeep.sources.csv_records import align_records, build_header_layout
from reelkeep.sources.tables import create_literal_df
from reelkeep.storage.files import original_name, safe_name


def evaluate_expression(spark, expression, texts):
    df = create_literal_df(spark, zip(texts), "text string")
    return dict(df.select("text", expression(col("text"))).collect())


def assert_expression_results(spark, expression, expected):
    assert evaluate_expression(spark, expression, expected) == expected


def test_lenient_int_truncates_decimals_and_returns_null_for_invalid_input(spark):
    valid = {" 1987 ": 1987, "1987.9": 1987, "-3.9": -3, "+007.": 7, "\t5\n": 5}
    boundaries = {"2147483647": 2**31 - 1, "-2147483648": -(2**31), "2147483648": None}
    invalid = dict.fromkeys(
        ["1e3", ".5", "abc", "", "1 2", "\N{FULLWIDTH DIGIT TWO}", None]
    )
    assert_expression_results(spark, lenient_int, valid | boundaries | invalid)


def test_lenient_int_does_not_depend_on_ansi_mode(spark):
    non_ansi_spark = spark.newSession()
    non_ansi_spark.conf.set("spark.sql.ansi.enabled", "false")
    assert_expression_results(
        non_ansi_spark, lenient_int, {"2147483648": None, ".5": None, "7.9": 7}
    )


def test_match_key_strips_only_plain_spaces(spark):
    assert_expression_results(
        spark, match_key, {" Été ": "été", "\tA": "\ta", "A\xa0": "a\xa0", "  ": ""}
    )


def test_split_list_trims_entries_and_drops_blanks_and_duplicates(spark):
    assert_expression_results(
        spark, split_list, {"b, a,,b , A": ["b", "a", "A"], " , ": [], None: None}
    )


def test_words_extracts_alphanumeric_tokens(spark):
    assert_expression_results(
        spark, words, {"It's R2-D2, été_x!": ["it", "s", "r2", "d2", "été", "x"]}
    )


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    valid = dict.fromkeys(
        ["March 5, 2021", " mARCH 05, 2021 ", "2021-03-05"], date(2021, 3, 5)
    )
    invalid = [
        "February 29, 2021",
        "Mar 5, 2021",
        "2021-3-5",
        "0000-01-01",
        "March 0, 2021",
        "",
    ]
    assert_expression_results(spark, parse_date, valid | dict.fromkeys(invalid))


def test_first_line_skips_bom_and_blank_lines(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    expected = {f"{bom}\r\n \n a,b\r\nc": " a,b", "a": "a", "\n\n": "", bom: "", "": ""}
    assert_expression_results(spark, csv_text.first_line, expected)


def test_safe_names_are_single_path_segments_and_round_trip(spark):
    names = ["..", "a/b", "a b+c", "~41", "%41", "é*", "", "_x", "A", "a"]
    encoded = evaluate_expression(spark, safe_name, names)
    assert not set("".join(encoded.values())) & set("./ *%")
    assert_expression_results(
        spark, original_name, {segment: name for name, segment in encoded.items()}
    )


def test_long_names_stay_distinct_and_within_filename_length_limit(spark):
    encoded = set(
        evaluate_expression(
            spark, safe_name, ["é" * 100 + suffix for suffix in "ab"]
        ).values()
    )
    assert len(encoded) == 2 and max(map(len, encoded)) < 230
    assert all(
        name.startswith("éé")
        for name in evaluate_expression(spark, original_name, encoded).values()
    )


def test_content_digest_reflects_duplicates_and_nulls_but_ignores_row_order(spark):
    groups = {
        "plain": [("a", None), ("b", "c")],
        "reordered": [("b", "c"), ("a", None)],
        "null moved": [(None, "a"), ("b", "c")],
        "repeated": [("a", None), ("b", "c"), ("b", "c"), ("b", "c")],
    }
    rows = [(name, *row) for name, group in groups.items() for row in group]
    grouped = create_literal_df(spark, rows, "name string, x string, y string").groupBy(
        "name"
    )
    digests = dict(grouped.agg(content_digest(["x", "y"])).collect())
    assert digests["plain"] == digests["reordered"]
    assert len(set(digests.values())) == 3


def test_field_parsing_matches_python_csv_for_all_short_lines(spark):
    lines = [
        "".join(line) for size in range(1, 7) for line in product('a ,"\\', repeat=size)
    ]
    expected = {
        line: [value or None for value in next(csv.reader([line]))] for line in lines
    }
    assert_expression_results(spark, csv_text.field_values, expected)

    columns = ["first", "second"]
    records_df = create_literal_df(
        spark, zip(lines, lines), "line string, record string"
    )
    aligned_df = align_records(
        records_df.withColumn("layout", build_header_layout(lit(columns), columns)),
        columns,
    )
    for line, *values, is_complete in aligned_df.collect():
        assert values == [*expected[line], None][:2], line
        assert is_complete == (None not in values), line


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\r\n', min_size=1), min_size=2, max_size=4), max_size=8
    )
)
def test_csv_records_round_trip(spark, records):
    def parse_records(text):
        raw_records = F.filter(csv_text.split_records(text), csv_text.has_content)
        return transform(raw_records, csv_text.field_values)

    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert_expression_results(spark, parse_records, {buffer.getvalue(): records})
