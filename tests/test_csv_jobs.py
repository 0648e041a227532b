"""Test the raw-zone CSV jobs against Python's csv module."""

import re
from collections import defaultdict
from datetime import datetime

from reelkeep.plans.deliveries.csv_audit import (
    csv_header_drift,
    infer_csv_column_types,
    quarantine_malformed_csv_lines,
    read_multiline_csv,
)
from reelkeep.plans.deliveries.transform import transform_raw_zone
from reelkeep.schemas import RAW_COLUMNS
from reelkeep.streaming.deliveries import stream_csv_arrivals
from tests import brute_force as slow
from tests.support import assert_rows_equal, read_table_records


def read_csv_texts(data_dir):
    files = read_table_records(data_dir, "raw_csv_files")
    return [(file["source_name"], file["csv_text"]) for file in files]


def is_integer(value, bits):
    return re.fullmatch("[+-]?[0-9]+", value) and -(2 ** (bits - 1)) <= int(
        value
    ) < 2 ** (bits - 1)


def matches_datetime_format(value, fmt):
    try:
        return datetime.strptime(value, fmt).strftime(fmt) == value
    except ValueError:
        return False


TYPE_PREDICATES = {
    "int": lambda value: is_integer(value, 32),
    "bigint": lambda value: is_integer(value, 64),
    "double": lambda value: re.fullmatch(
        r"(?ai)\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s*", value
    ),
    "boolean": lambda value: value.lower() in ("true", "false"),
    "date": lambda value: matches_datetime_format(value, "%Y-%m-%d"),
    "timestamp": lambda value: TYPE_PREDICATES["date"](value)
    or matches_datetime_format(value, "%Y-%m-%d %H:%M:%S"),
}


def test_curates_each_file_using_its_own_header(spark, data_dir):
    expected = [
        (source, *row)
        for source, text in read_csv_texts(data_dir)
        for row in slow.curate_text(text)[0]
    ]
    assert_rows_equal(transform_raw_zone(spark, data_dir), expected)


def test_quoted_newlines_do_not_split_records(spark, data_dir):
    expected = []
    for source, text in read_csv_texts(data_dir):
        header, records = slow.parse_csv(text, multiline=True)
        for record_number, record in enumerate(records, start=1):
            expected.append(
                (
                    source,
                    record_number,
                    *slow.align_by_name(header, record, RAW_COLUMNS).values(),
                )
            )
    assert_rows_equal(read_multiline_csv(spark, data_dir), expected)


def test_infers_first_type_matching_all_column_values(spark, data_dir):
    expected = []
    for source, text in read_csv_texts(data_dir):
        header, records = slow.parse_csv(text)
        for index, name in enumerate(header):
            values = [record[index] for record in records if record[index] is not None]
            matching_types = [
                dtype
                for dtype, predicate in TYPE_PREDICATES.items()
                if all(map(predicate, values))
            ]
            dtype = matching_types[0] if values and matching_types else "string"
            expected.append((source, index + 1, name, len(values), dtype))
    assert_rows_equal(infer_csv_column_types(spark, data_dir), expected)


def test_quarantines_malformed_lines_with_first_matching_reason(spark, data_dir):
    expected = []
    for source, text in read_csv_texts(data_dir):
        lines = slow.numbered_lines(text)
        for line_number, line in lines[1:]:
            n_fields = len(slow.parse_fields(line))
            n_expected = len(slow.parse_fields(lines[0][1]))
            violations = {
                "repeated_header": line == lines[0][1],
                "open_quote": len(slow.parse_fields(f"{line},")) == n_fields,
                "too_few": n_fields < n_expected,
                "too_many": n_fields > n_expected,
            }
            if reason := next(
                (name for name, applies in violations.items() if applies), None
            ):
                expected.append(
                    (source, line_number, reason, n_fields, n_expected, line)
                )
    assert_rows_equal(quarantine_malformed_csv_lines(spark, data_dir), expected)


def test_reports_header_drift_from_expected_columns(spark, data_dir):
    expected = []
    for source, text in read_csv_texts(data_dir):
        header, _ = slow.parse_csv(text)
        positions = [header.index(name) for name in RAW_COLUMNS if name in header]
        missing = ",".join(name for name in RAW_COLUMNS if name not in header)
        extra = ",".join(name for name in header if name not in RAW_COLUMNS)
        dedup_key = slow.choose_dedup_key(header) or "none"
        expected.append(
            (
                source,
                len(header),
                missing,
                extra,
                positions != sorted(positions),
                dedup_key,
            )
        )
    assert_rows_equal(csv_header_drift(spark, data_dir), expected)


def test_streamed_files_and_records_are_counted_once(spark, data_dir):
    counts_by_day = defaultdict(list)
    for file in read_table_records(data_dir, "raw_csv_files"):
        _, records = slow.parse_csv(file["csv_text"])
        n_complete = sum(None not in record for record in records)
        counts_by_day[file["landed_at"].date()].append(
            (1, not records, len(records), n_complete)
        )
    expected = [(day, *map(sum, zip(*counts))) for day, counts in counts_by_day.items()]
    assert_rows_equal(stream_csv_arrivals(spark, data_dir), expected)
