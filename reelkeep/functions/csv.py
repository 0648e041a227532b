"""Expressions for parsing CSV text with an unknown number of columns.

Deliveries use a comma-delimited dialect. A field starting with a double quote may contain commas
and line breaks up to the closing quote, and embedded quotes are escaped by doubling them.
Backslashes and all other quotes are treated as literal characters.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from reelkeep.functions.text import full_match

# Spark CSV reader and writer options for this dialect.
CSV_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"?'
_QUOTED_AND_REST_PATTERN = rf'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)'
_FIELD_AFTER_COMMA_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)"
_FIELD_BEFORE_LINE_END_PATTERN = (
    rf"(?:{_QUOTED_FIELD_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
)
_RECORD_PATTERN = rf"({_FIELD_BEFORE_LINE_END_PATTERN}(?:,{_FIELD_BEFORE_LINE_END_PATTERN})*+)(?:\r?\n|\z)"
_SIMPLE_FIELD_PATTERN = r'(?:"(?:[^"\r\n]++|"")*+"|[^",\r\n]*+)'
_VISIBLE_CHAR_PATTERN = r"[^\x00-\x20]"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_lines(text: Column) -> Column:
    """Split file contents on LF or CRLF, stripping any leading byte order mark."""
    return split(replace(_strip_bom(text), lit("\r\n"), lit("\n")), "\n")


def split_records(text: Column) -> Column:
    """Like `split_lines`, except that line breaks inside quoted fields do not end a record."""
    return regexp_extract_all(_strip_bom(text), lit(_RECORD_PATTERN), 1)


def has_content(line: Column) -> Column:
    """Check whether a line is non-blank, using the same rule as Spark's CSV reader."""
    return line.rlike(_VISIBLE_CHAR_PATTERN)


def first_line(text: Column) -> Column:
    """Return the first non-blank line, or an empty string, without splitting the whole file."""
    pattern = (
        rf"\A(?:[\x00-\x20]*\n)?+([^\n]*?{_VISIBLE_CHAR_PATTERN}[^\n]*?)(?:\r?\n|\z)"
    )
    return regexp_extract(_strip_bom(text), pattern, 1)


def is_simple_record(record: Column, max_fields: int) -> Column:
    """Check for a single-line record of at most ``max_fields`` unquoted or fully quoted fields."""
    return full_match(
        record,
        f"{_SIMPLE_FIELD_PATTERN}(?:,{_SIMPLE_FIELD_PATTERN}){{0,{max_fields - 1}}}+",
    )


def split_raw_fields(record: Column | str) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )


def has_unclosed_quote(field: Column) -> Column:
    """Check whether a raw field has an opening quote but no closing quote."""
    return full_match(field, f'"{_QUOTED_CONTENT_PATTERN}')


def _unquote_field(field: Column) -> Column:
    quoted, suffix = (
        regexp_extract(field, _QUOTED_AND_REST_PATTERN, group) for group in (1, 2)
    )
    return (
        when(field.isin("", '"', '""'), None)
        .when(
            field.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
        )
        .otherwise(field)
    )


def field_values(record: Column | str) -> Column:
    """Parse a record into unquoted values. Empty fields become null."""
    return transform(split_raw_fields(record), _unquote_field)


def parse_header(line: Column) -> Column:
    """Parse a header into column names, returning an empty array for a null or empty line."""
    names = transform(field_values(line), lambda name: coalesce(name, lit("")))
    return when(line != "", names).otherwise(array())


def resolve_header_names(header: Column, renames: Mapping[str, str] | None) -> Column:
    """Apply the ``renames`` mapping to a header, leaving unmapped column names unchanged."""

    def resolve_name(name: Column) -> Column:
        return coalesce(*(when(name == old, new) for old, new in renames.items()), name)

    return transform(header, resolve_name) if renames else header
