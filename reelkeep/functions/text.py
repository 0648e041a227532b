"""Expressions for normalising and parsing text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    trim,
)

# A decimal number with optional surrounding whitespace; group 1 captures the integer part.
_NUMBER_PATTERN = r"\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*"
# An entry in a comma-separated list, excluding leading and trailing spaces.
_LIST_ENTRY_PATTERN = r"[^, ](?:[^,]*[^, ])?"
_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def _anchor_pattern(pattern: str) -> str:
    # Unlike "$", "\z" does not match before a trailing line break.
    return rf"\A(?:{pattern})\z"


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return regexp_like(text, lit(_anchor_pattern(pattern)))


def full_match_group(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group if the entire string matches ``pattern``, otherwise return null."""
    return get(regexp_extract_all(text, lit(_anchor_pattern(pattern)), group), 0)


def is_numeric(text: Column | str) -> Column:
    """Check whether the text has the numeric format `lenient_int` accepts, ignoring overflow."""
    return full_match(text, _NUMBER_PATTERN)


def lenient_int(text: Column | str) -> Column:
    """Parse a decimal string's integer part, or return null if malformed or over 32 bits.

    ``' 1987 '`` and ``'1987.9'`` return 1987, while ``'1e3'`` and ``'.5'`` return null. The result
    does not depend on the session's ANSI mode, and no input raises an error.
    """
    return full_match_group(text, _NUMBER_PATTERN).try_cast("int")


def match_key(text: Column | str) -> Column:
    """Trim and lowercase text to build a key for name matching."""
    return lower(trim(text))


def split_list(text: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty entries, preserving order."""
    return array_distinct(regexp_extract_all(text, lit(_LIST_ENTRY_PATTERN), 0))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and digits, keeping duplicates."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
