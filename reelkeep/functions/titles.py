"""Expressions for parsing a title's text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    lit,
    lower,
    pmod,
    trim,
    when,
)

from reelkeep.functions.rows import all_not_null
from reelkeep.functions.text import (
    full_match,
    full_match_group,
    lenient_int,
    match_key,
    split_list,
)

NATURAL_KEY = ("title_key", "release_year", "show_type")
DURATION_PATTERN = "[0-9]+ (?:min|Seasons?)"

# English month names in calendar order, as they appear in date_added.
_MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_LONG_DATE_PATTERN = "([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})"
_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def natural_key() -> list[Column]:
    """Build the `NATURAL_KEY` columns that identify a raw or cleaned title without its ID."""
    return [
        match_key("title").alias("title_key"),
        lenient_int(col("release_year").cast("string")).alias("release_year"),
        col("show_type"),
    ]


def has_natural_key() -> Column:
    """Check whether `NATURAL_KEY` is a usable join key: no nulls and a non-empty title."""
    return all_not_null(NATURAL_KEY) & (col("title_key") != "")


def parse_date(text: Column | str) -> Column:
    """Parse a date like ``March 5, 2021`` or ``2021-03-05``, returning null if invalid."""
    trimmed = trim(text)
    month_name, day, year = (
        full_match_group(trimmed, _LONG_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month = array_position(lit(list(_MONTH_NAMES)), lower(month_name))
    iso_date = when(full_match(trimmed, _ISO_DATE_PATTERN), trimmed).otherwise(
        concat_ws("-", year, month, day)
    )
    return full_match_group(iso_date, "((?!0000)[0-9]{4}-.+)").try_cast("date")


def duration_minutes(text: Column | str) -> Column:
    """Extract the minutes from a duration like ``95 min``, or return null."""
    return full_match_group(trim(text), "([0-9]{1,6}) min").try_cast("int")


def duration_seasons(text: Column | str) -> Column:
    """Extract the season count from a duration like ``3 Seasons``, or return null."""
    return full_match_group(trim(text), "([0-9]{1,6}) Seasons?").try_cast("int")


def decade(year_col: str) -> Column:
    """Round a year down to the start of its decade."""
    return col(year_col).cast("bigint") - pmod(year_col, lit(10))


def people() -> Column:
    """Return the distinct director and cast names for a title."""
    return split_list(concat_ws(",", "director", "cast_list"))
