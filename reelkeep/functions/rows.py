"""Row-level expressions over multiple columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def concat_names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose conditions are true, in mapping order."""
    return concat_ws(",", *(when(cond, lit(name)) for name, cond in conditions.items()))


def null_column_names(columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the given columns that are null."""
    return concat_names_where({name: col(name).isNull() for name in columns})


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true, treating null as false."""
    return sum((when(cond, 1).otherwise(0) for cond in conditions), lit(0))


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting it since CSV headers may contain dots."""
    return col("`" + name.replace("`", "``") + "`")
