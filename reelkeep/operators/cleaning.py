"""Row-level cleaning transformations that do not require a shuffle."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, trim
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from reelkeep.functions.rows import all_of, column
from reelkeep.functions.text import lenient_int


def _has_value(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        return value.isNotNull() & ~isnan(value)
    return value.isNotNull()


def _as_integer(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return column(field.name).try_cast("int")
    return lenient_int(column(field.name).cast("string"))


def is_complete(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """Return a predicate for rows with no null or NaN in ``subset`` (all columns by default).

    Empty and blank strings are not treated as missing.
    """
    columns = df.columns if subset is None else subset
    return all_of(_has_value(df.schema[name]) for name in columns)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN values. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(is_complete(df, subset))


def cast_integers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast string or numeric columns to int32. Fractions are truncated; invalid values are null."""
    return df.withColumns({name: _as_integer(df.schema[name]) for name in columns})


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces in ``columns``, preserving tabs and non-breaking spaces."""
    return df.withColumns({name: trim(column(name)) for name in columns})
