"""Deterministic deduplication, independent of row order and partitioning."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, to_json, xxhash64
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from reelkeep.functions.rows import column
from reelkeep.functions.text import match_key
from reelkeep.storage.scratch import materialize


class MissingColumnError(ValueError):
    """Raised when the input is missing required columns."""


@dataclass(frozen=True)
class DedupKey:
    """The columns that identify duplicate rows, compared with null-safe equality.

    Columns also listed in ``caseless`` are lowercased and trimmed for comparison.
    """

    name: str
    columns: tuple[str, ...]
    caseless: tuple[str, ...] = ()

    def expressions(self) -> list[Column]:
        """Return the grouping expressions for this key."""
        return [
            match_key(column(name)) if name in self.caseless else column(name)
            for name in self.columns
        ]


def choose_key(columns: Collection[str], candidates: Sequence[DedupKey]) -> DedupKey:
    """Return the first candidate key whose columns are all present."""
    for key in candidates:
        if set(key.columns) <= set(columns):
            return key
    expected = " or ".join(f"({', '.join(key.columns)})" for key in candidates)
    raise MissingColumnError(f"deduplication needs the columns {expected}")


def deduplicate(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column] = (),
    copies: str | None = None,
) -> DataFrame:
    """Keep one input row per key, optionally adding the group size in the column ``copies``.

    Keeps the first row ordered by ``order_by`` and then by all columns from left to right,
    ascending with nulls last. Map-side partial aggregation means each task shuffles one row per
    key, however many duplicates there are. Non-orderable columns, such as maps, are compared as
    JSON.
    """
    non_orderable = [
        field.name for field in df.schema if not _is_orderable(field.dataType)
    ]
    tiebreakers = (
        to_json(column(c)) if c in non_orderable else column(c) for c in df.columns
    )
    sort_exprs = [*order_by, *tiebreakers]
    sort_fields = []
    for position, expr in enumerate(sort_exprs):
        sort_fields += [
            expr.isNull().alias(f"null_{position}"),
            expr.alias(f"value_{position}"),
        ]
    fields = {
        name: f"value_{i}" for i, name in enumerate(df.columns, start=len(order_by))
    }
    if non_orderable:
        row_struct = struct(
            *(column(name).alias(field) for name, field in fields.items())
        )
        min_row = min_by(row_struct, struct(*sort_fields))
    else:
        min_row = F.min(struct(*sort_fields))
    # Spark sorts on a prefix of the first key, so a leading hash resolves most comparisons early.
    grouped_df = df.groupBy(xxhash64(*keys), *keys).agg(
        min_row.alias("_survivor"), count("*").alias("_group_size")
    )
    output_cols = [
        col("_survivor")[field].alias(name) for name, field in fields.items()
    ]
    return grouped_df.select(
        *output_cols, *([col("_group_size").alias(copies)] if copies else [])
    )


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    return not isinstance(data_type, MapType | VariantType)


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key; nulls sort lowest."""
    other_cols = [name for name in df.columns if name not in {*keys, *order_by}]
    max_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_greatest")
    )
    return max_df.select(*keys, "_greatest.*").select(*df.columns)


def find_duplicate_values(df: DataFrame, column_name: str) -> DataFrame:
    """Return the non-null values that occur more than once in a column.

    The result is materialized so that Spark knows its size and can broadcast it if it is small.
    """
    counts_df = df.filter(col(column_name).isNotNull()).groupBy(column_name).count()
    return materialize(
        counts_df.filter(col("count") > 1).select(column_name), "repeated"
    )
