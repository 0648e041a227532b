"""Aggregate expressions shared across reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    hll_sketch_agg,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

# The default JSON timestamp formats truncate to milliseconds.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def sum_where(count_col: str, where: Column | None = None) -> Column:
    """Sum a count column over the rows matching ``where``, returning 0 if none match."""
    filtered_count = col(count_col) if where is None else when(where, col(count_col))
    return coalesce(F.sum(filtered_count), lit(0))


def top_value(value_col: str, score_col: str, where: Column | None = None) -> Column:
    """Return the highest-scoring value among the rows matching ``where``.

    Ties are broken by the smallest value, so the result does not depend on row order.
    """
    candidate = struct(-col(score_col), col(value_col).alias("value"))
    return F.min(candidate if where is None else when(where, candidate))["value"]


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of non-null values (at most 16 KB, about 0.8% error).

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), 14)


def content_digest(columns: Sequence[str], copies: Column | int = 1) -> Column:
    """Compute an order-independent, duplicate-sensitive digest of a group's rows.

    Sums 120 bits of each row's SHA-256, so two groups can be compared without shuffling rows.
    ``copies`` is the number of occurrences each row represents.
    """
    row_hash = sha2(to_json(struct(*columns), _MICROSECOND_TIMESTAMP_OPTIONS), 256)
    hash_parts = (conv(substring(row_hash, start, 15), 16, 10) for start in (1, 16))
    sums = (
        coalesce(F.sum(part.cast("decimal(38, 0)") * copies), lit(0))
        for part in hash_parts
    )
    return sha2(concat_ws(":", *sums), 256)
