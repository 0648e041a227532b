"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col_name, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark may otherwise inline it into a lambda and re-evaluate it for every array element.
    """
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array.

    ``combine`` must be associative with identity 0. Each pass doubles the stride, for O(n log n)
    steps in total. Appending to an array element by element would take O(n^2).
    """

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            totals,
            lambda total, i: combine(coalesce(get(totals, i - stride), lit(0)), total),
        )

    def scan(initial: Column) -> Column:
        levels = sequence(lit(0), log2(size(initial) + 1).cast("int"))
        return aggregate(levels, initial, scan_step)

    return let(values, scan)
