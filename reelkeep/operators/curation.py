"""Curation: drop incomplete rows, normalise the rest and deduplicate by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, coalesce, col, count_if, lit, size, when

from reelkeep.functions.aggregates import sum_where
from reelkeep.functions.rows import column
from reelkeep.functions.times import descending_time_key
from reelkeep.operators.cleaning import (
    cast_integers,
    drop_incomplete,
    is_complete,
    trim_columns,
)
from reelkeep.operators.dedup import (
    DedupKey,
    MissingColumnError,
    choose_key,
    deduplicate,
)

_IS_COMPLETE = "_is_complete"
_COPIES = "_copies"


@dataclass(frozen=True)
class CurationSpec:
    """Curation rules for one type of table.

    Attributes:
        keys: Candidate dedup keys in priority order; the first whose columns all exist is used.
        integer_columns: Cast to integers after the null check, so an unparseable value becomes
            null and its row is kept.
        trimmed_columns: Stripped of leading and trailing spaces.
        dropped_columns: Included in the null check, then dropped if present.
        scope: Columns that identify independent deliveries, which are deduplicated separately.
        newest_by: Time column used to keep the latest record among duplicates. If unset, or on
            ties, the row that sorts first across all columns is kept.
    """

    keys: tuple[DedupKey, ...]
    integer_columns: tuple[str, ...] = ()
    trimmed_columns: tuple[str, ...] = ()
    dropped_columns: tuple[str, ...] = ()
    scope: tuple[str, ...] = ()
    newest_by: str | None = None

    @property
    def required_columns(self) -> tuple[str, ...]:
        """Columns the input must have regardless of which dedup key is used."""
        return (*self.trimmed_columns, *self.integer_columns)

    def key_for(self, columns: Sequence[str]) -> DedupKey:
        """Return the dedup key for ``columns``, or raise `MissingColumnError` if any are missing."""
        if missing := [name for name in self.required_columns if name not in columns]:
            raise MissingColumnError(f"curation needs the columns {', '.join(missing)}")
        return choose_key(columns, self.keys)

    def key_name_for(self, header: Column) -> Column:
        """Express `key_for` over an array of column names, returning the key name or null."""

        def get_name_if_applicable(key: DedupKey) -> Column:
            required = lit([*self.required_columns, *key.columns])
            return when(size(array_except(required, header)) == 0, key.name)

        return coalesce(*map(get_name_if_applicable, self.keys))

    def preference(self) -> list[Column]:
        """Return the sort expressions that rank duplicates before the full-row tiebreaker."""
        return [descending_time_key(column(self.newest_by))] if self.newest_by else []


def normalize(df: DataFrame, spec: CurationSpec) -> DataFrame:
    """Cast, trim and drop columns according to ``spec`` without filtering rows."""
    typed_df = cast_integers(df, spec.integer_columns)
    return trim_columns(typed_df, spec.trimmed_columns).drop(*spec.dropped_columns)


def curate(df: DataFrame, spec: CurationSpec) -> DataFrame:
    """Clean and deduplicate ``df`` in one scan and one shuffle.

    Incomplete rows are dropped first, so they are never chosen over a complete duplicate.
    """
    key = spec.key_for(df.columns)
    cleaned_df = normalize(drop_incomplete(df), spec)
    return deduplicate(cleaned_df, [*spec.scope, *key.expressions()], spec.preference())


def curate_with_counts(
    df: DataFrame,
    spec: CurationSpec,
    keys: Sequence[Column],
    completeness_check: Column | None = None,
) -> DataFrame:
    """Curate ``df`` and track row counts, for use with `select_curated_rows` and `stage_counts`.

    Each retained row records the size of its duplicate group, and the incomplete rows in each scope
    are aggregated into one extra row with their count. All counts for a run therefore come from a
    single shuffle. ``completeness_check`` overrides the default null check.
    """
    flagged_df = df.withColumn(
        _IS_COMPLETE,
        is_complete(df) if completeness_check is None else completeness_check,
    )
    group_keys = [
        *spec.scope,
        _IS_COMPLETE,
        *(when(col(_IS_COMPLETE), key) for key in keys),
    ]
    return deduplicate(
        normalize(flagged_df, spec), group_keys, spec.preference(), copies=_COPIES
    )


def select_curated_rows(counted_df: DataFrame) -> DataFrame:
    """Return the complete rows of a `curate_with_counts` result, without its helper columns."""
    return counted_df.filter(_IS_COMPLETE).drop(_IS_COMPLETE, _COPIES)


def stage_counts() -> list[Column]:
    """Return rows_read, rows_clean and rows_kept aggregates for a `curate_with_counts` result."""
    return [
        sum_where(_COPIES).alias("rows_read"),
        sum_where(_COPIES, where=col(_IS_COMPLETE)).alias("rows_clean"),
        count_if(_IS_COMPLETE).alias("rows_kept"),
    ]
