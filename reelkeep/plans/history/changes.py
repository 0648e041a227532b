"""Validate change feed records and resolve the latest state of each title.

A title's *state* is its warehouse row plus an is_deleted flag and the changed_at and change_id of
the change that produced it. Deleted titles remain as tombstones so that a late-arriving older
upsert cannot restore them. A published row has no associated change and sorts before all changes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from reelkeep.functions.rows import all_not_null
from reelkeep.operators.curation import normalize
from reelkeep.operators.dedup import keep_max_per_key
from reelkeep.plans.curation.titles import TITLE_CURATION
from reelkeep.schemas import RAW_FIELDS, WAREHOUSE_COLUMNS
from reelkeep.storage.merge_table import MergeTable
from reelkeep.storage.snapshots import SnapshotStore

ACCEPTED = "accepted"
CHANGE_ORDER = ("changed_at", "change_id")


def is_upsert() -> Column:
    """Return whether a change is an upsert, which contains the title's full new record."""
    return col("change_kind") == "upsert"


def is_delete() -> Column:
    """Return whether a change deletes a title."""
    return col("change_kind") == "delete"


def verdict() -> Column:
    """Return ``accepted`` or the change's rejection reason: no_id, bad_kind or incomplete."""
    return (
        when(col("show_id").isNull(), "no_id")
        .when(is_delete() | (is_upsert() & all_not_null(RAW_FIELDS)), ACCEPTED)
        .when(is_upsert(), "incomplete")
        .otherwise("bad_kind")
    )


def get_accepted_changes(changes: DataFrame) -> DataFrame:
    """Return valid changes, normalized with the same rules as delivered titles."""
    return normalize(changes.filter(verdict() == ACCEPTED), TITLE_CURATION)


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return invalid changes unmodified, with the rejection reason in a verdict column."""
    return changes.withColumn("verdict", verdict()).filter(col("verdict") != ACCEPTED)


def states_from_changes(changes: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each accepted change to a title state, passing through ``extra_cols``."""
    is_deleted = is_delete().alias("is_deleted")
    return get_accepted_changes(changes).select(
        *WAREHOUSE_COLUMNS, *CHANGE_ORDER, is_deleted, *extra_cols
    )


def states_from_published(published: DataFrame) -> DataFrame:
    """Return the initial state of each published title, before any changes are applied."""
    return published.select(
        *WAREHOUSE_COLUMNS,
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(None).cast("bigint").alias("change_id"),
        lit(False).alias("is_deleted"),
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each title, regardless of arrival order or duplicates."""
    return keep_max_per_key(states, ["show_id"], CHANGE_ORDER)


def get_active_titles(states: DataFrame) -> DataFrame:
    """Return the non-deleted titles from the given latest states, with their change_id."""
    return states.filter(~col("is_deleted")).drop("changed_at", "is_deleted")


def get_state_table(store: SnapshotStore) -> MergeTable:
    """Return the catalogue state table that changes are merged into."""
    return MergeTable(store, combine=latest_states)
