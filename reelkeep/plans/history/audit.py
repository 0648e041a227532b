"""Point-in-time queries and audit trails built from the change feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from reelkeep.functions.times import timestamp_literal
from reelkeep.operators.ordered import forward_fill
from reelkeep.plans.history import changes as feed
from reelkeep.schemas import RAW_FIELDS, WAREHOUSE_COLUMNS, WAREHOUSE_FIELDS
from reelkeep.sources.tables import read_table
from reelkeep.storage.scratch import self_contained

AUDIT_TIMESTAMP = datetime(2025, 10, 26, 11)


def rebuild_catalogue(
    published: DataFrame, changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a bitemporal view of the catalogue at ``as_of`` (UTC), with each title's change_id.

    Basis ``effective`` applies all changes made by then. Basis ``known`` applies only those also
    received by then, which is what readers saw at the time. Both are computed in one shuffle.
    """
    cutoff = timestamp_literal(as_of)
    effective_changes = changes.filter(col("changed_at") <= cutoff)
    states = feed.states_from_changes(effective_changes, "received_at").unionByName(
        feed.states_from_published(published).withColumn("received_at", cutoff)
    )
    state = struct(*feed.CHANGE_ORDER, "is_deleted", *WAREHOUSE_FIELDS)
    latest_states = (
        states.groupBy("show_id")
        .agg(
            F.max(state).alias("effective"),
            F.max(when(col("received_at") <= cutoff, state)).alias("known"),
        )
        .unpivot("show_id", None, "basis", "state")
        .select("basis", "show_id", "state.*")
    )
    return feed.get_active_titles(latest_states).select(
        "basis", *WAREHOUSE_COLUMNS, "change_id"
    )


@self_contained
def field_edits(changes: DataFrame) -> DataFrame:
    """Return one row per raw field that differs between consecutive upserts of a title.

    Changes are ordered by event time. Upserts separated by a delete are not compared.
    """

    def diff_field(name: str) -> Column:
        old = col("previous.record")[name]
        new = col("change.record")[name]
        diff = struct(
            lit(name).alias("field_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
        return when(~old.eqNullSafe(new), diff)

    record = when(feed.is_upsert(), struct(*RAW_FIELDS))
    timeline = (
        changes.filter(
            col("show_id").isNotNull() & (feed.is_upsert() | feed.is_delete())
        )
        .select(
            "show_id",
            *feed.CHANGE_ORDER,
            struct(record.alias("record")).alias("change")
        )
        .distinct()
    )
    return (
        forward_fill(
            timeline, ["show_id"], feed.CHANGE_ORDER, "change", into="previous"
        )
        .filter(col("change.record").isNotNull() & col("previous.record").isNotNull())
        .select("*", inline(array_compact(array(*map(diff_field, RAW_FIELDS)))))
        .select(
            "change_id", "field_name", "show_id", "changed_at", "old_value", "new_value"
        )
    )


def catalogue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the catalogue as of `AUDIT_TIMESTAMP`, on both the effective and known bases."""
    published = read_table(spark, data_dir, "titles_published")
    changes = read_table(spark, data_dir, "title_changes")
    return rebuild_catalogue(published, changes, AUDIT_TIMESTAMP)


def change_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level audit trail of the change feed, with old and new values."""
    return field_edits(read_table(spark, data_dir, "title_changes"))
