"""Incrementally load the change feed into the catalogue, in batches by arrival week."""

from collections.abc import Iterator, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    struct,
    trunc,
)

from reelkeep.functions.times import timestamp_literal
from reelkeep.operators.skew import lookup_join
from reelkeep.plans.history import changes as feed
from reelkeep.sources.tables import create_literal_df, read_table
from reelkeep.storage.lake import Lake
from reelkeep.storage.merge_table import MergeTable, create_append_only_table
from reelkeep.storage.scratch import Scratch


class WeeklyLoadStats(NamedTuple):
    """Metrics for one load. A change is stale if an earlier load applied a newer one to its title."""

    week_start: date
    n_valid: int
    n_invalid: int
    n_stale: int
    n_inserted: int
    n_deleted: int
    rows_after: int


_LOAD_SCHEMA = (
    "week_start date, n_valid bigint, n_invalid bigint, n_stale bigint, "
    "n_inserted bigint, n_deleted bigint, rows_after bigint"
)


def load_new_changes(
    changes: DataFrame, table: MergeTable, quarantine: MergeTable
) -> DataFrame:
    """Merge new changes into a seeded table from `get_state_table` and return one row per load.

    Each load stores its latest received_at with its rows as a watermark, so an interrupted run
    resumes where it left off and a rerun is a no-op. ``changes`` must be complete up to its own
    latest received_at.
    """
    week_start = trunc(col("received_at").cast("date"), "week")
    new_changes = _filter_new_changes(changes, table).dropDuplicates(["change_id"])
    with Scratch(changes.sparkSession, "arrivals") as scratch:
        pending = scratch.save(
            new_changes.withColumn("week", week_start), partition_by="week"
        )
        weeks = sorted(_summarize_weeks(pending).collect())
        if weeks:
            rejected = feed.rejected_changes(
                _filter_new_changes(pending, quarantine)
            ).drop("week")
            quarantine.merge(rejected, _format_watermark(weeks[-1].last_receipt))
        load_stats = list(
            _load_weeks(feed.states_from_changes(pending, "week"), weeks, table)
        )
    return create_literal_df(changes.sparkSession, load_stats, _LOAD_SCHEMA)


def _load_weeks(
    states: DataFrame, weeks: Sequence[Row], table: MergeTable
) -> Iterator[WeeklyLoadStats]:
    merge_stats = {
        week: counts
        for week, *counts in _compute_weekly_merge_stats(states, table).collect()
    }
    n_titles = _count_titles(table)
    for week, max_received_at, n_valid, n_invalid in weeks:
        batch = states.filter(col("week") == week).drop("week")
        n_stale, n_inserted, n_deleted = merge_stats.get(week, (0, 0, 0))
        n_titles += n_inserted - n_deleted
        table.merge(
            batch, _format_watermark(max_received_at), tags={"n_titles": n_titles}
        )
        yield WeeklyLoadStats(
            week, n_valid, n_invalid, n_stale, n_inserted, n_deleted, n_titles
        )


def _format_watermark(received_at: datetime) -> str:
    return received_at.isoformat(timespec="microseconds")


def _filter_new_changes(changes: DataFrame, table: MergeTable) -> DataFrame:
    if table.position is None:
        return changes
    watermark = timestamp_literal(datetime.fromisoformat(table.position))
    return changes.filter(col("received_at") > watermark)


def _summarize_weeks(pending: DataFrame) -> DataFrame:
    is_valid = feed.verdict() == feed.ACCEPTED
    return pending.groupBy("week").agg(
        F.max("received_at").alias("last_receipt"),
        count_if(is_valid),
        count_if(~is_valid),
    )


def _count_titles(table: MergeTable) -> int:
    stored_count = table.store.current_tag("n_titles")
    return (
        feed.get_active_titles(table.read()).count()
        if stored_count is None
        else stored_count
    )


def _compute_weekly_merge_stats(states: DataFrame, table: MergeTable) -> DataFrame:
    """Count the stale ``states``, inserted titles and deleted titles for each week.

    The table is read once, filtered to the affected IDs. A window over one row per ID and week
    then derives each title's state before and after each load.
    """
    change_metadata = struct(*feed.CHANGE_ORDER, "is_deleted").alias("change")
    changes = states.select("show_id", "week", change_metadata)
    stored = table.store.read().join(
        changes.select("show_id").distinct(), "show_id", "semi"
    )
    window = Window.partitionBy("show_id").orderBy(asc_nulls_first("week"))
    timeline = (
        changes.unionByName(
            stored.select("show_id", change_metadata), allowMissingColumns=True
        )
        .groupBy("show_id", "week")
        .agg(F.max("change").alias("latest"))
        .withColumn("after", F.max("latest").over(window))
        .withColumn("before", lag("after").over(window))
    )
    is_latest = col("change") == col("after")
    was_active = coalesce(~col("before.is_deleted"), lit(False))
    is_active = ~col("after.is_deleted")
    return (
        lookup_join(changes, timeline, ["show_id", "week"])
        .groupBy("week")
        .agg(
            count_if(col("change") < col("before")),
            count_if(is_latest & is_active & ~was_active),
            count_if(is_latest & was_active & ~is_active),
        )
    )


def load_changes_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the published catalogue in weekly batches and report each load."""
    lake = Lake.fresh(spark, "weekly")
    table = feed.get_state_table(lake.store("catalogue"))
    table.seed(
        feed.states_from_published(read_table(spark, data_dir, "titles_published"))
    )
    changes = read_table(spark, data_dir, "title_changes")
    return load_new_changes(
        changes, table, create_append_only_table(lake.store("quarantine"))
    )
