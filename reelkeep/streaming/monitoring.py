"""Monitor the change feed: data quality metrics, edit sessions and reinstated titles."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from reelkeep.functions.aggregates import sum_where
from reelkeep.functions.rows import all_not_null
from reelkeep.functions.times import descending_time_key
from reelkeep.operators.dedup import deduplicate
from reelkeep.operators.ordered import forward_fill
from reelkeep.operators.skew import lookup_join
from reelkeep.plans.history.changes import is_delete, is_upsert
from reelkeep.storage.daily_table import DailyTable
from reelkeep.storage.lake import Lake
from reelkeep.storage.merge_table import MergeTable
from reelkeep.storage.scratch import cached
from reelkeep.streaming.changes import (
    get_change_table,
    merge_deduplicated_changes,
    replay_changes,
)
from reelkeep.streaming.runner import to_batches

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"
LATENESS_THRESHOLD = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)
RETURN_PERIOD = timedelta(hours=168)

_QUALITY_COUNTS = ("n_rows", "n_changes", "n_deletes", "n_incomplete", "n_late")


def get_quality_table(lake: Lake) -> MergeTable:
    """Return the table of feed volume and quality metrics per sliding window of changed_at."""
    agg_exprs = [sum_where(name).alias(name) for name in _QUALITY_COUNTS]
    store = lake.store("quality_windows")
    return MergeTable(
        store, combine=lambda df: df.groupBy("window_start").agg(*agg_exprs)
    )


def count_feed_quality(changes: DataFrame, lake: Lake) -> list[DataStreamWriter]:
    """Update the quality table. n_rows includes duplicates; other metrics count each change once."""
    flags = {
        "n_changes": lit(True),
        "n_deletes": is_delete(),
        "n_incomplete": is_upsert() & ~all_not_null(changes.columns),
        "n_late": col("received_at") - col("changed_at") > LATENESS_THRESHOLD,
    }
    flagged_df = changes.select(
        "change_id",
        "changed_at",
        *(flag.cast("bigint").alias(name) for name, flag in flags.items()),
    )

    def assign_windows(batch_df: DataFrame, new_df: DataFrame) -> DataFrame:
        deliveries_df = batch_df.select(
            "changed_at", lit(1).cast("bigint").alias("n_rows")
        )
        window_start = window("changed_at", WINDOW_LENGTH, WINDOW_SLIDE)["start"].alias(
            "window_start"
        )
        return new_df.unionByName(deliveries_df, allowMissingColumns=True).select(
            window_start, *_QUALITY_COUNTS
        )

    table = get_quality_table(lake)
    return [
        merge_deduplicated_changes(
            flagged_df, lake, "quality_windows", table, assign_windows
        )
    ]


def merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge each title's edit spans into sessions when they are at most `SESSION_GAP` apart.

    Spans that start in the same gap-sized time bucket always share a session and are pre-aggregated.
    This bounds the window sort per title by the number of buckets, regardless of its edit count.
    """
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_changes").alias("n_changes"),
        F.sum("n_deletes").alias("n_deletes"),
    ]
    time_bucket = window("first_at", f"{SESSION_GAP.total_seconds():.0f} seconds")
    title_window = Window.partitionBy("show_id").orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        title_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("show_id", time_bucket)
        .agg(*agg_exprs)
        .withColumn("after_pause", col("first_at") - prev_max_end > SESSION_GAP)
        .withColumn("session_no", count_if("after_pause").over(title_window))
        .groupBy("show_id", "session_no")
        .agg(*agg_exprs)
        .drop("session_no")
    )


def get_session_table(lake: Lake) -> MergeTable:
    """Return the session table, with one row per title and edit session."""
    return MergeTable(lake.store("edit_sessions"), combine=merge_sessions)


def track_edit_sessions(changes: DataFrame, lake: Lake) -> list[DataStreamWriter]:
    """Merge deduplicated changes into the session table. A late change may combine two sessions."""
    spans = changes.filter(col("show_id").isNotNull()).select(
        "change_id",
        "changed_at",
        "show_id",
        col("changed_at").alias("first_at"),
        col("changed_at").alias("last_at"),
        lit(1).cast("bigint").alias("n_changes"),
        is_delete().cast("bigint").alias("n_deletes"),
    )

    def get_new_spans(_: DataFrame, new_df: DataFrame) -> DataFrame:
        return new_df.drop("change_id", "changed_at")

    return [
        merge_deduplicated_changes(
            spans, lake, "edit_sessions", get_session_table(lake), get_new_spans
        )
    ]


def match_deletes_to_upserts(events_df: DataFrame) -> DataFrame:
    """Match each delete to its title's first strictly later upsert within `RETURN_PERIOD`.

    Forward-filling upserts in reverse time order finds that match without joining each delete
    to every upsert in its period.
    """
    upsert = when(col("is_upsert"), struct("change_id", "changed_at"))
    # Sort deletes first on ties, so they do not match upserts with the same timestamp.
    sort_key = struct(
        descending_time_key(col("changed_at")), "is_upsert", bitwise_not("change_id")
    )
    filled_df = forward_fill(
        events_df.withColumns({"upsert": upsert, "backwards": sort_key}),
        keys=["show_id"],
        order_by=["backwards"],
        value="upsert",
        into="next",
    )
    matched_upsert = when(
        col("next.changed_at") - col("changed_at") <= RETURN_PERIOD, col("next")
    )
    return filled_df.filter(~col("is_upsert")).select(
        col("change_id").alias("delete_id"),
        "show_id",
        col("changed_at").alias("deleted_at"),
        matched_upsert["change_id"].alias("return_id"),
        matched_upsert["changed_at"].alias("returned_at"),
    )


def get_return_table(lake: Lake) -> MergeTable:
    """Return the table with one row per delete and its earliest reinstatement across batches."""
    return MergeTable(
        lake.store("returns"),
        combine=lambda df: deduplicate(
            df, ["delete_id"], order_by=[col("returned_at")]
        ),
    )


def get_candidate_events(batch_df: DataFrame, event_table: DailyTable) -> DataFrame:
    """Return the distinct stored events that could match the batch's events, including its own.

    Each event looks up its own title within `RETURN_PERIOD` of its date. A late event therefore
    adds only nearby date partitions to the scan, not all those in between.
    """
    day_offsets = range(-RETURN_PERIOD.days, RETURN_PERIOD.days + 1)
    days = {
        day + timedelta(offset)
        for day in event_table.days_of(batch_df)
        if day
        for offset in day_offsets
    }
    event_date = col("changed_at").cast("date")
    lookup_date = explode(
        sequence(
            date_add(event_date, day_offsets[0]), date_add(event_date, day_offsets[-1])
        )
    )
    join_keys_df = batch_df.select("show_id", lookup_date.alias("on")).distinct()
    events_df = event_table.read(days).withColumn("on", event_date)
    return (
        lookup_join(events_df, join_keys_df, ["show_id", "on"], "semi")
        .drop("on")
        .distinct()
    )


def track_returns(changes: DataFrame, lake: Lake) -> list[DataStreamWriter]:
    """Update the ``returns`` table, whether a delete or its reinstatement arrives first."""
    event_table = get_change_table(lake, "events")
    return_table = get_return_table(lake)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            event_table.append(batch_df.distinct(), batch_id)
            return_table.merge(
                match_deletes_to_upserts(get_candidate_events(batch_df, event_table)),
                batch_id,
            )

    events_df = changes.filter(
        col("show_id").isNotNull() & (is_upsert() | is_delete())
    ).select("show_id", "changed_at", "change_id", is_upsert().alias("is_upsert"))
    return [to_batches(events_df, lake, "returns", match_batch)]


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and measure volume, duplicates, completeness and lateness per sliding window."""
    lake = Lake.fresh(spark, "feed_quality")
    replay_changes(count_feed_quality, lake, data_dir)
    return get_quality_table(lake).read()


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and sessionize each title's changes to detect runaway updates."""
    lake = Lake.fresh(spark, "edit_sessions")
    replay_changes(track_edit_sessions, lake, data_dir)
    return get_session_table(lake).read()


def stream_reinstated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and match each delete to the title's reinstatement within a week, if any."""
    lake = Lake.fresh(spark, "returns")
    replay_changes(track_returns, lake, data_dir)
    return get_return_table(lake).read()
