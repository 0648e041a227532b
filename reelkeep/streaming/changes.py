"""Clean the change feed and apply it to the catalogue as it arrives."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from reelkeep.plans.history import changes as feed
from reelkeep.schemas import CHANGE_SCHEMA
from reelkeep.sources.tables import read_table
from reelkeep.storage.daily_table import DailyTable
from reelkeep.storage.lake import Lake
from reelkeep.storage.merge_table import MergeTable
from reelkeep.storage.scratch import cached, materialize
from reelkeep.streaming.runner import StreamingJob, replay, to_batches


def replay_changes(job: StreamingJob, lake: Lake, data_dir: str) -> None:
    """Replay the stored change feed through a streaming job."""
    changes = read_table(lake.spark, data_dir, "title_changes")
    replay(job, lake, changes, CHANGE_SCHEMA, arrived_at="received_at")


def get_change_table(lake: Lake, name: str) -> DailyTable:
    """Return a table of changes partitioned by the date of ``changed_at``.

    A redelivery repeats the whole row, so however late it arrives, it maps to the same partition.
    """
    return DailyTable(lake, name, "changed_at")


def merge_deduplicated_changes(
    changes: DataFrame,
    lake: Lake,
    name: str,
    table: MergeTable,
    summarize: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataStreamWriter:
    """Merge ``summarize(batch_df, new_df)`` into a table, deduplicating ``new_df`` across batches."""
    seen_table = get_change_table(lake, f"{name}_seen")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_df = materialize(seen_table.unseen(batch_df, "change_id"), name)
            table.merge(summarize(batch_df, new_df), batch_id)
        # Mark changes as seen last, so a batch that fails earlier still treats them as new on retry.
        seen_table.append(new_df.select("change_id", "changed_at"), batch_id)

    return to_batches(changes, lake, name, merge_batch)


def _append_deduplicated(
    changes: DataFrame, lake: Lake, name: str, batch_id: int
) -> None:
    table = get_change_table(lake, name)
    table.append(table.unseen(changes, "change_id"), batch_id)


def clean_arriving_changes(changes: DataFrame, lake: Lake) -> list[DataStreamWriter]:
    """Append each change once: cleaned to ``clean_changes``, or raw to ``rejected_changes``."""

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        # All deliveries of a change get the same verdict, so each output is deduplicated separately.
        with cached(batch_df):
            _append_deduplicated(
                feed.get_accepted_changes(batch_df), lake, "clean_changes", batch_id
            )
            _append_deduplicated(
                feed.rejected_changes(batch_df), lake, "rejected_changes", batch_id
            )

    return [to_batches(changes, lake, "clean_changes", route_batch)]


def read_change_verdicts(lake: Lake) -> DataFrame:
    """Return every stored change with its verdict, plus the title and year for accepted upserts."""
    common_cols = ("change_id", "show_id", "change_kind", "changed_at")
    upsert_cols = (
        when(feed.is_upsert(), col(c)).alias(c) for c in ("title", "release_year")
    )
    clean_df = get_change_table(lake, "clean_changes").read()
    accepted_df = clean_df.select(
        *common_cols, lit(feed.ACCEPTED).alias("verdict"), *upsert_cols
    )
    rejected_df = (
        get_change_table(lake, "rejected_changes")
        .read()
        .select(*common_cols, "verdict")
    )
    return rejected_df.unionByName(accepted_df, allowMissingColumns=True)


def apply_arriving_changes(changes: DataFrame, lake: Lake) -> list[DataStreamWriter]:
    """Merge upserts and deletes into the state table ``catalogue``; the rest go to ``quarantine``.

    Neither table needs to track past deliveries. The latest change per title takes precedence
    regardless of duplicates or arrival order, and the quarantine is deduplicated on read.
    """
    catalogue = feed.get_state_table(lake.store("catalogue"))
    quarantine = get_quarantine_table(lake)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            catalogue.merge(feed.states_from_changes(batch_df), batch_id)
            quarantine.merge(feed.rejected_changes(batch_df), batch_id)

    return [to_batches(changes, lake, "catalogue", apply_batch)]


def get_quarantine_table(lake: Lake) -> MergeTable:
    """Return the table of distinct changes rejected by `apply_arriving_changes`, with verdicts."""
    return MergeTable(lake.store("quarantine"), combine=lambda df: df.distinct())


def stream_clean_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed, dropping duplicates and quarantining invalid changes."""
    lake = Lake.fresh(spark, "streamed_changes")
    replay_changes(clean_arriving_changes, lake, data_dir)
    return read_change_verdicts(lake)


def stream_upsert_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change stream to the published catalogue and return the active titles."""
    lake = Lake.fresh(spark, "streamed_catalogue")
    catalogue = feed.get_state_table(lake.store("catalogue"))
    catalogue.seed(
        feed.states_from_published(read_table(spark, data_dir, "titles_published"))
    )
    replay_changes(apply_arriving_changes, lake, data_dir)
    return feed.get_active_titles(catalogue.read())
