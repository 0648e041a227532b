"""Title version history, churn and change data capture (CDC) from daily full snapshots.

A title has at most one row per snapshot, so per-title window partitions are bounded by the number
of snapshots.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from reelkeep.plans.history.calendar import build_snapshot_calendar
from reelkeep.schemas import WAREHOUSE_FIELDS
from reelkeep.sources.tables import read_table
from reelkeep.storage.lake import Lake

_CHANGE_TYPES = ("new", "returned", "changed", "unchanged")


def _with_change_type(snapshots: DataFrame) -> DataFrame:
    """Join the snapshot calendar and classify each row against the title's previous row."""
    title_window = Window.partitionBy("show_id").orderBy("snapshot_date")
    last_seen_date = lag("snapshot_date").over(title_window)
    content = struct(*WAREHOUSE_FIELDS)
    change_type = (
        when(last_seen_date.isNull(), "new")
        .when(last_seen_date != col("previous_date"), "returned")
        .when(lag("content").over(title_window) != col("content"), "changed")
        .otherwise("unchanged")
    )
    return (
        snapshots.select("snapshot_date", "show_id", content.alias("content"))
        .join(build_snapshot_calendar(snapshots), "snapshot_date")
        .withColumn("movement", change_type)
    )


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one row per title version.

    A version covers consecutive snapshots in which the title is present and unchanged. It is valid
    from valid_from (inclusive) to valid_to (exclusive), which is null for the current version.
    Days without a snapshot do not close a version.
    """
    title_window = Window.partitionBy("show_id").orderBy("snapshot_date")
    version_no = count_if(col("movement") != "unchanged").over(title_window).cast("int")
    return (
        _with_change_type(snapshots)
        .withColumn("version_no", version_no)
        .groupBy("show_id", "version_no")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            max_by("next_date", "snapshot_date").alias("valid_to"),
            first("content").alias("content"),
        )
        .select("show_id", "version_no", "valid_from", "valid_to", "content.*")
    )


def compute_churn(snapshots: DataFrame) -> DataFrame:
    """Count new, returned, changed, unchanged and removed titles per snapshot."""
    n_retained = col("n_changed") + col("n_unchanged")
    return (
        _with_change_type(snapshots)
        .groupBy("snapshot_date", "previous_rows")
        .agg(
            count("*").alias("n_titles"),
            *(
                count_if(col("movement") == kind).alias(f"n_{kind}")
                for kind in _CHANGE_TYPES
            ),
        )
        .withColumn("n_removed", col("previous_rows") - n_retained)
        .drop("previous_rows")
    )


def build_change_feed(snapshots: DataFrame) -> DataFrame:
    """Build a CDC feed of upserts and deletes by diffing consecutive snapshots.

    Every row of the first snapshot is an upsert. Upserts contain the full new row; deletes contain
    only the id.
    """
    title_window = Window.partitionBy("show_id").orderBy("snapshot_date")
    is_deleted_next = (
        ~lead("snapshot_date").over(title_window).eqNullSafe(col("next_date"))
    )
    change_dates = _with_change_type(snapshots).select(
        "show_id",
        "content",
        when(col("movement") != "unchanged", col("snapshot_date")).alias("upsert"),
        when(is_deleted_next, col("next_date")).alias("delete"),
    )
    return (
        change_dates.unpivot(
            ["show_id", "content"], None, "change_kind", "snapshot_date"
        )
        .filter(col("snapshot_date").isNotNull())
        .withColumn("content", when(col("change_kind") == "upsert", col("content")))
        .select("snapshot_date", "change_kind", "show_id", "content.*")
    )


def title_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an SCD Type 2 table of title versions built from the daily snapshots."""
    history_store = Lake.fresh(spark, "versions").store("history")
    history_store.publish(
        build_version_history(read_table(spark, data_dir, "title_snapshots"))
    )
    return history_store.read()


def daily_catalogue_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's new, returned, changed, unchanged and removed titles."""
    return compute_churn(read_table(spark, data_dir, "title_snapshots"))


def snapshots_to_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the daily snapshots to upserts and deletes for incremental loads."""
    return build_change_feed(read_table(spark, data_dir, "title_snapshots"))
