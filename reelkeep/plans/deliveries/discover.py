"""Inbox file discovery, change detection and source freshness checks."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from reelkeep.functions.aggregates import sum_where
from reelkeep.functions.times import timestamp_literal
from reelkeep.operators.ordered import forward_fill
from reelkeep.sources.archives import USABLE, inspect_archives
from reelkeep.sources.inbox import file_size, is_top_level, recency_rank
from reelkeep.sources.tables import read_table
from reelkeep.storage.scratch import materialize, self_contained


def summarize_inbox(
    inbox: DataFrame, suffixes: Sequence[str] = (".zip", ".csv")
) -> DataFrame:
    """Summarize top-level files by source and suffix: file count, total size and latest file."""
    summaries = [
        struct(
            lit(f"*{suffix}").alias("file_pattern"),
            count_if(is_top_level(suffix)).alias("n_files"),
            sum_where("_size", where=is_top_level(suffix)).alias("total_bytes"),
            F.max(recency_rank(suffix))["file_name"].alias("newest_name"),
            F.max(recency_rank(suffix))["modified_at"].alias("newest_at"),
        )
        for suffix in suffixes
    ]
    return (
        inbox.select(
            "source_name", "file_name", "modified_at", file_size(inbox).alias("_size")
        )
        .groupBy("source_name")
        .agg(array(*summaries).alias("_summaries"))
        .select("source_name", inline("_summaries"))
    )


@self_contained
def compare_with_previous(inbox: DataFrame) -> DataFrame:
    """Flag usable archives whose CSV checksum matches the source's previous usable archive.

    The extracted CSV is compared because an archive's bytes change whenever it is rebuilt.
    """
    usable = inspect_archives(inbox.filter(is_top_level(".zip"))).filter(
        col("status") == USABLE
    )
    current_archive = struct("archive_name", "sha256").alias("this")
    deliveries = materialize(
        usable.select("source_name", "modified_at", current_archive), "digests"
    )
    with_previous = forward_fill(
        deliveries, ["source_name"], ["modified_at", "this"], "this", "last"
    )
    return with_previous.select(
        "source_name",
        "this.archive_name",
        col("this.sha256").alias("csv_sha256"),
        col("last.archive_name").alias("previous_archive"),
        col("this.sha256").eqNullSafe(col("last.sha256")).alias("is_unchanged"),
    )


def compute_freshness(
    inbox: DataFrame, as_of: datetime | None = None, silent_after_days: int = 2
) -> DataFrame:
    """Return each source's total and usable archive counts and its latest usable archive's age.

    Ages are calendar days before ``as_of``, a UTC time that defaults to now. The status is
    ``silent`` if no archive arrived in the last ``silent_after_days``, ``failing`` if the latest
    is unusable, and ``healthy`` otherwise. Archives dated after ``as_of`` count only towards
    n_future, so clock skew cannot mask an inactive source.
    """
    now = timestamp_literal(as_of or datetime.now(UTC).replace(tzinfo=None))
    has_arrived = col("modified_at") <= now
    is_usable = has_arrived & (col("status") == USABLE)
    arrival = struct("modified_at", "archive_name", is_usable.alias("is_usable"))
    latest_arrival = F.max(when(has_arrived, arrival))
    last_usable_at = F.max(when(is_usable, col("modified_at")))

    def days_since(timestamp: Column) -> Column:
        return datediff(now.cast("date"), timestamp.cast("date"))

    is_active = days_since(latest_arrival["modified_at"]) <= silent_after_days
    status = when(is_active & latest_arrival["is_usable"], "healthy").when(
        is_active, "failing"
    )
    return (
        inspect_archives(inbox.filter(is_top_level(".zip")))
        .unionByName(inbox.select("source_name"), allowMissingColumns=True)
        .groupBy("source_name")
        .agg(
            status.otherwise("silent").alias("status"),
            count_if(has_arrived).alias("n_archives"),
            count_if(is_usable).alias("n_usable"),
            last_usable_at.alias("last_usable_at"),
            days_since(last_usable_at).alias("days_behind"),
            count_if(~has_arrived).alias("n_future"),
        )
    )


def discover_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ZIP and CSV files in each download folder and report the latest of each type."""
    return summarize_inbox(read_table(spark, data_dir, "inbox_files"))


def detect_unchanged_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries that match the source's previous CSV and therefore need no refresh."""
    return compare_with_previous(read_table(spark, data_dir, "inbox_files"))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's freshness and whether it is inactive or sending unusable archives."""
    return compute_freshness(read_table(spark, data_dir, "inbox_files"))
