"""Table maintenance: partition rewrites, compaction, rollback and version expiry."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from reelkeep.functions.aggregates import content_digest
from reelkeep.operators.curation import curate
from reelkeep.plans.curation.titles import TITLE_CURATION
from reelkeep.plans.history.calendar import count_snapshot_rows
from reelkeep.sources.tables import create_literal_df, read_table
from reelkeep.storage.files import list_folder
from reelkeep.storage.lake import Lake
from reelkeep.storage.snapshots import PartitionedStore, SnapshotStore


def sync_partitions(table: PartitionedStore, incoming: DataFrame) -> DataFrame:
    """Sync a partitioned table to match ``incoming``, modifying only the partitions that differ.

    Returns one row per partition, with its partition_action (created, dropped, kept or rewritten),
    rows_before and rows_after. Partitions are compared by digest to avoid shuffling data rows.
    ``incoming`` is read twice and must have the same columns as the table, in the same order.
    """
    key = table.partition_by
    comparison = _compare_partitions(table.read(), incoming, key)
    partitions = comparison.collect()
    stale = [
        row[key]
        for row in partitions
        if row.partition_action in ("created", "rewritten")
    ]
    dropped = [
        row.folder_value for row in partitions if row.partition_action == "dropped"
    ]
    if stale or dropped:
        is_stale = col(key).isin(stale) | (col(key).isNull() & lit(None in stale))
        table.replace_partitions(
            incoming.filter(is_stale).hint("rebalance", key), drop=dropped
        )
    actions = create_literal_df(table.spark, partitions, comparison.schema)
    new_counts = table.read().groupBy(col(key).alias("stored_value")).count()
    return actions.join(
        new_counts, actions[key].eqNullSafe(new_counts.stored_value), "left"
    ).select(
        key,
        "partition_action",
        "rows_before",
        coalesce("count", lit(0)).alias("rows_after"),
    )


def _compare_partitions(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    def summarize(df: DataFrame, alias: str) -> DataFrame:
        summary = struct(count("*").alias("n_rows"), content_digest(df.columns))
        return df.groupBy(key).agg(summary.alias(alias))

    old, new = F.max("old"), F.max("new")
    action = (
        when(old.isNull(), "created")
        .when(new.isNull(), "dropped")
        .when(old == new, "kept")
        .otherwise("rewritten")
    )
    return (
        summarize(stored, "old")
        .unionByName(summarize(incoming, "new"), allowMissingColumns=True)
        .groupBy(key)
        .agg(
            action.alias("partition_action"),
            coalesce(old["n_rows"], lit(0)).alias("rows_before"),
        )
        .withColumn("folder_value", col(key).cast("string"))
    )


def count_data_files(table: PartitionedStore) -> dict[str | None, int]:
    """Return the number of Parquet files in each partition's folder."""

    def count_parquet_files(folder: str) -> int:
        return sum(
            entry.extension == "parquet" for entry in list_folder(table.locate(folder))
        )

    folders = table.partitions()
    with ThreadPoolExecutor() as pool:
        return dict(
            zip(folders, pool.map(count_parquet_files, folders.values()), strict=True)
        )


def compact_partitions(table: PartitionedStore, single_file: bool = True) -> None:
    """Compact all partitions that have multiple data files in a single job.

    With ``single_file``, each partition is written as exactly one file by one task. Otherwise,
    Spark coalesces small partitions and splits large ones to its advisory partition size. The old
    files are retained until their version expires.
    """
    key = table.partition_by
    folders = table.partitions()
    fragmented = [
        value for value, n_files in count_data_files(table).items() if n_files > 1
    ]
    if not fragmented:
        return
    df = table.read_folders(
        [folders[value] for value in fragmented], table.current().schema
    )
    table.replace_partitions(
        _repartition_by_value(df, key, fragmented)
        if single_file
        else df.hint("rebalance", key)
    )


def _repartition_by_value(
    df: DataFrame, key: str, values: Sequence[str | None]
) -> DataFrame:
    """Assign each value its own Spark partition to avoid skew from hash collisions."""
    partition_ids = create_literal_df(
        df.sparkSession, enumerate(values), "_task int, _value string"
    )
    join_condition = col(key).cast("string").eqNullSafe(col("_value"))
    joined = df.join(partition_ids, join_condition)
    return joined.repartitionById(len(values), col("_task")).drop("_task", "_value")


def publish_daily_versions(table: PartitionedStore, snapshots: DataFrame) -> None:
    """Publish each snapshot, oldest first, as a version of a table partitioned by snapshot_date.

    The input is written once, regardless of the number of days.
    """
    staged = table.stage(snapshots.hint("rebalance", "snapshot_date"))
    folders = {table.partition_of(folder): folder for folder in staged.folders}
    for day, n_rows in count_snapshot_rows(snapshots).items():
        tags = {"snapshot_date": day.isoformat(), "n_rows": n_rows}
        table.commit("load", [folders[day.isoformat()]], staged.schema, tags)


def describe_daily_versions(table: SnapshotStore) -> DataFrame:
    """Return the version history started by `publish_daily_versions`, with readable row counts."""
    history = table.history()
    entries = [
        (
            version.number,
            date.fromisoformat(version.tags["snapshot_date"]),
            version.operation,
            version.tags["n_rows"],
            version is history[-1],
            (
                table.read(version.number).count()
                if table.is_retained(version.number)
                else None
            ),
        )
        for version in history
    ]
    schema = (
        "version_no int, snapshot_date date, operation string, n_rows bigint, "
        "is_current boolean, readable_rows bigint"
    )
    return create_literal_df(table.spark, entries, schema)


def rewrite_changed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the catalogue by rewriting only the release_year partitions that changed."""
    lake = Lake.fresh(spark, "by_year")
    table = lake.partitioned_store("titles", "release_year")
    published = read_table(spark, data_dir, "titles_published")
    table.publish(published.hint("rebalance", "release_year"))
    lake.processed.publish(
        curate(read_table(spark, data_dir, "titles_raw"), TITLE_CURATION)
    )
    report = sync_partitions(table, lake.processed.read())
    table.expire(keep=1)
    return report


def rollback_and_expire_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish snapshots as versions, roll back the last load and retain the latest two versions."""
    table = Lake.fresh(spark, "versioned").partitioned_store("titles", "snapshot_date")
    publish_daily_versions(table, read_table(spark, data_dir, "title_snapshots"))
    if last_load := table.current():
        table.restore(max(last_load.number - 1, 1))
        table.expire(keep=2)
    return describe_daily_versions(table)
