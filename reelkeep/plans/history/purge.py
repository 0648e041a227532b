"""Purge deleted titles from every stored table, including earlier versions."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from reelkeep.functions.aggregates import sum_where
from reelkeep.operators.dedup import keep_max_per_key
from reelkeep.operators.skew import lookup_join
from reelkeep.plans.history import changes as feed
from reelkeep.sources.tables import create_literal_df, read_table
from reelkeep.storage.lake import Lake
from reelkeep.storage.scratch import Scratch
from reelkeep.storage.snapshots import SnapshotStore

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint, "
    "ids_affected bigint"
)


def get_deleted_ids(changes: DataFrame) -> DataFrame:
    """Return each show_id whose latest valid change is a delete."""
    states = feed.states_from_changes(changes).select(
        "show_id", *feed.CHANGE_ORDER, "is_deleted"
    )
    latest = keep_max_per_key(states, ["show_id"], feed.CHANGE_ORDER)
    return latest.filter("is_deleted").select("show_id")


def purge(stores: Mapping[str, SnapshotStore], feed_name: str) -> DataFrame:
    """Remove all rows for IDs deleted in ``stores[feed_name]`` and return counts per store.

    The feed retains those IDs' tombstones, which contain no title data. The IDs therefore stay
    deleted, so an interrupted purge can be retried and reruns are idempotent. Each store
    atomically publishes its remaining rows and then expires all earlier versions. Expired files
    are deleted if this run wrote them, and otherwise logged for their owner to delete.
    """
    spark = stores[feed_name].spark
    with Scratch(spark, "purge") as scratch:
        deleted_ids = scratch.save(get_deleted_ids(stores[feed_name].read()))
        report = []
        for name, store in stores.items():
            is_exempt = feed.is_delete() if name == feed_name else lit(False)
            report.append((name, *_purge(store, deleted_ids, is_exempt)))
    return create_literal_df(spark, report, _REPORT_SCHEMA)


def _purge(
    store: SnapshotStore, deleted_ids: DataFrame, is_exempt: Column
) -> tuple[int, int, int, int]:
    df = store.read()
    n_before = df.count()
    purge_counts = (
        df.filter(~is_exempt)
        .groupBy("show_id")
        .count()
        .join(deleted_ids, "show_id", "semi")
    )
    n_removed, n_ids = purge_counts.agg(sum_where("count"), count("*")).collect()[0]
    if n_removed:
        flagged = lookup_join(
            df, deleted_ids.withColumn("_gone", lit(1)), ["show_id"], "left"
        )
        retained = flagged.filter(col("_gone").isNull() | is_exempt).select(*df.columns)
        store.publish(retained, store.current().tags)
    for folder in store.expire(keep=1):
        log.warning("%s may still hold withdrawn titles and should be deleted", folder)
    return n_before, n_removed, store.read().count(), n_ids


def purge_deleted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge deleted titles from copies of the raw zone, snapshots, warehouse and change feed."""
    lake = Lake.fresh(spark, "purged")
    table_names = ("titles_raw", "title_snapshots", "titles_published", "title_changes")
    stores = {name: lake.store(name) for name in table_names}
    for name, store in stores.items():
        store.publish(read_table(spark, data_dir, name))
    return purge(stores, feed_name="title_changes")
