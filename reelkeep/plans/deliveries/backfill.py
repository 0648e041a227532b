"""Backfill the processed snapshot history from all retained archives."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelkeep.plans.deliveries.transform import curate_files
from reelkeep.sources.archives import USABLE, land_archives
from reelkeep.sources.inbox import is_top_level
from reelkeep.sources.tables import read_table
from reelkeep.storage.lake import Lake
from reelkeep.storage.raw_zone import RawZone
from reelkeep.storage.scratch import Scratch

log = logging.getLogger(__name__)

_DELIVERY_COLUMNS = ("source_name", "archive_name", "delivered_on")


def backfill(
    inbox: DataFrame, lake: Lake, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Curate every usable archive into the lake's ``history`` and return row counts per archive.

    The history is partitioned by delivery date and fully overwritten, so reruns are idempotent.
    Unusable archives are listed with the reason in ``reports/skipped_archives``.
    ``renames`` maps source column names to the standard names.
    """
    archives = inbox.filter(is_top_level(".zip"))
    skipped_store = lake.store("reports/skipped_archives")
    report_store = lake.store("reports/backfill")
    is_usable = col("status") == USABLE
    with Scratch(lake.spark, "backfill") as scratch:
        staging_zone = RawZone(lake.spark, scratch.folder())
        landing_results = scratch.save(
            land_archives(archives, staging_zone, one_per_source=False)
        )
        skipped_store.publish(
            landing_results.filter(~is_usable).select(
                "source_name", "archive_name", "status"
            )
        )
        files = landing_results.filter(is_usable).withColumn(
            "delivered_on", col("modified_at").cast("date")
        )
        with curate_files(staging_zone, files, _DELIVERY_COLUMNS, renames) as curated:
            history = lake.partitioned_store("history", "delivered_on")
            history.publish(curated.rows.hint("rebalance", "delivered_on"))
            report_store.publish(curated.report)
    log.info("archives that were skipped are listed in %s", skipped_store.path)
    return report_store.read()


def backfill_archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all retained archives, not only the latest, and return row counts for each."""
    report = backfill(
        read_table(spark, data_dir, "inbox_files"), Lake.fresh(spark, "backfill")
    )
    return report.select(*_DELIVERY_COLUMNS, "rows_read", "rows_clean", "rows_kept")
