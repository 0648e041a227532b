"""Curation that quarantines rejected rows so that every input row is accounted for."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct, when

from reelkeep.functions.rows import null_column_names
from reelkeep.operators.cleaning import drop_incomplete, is_complete
from reelkeep.operators.curation import CurationSpec, normalize
from reelkeep.operators.dedup import deduplicate
from reelkeep.plans.curation.titles import TITLE_CURATION
from reelkeep.sources.tables import read_table
from reelkeep.storage.lake import Lake
from reelkeep.storage.scratch import Scratch
from reelkeep.storage.snapshots import SnapshotStore


def curate_with_quarantine(
    raw: DataFrame,
    spec: CurationSpec,
    processed: SnapshotStore,
    quarantine: SnapshotStore,
) -> None:
    """Publish the curated rows and quarantine all others unchanged, with a rejection reason.

    The reason is ``incomplete``, with the missing fields listed in null_columns, or ``duplicate``.
    Duplicates are found by an anti join on a generated row id. This distinguishes identical rows
    and avoids the skew that joining on the dedup key would cause for heavily duplicated titles.
    """
    keys = [*spec.scope, *spec.key_for(raw.columns).expressions()]
    cleaned_columns = {*spec.required_columns, *spec.dropped_columns}
    modified_columns = [name for name in raw.columns if name in cleaned_columns]
    with Scratch(raw.sparkSession, "rejects") as scratch:
        with_row_ids = scratch.save(
            drop_incomplete(raw).withColumn("_row", monotonically_increasing_id())
        )
        # For rows that are identical after cleaning, break ties on raw values before row ids.
        with_tiebreaker = with_row_ids.withColumn(
            "_raw", struct(*modified_columns, "_row")
        ).drop("_row")
        deduplicated = scratch.save(
            deduplicate(normalize(with_tiebreaker, spec), keys, spec.preference())
        )
        duplicates = with_row_ids.join(
            deduplicated.select("_raw._row"), "_row", "anti"
        ).drop("_row")
        rejected = raw.filter(~is_complete(raw)).unionByName(duplicates)
        reason = when(is_complete(raw), "duplicate").otherwise("incomplete")
        quarantine.publish(
            rejected.withColumns(
                {"reason": reason, "null_columns": null_column_names(raw.columns)}
            )
        )
        processed.publish(deduplicated.drop("_raw"))


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the main delivery and return the rejected rows with their rejection reasons."""
    lake = Lake.fresh(spark, "rejects")
    quarantine = lake.partitioned_store("quarantine", "reason")
    raw = read_table(spark, data_dir, "titles_raw")
    curate_with_quarantine(raw, TITLE_CURATION, lake.processed, quarantine)
    return quarantine.read()
