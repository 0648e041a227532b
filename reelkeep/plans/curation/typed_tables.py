"""Apply the curation operators to non-catalogue tables whose columns are already typed."""

from pyspark.sql import DataFrame, SparkSession

from reelkeep.operators.curation import CurationSpec, curate
from reelkeep.operators.dedup import DedupKey, deduplicate
from reelkeep.sources.tables import read_table

EVENT_CURATION_SPEC = CurationSpec(
    keys=(
        DedupKey("user_and_type", ("user_id", "event_type"), caseless=("event_type",)),
    ),
    trimmed_columns=("event_type",),
    dropped_columns=("props",),
    newest_by="ts",
)


def curate_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest complete event per user and event type, treating NaN as missing."""
    return curate(read_table(spark, data_dir, "events"), EVENT_CURATION_SPEC)


def dedup_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line items by order and line number, and count the duplicates removed per key."""
    line_items = read_table(spark, data_dir, "lineitem")
    deduplicated = deduplicate(
        line_items, ["l_orderkey", "l_linenumber"], copies="n_copies"
    )
    return deduplicated.select(
        *line_items.columns, (deduplicated.n_copies - 1).alias("n_removed")
    )
