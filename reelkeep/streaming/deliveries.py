"""Ingest archives and CSV files as they arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size, struct
from pyspark.sql.streaming import DataStreamWriter

from reelkeep.functions import csv
from reelkeep.schemas import CSV_TEXT_SCHEMA, INBOX_SCHEMA, RAW_COLUMNS
from reelkeep.sources.archives import USABLE, land_archives
from reelkeep.sources.csv_texts import parse_texts
from reelkeep.sources.inbox import is_top_level
from reelkeep.sources.tables import read_table
from reelkeep.storage.lake import Lake
from reelkeep.storage.merge_table import MergeTable, create_append_only_table
from reelkeep.storage.raw_zone import FROM_ARCHIVE, RawZone
from reelkeep.storage.scratch import Scratch
from reelkeep.streaming.runner import (
    read_file_sink,
    replay,
    to_batches,
    build_file_sink,
)


def _get_newest_per_source(landings: DataFrame) -> DataFrame:
    archive_metadata = struct(
        "modified_at", "archive_name", "member_name", "n_bytes", "sha256"
    )
    return (
        landings.groupBy("source_name")
        .agg(
            F.max(archive_metadata).alias("newest"), F.sum("n_usable").alias("n_usable")
        )
        .select("source_name", "newest.*", "n_usable")
        .select(*landings.columns)
    )


def get_landing_table(lake: Lake) -> MergeTable:
    """Return the table tracking each source's currently landed archive and usable archive count."""
    return MergeTable(lake.store("landings"), combine=_get_newest_per_source)


def land_arriving_archives(inbox: DataFrame, lake: Lake) -> list[DataStreamWriter]:
    """Land the CSV from each source's latest usable archive in the raw zone.

    Unusable archives and late-arriving older ones never overwrite it. Unusable archives
    are recorded in ``unusable_archives``.
    """
    landings = get_landing_table(lake)
    unusable_table = create_append_only_table(lake.store("unusable_archives"))
    is_usable = col("status") == USABLE

    def land_batch(batch_df: DataFrame, batch_id: int) -> None:
        if landings.has_merged(batch_id):
            return
        with Scratch(lake.spark, "unpacked") as scratch:
            # Stage the CSVs first, since an archive can only be validated by extracting it.
            staging_zone = RawZone(lake.spark, scratch.folder())
            extracted_df = scratch.save(
                land_archives(batch_df, staging_zone, one_per_source=False)
            )
            results_df = extracted_df.drop("raw_path")
            rejected_df = results_df.filter(~is_usable).drop(
                "member_name", "n_bytes", "sha256"
            )
            unusable_table.merge(rejected_df, batch_id)
            usable_df = results_df.filter(is_usable).drop("status")
            usable_df = usable_df.withColumn("n_usable", lit(1).cast("bigint"))
            candidates_df = (
                usable_df.unionByName(landings.store.read())
                if landings.exists()
                else usable_df
            )
            join_keys = ["source_name", "archive_name", "modified_at"]
            latest_df = extracted_df.filter(is_usable).join(
                _get_newest_per_source(candidates_df), join_keys, "semi"
            )
            column_mapping = {"member_name": "file_name", "raw_path": "file_path"}
            lake.raw.land(latest_df.withColumnsRenamed(column_mapping), FROM_ARCHIVE)
            # Record the batch last, so it is landed again on retry if it fails before this point.
            landings.merge(usable_df, batch_id)

    return [
        to_batches(inbox.filter(is_top_level(".zip")), lake, "landings", land_batch)
    ]


def append_arriving_csv(
    files: DataFrame, lake: Lake, renames: Mapping[str, str] | None = None
) -> list[DataStreamWriter]:
    """Append each file's records and source metadata to ``records``, partitioned by landing date.

    ``arrivals`` gets one row per file, so files without records are also tracked.
    ``renames`` maps source-specific column names to the canonical ones.
    """
    dated_df = files.withColumn("landed_on", col("landed_at").cast("date"))
    n_lines = size(F.filter(csv.split_lines(col("csv_text")), csv.has_content))
    arrivals_df = dated_df.withColumn("is_empty", n_lines <= 1).drop("csv_text")
    records_df = parse_texts(dated_df, RAW_COLUMNS, renames=renames)
    return [
        build_file_sink(records_df, lake, "records").partitionBy("landed_on"),
        build_file_sink(arrivals_df, lake, "arrivals"),
    ]


def count_arrivals_by_day(lake: Lake) -> DataFrame:
    """Count the files and records written by `append_arriving_csv` per landing date."""
    file_counts_df = (
        read_file_sink(lake, "arrivals", "landed_on date, is_empty boolean")
        .groupBy("landed_on")
        .agg(count("*").alias("n_files"), count_if("is_empty").alias("n_empty_files"))
    )
    record_counts_df = (
        read_file_sink(lake, "records", "landed_on date, is_complete boolean")
        .groupBy("landed_on")
        .agg(count("*").alias("n_records"), count_if("is_complete").alias("n_complete"))
    )
    return file_counts_df.join(record_counts_df, "landed_on", "left").fillna(0)


def stream_land_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inbox and land each source's latest usable archive in the raw zone."""
    lake = Lake.fresh(spark, "streamed_archives")
    inbox = read_table(spark, data_dir, "inbox_files")
    replay(land_arriving_archives, lake, inbox, INBOX_SCHEMA, arrived_at="modified_at")
    return get_landing_table(lake).read()


def stream_csv_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw-zone files into one table of records and count each day's arrivals."""
    lake = Lake.fresh(spark, "streamed_csv")
    files = read_table(spark, data_dir, "raw_csv_files")
    replay(append_arriving_csv, lake, files, CSV_TEXT_SCHEMA, arrived_at="landed_at")
    return count_arrivals_by_day(lake)
