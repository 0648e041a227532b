"""Ingest inbox files into the raw zone, the first stage of a refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from reelkeep.sources import archives
from reelkeep.sources.inbox import (
    is_top_level,
    select_top_file_per_source,
    recency_rank,
)
from reelkeep.sources.tables import read_table
from reelkeep.storage.files import qualify, safe_name
from reelkeep.storage.lake import Lake
from reelkeep.storage.raw_zone import RawZone
from reelkeep.storage.scratch import Scratch, materialize

LANDED = "landed"


def land_newest_archives(inbox: DataFrame, zone: RawZone) -> DataFrame:
    """Run `unpack_newest_archives` and save the result as the zone's manifest."""
    with Scratch(zone.spark, "landing"):
        return zone.record(unpack_newest_archives(inbox, zone))


def unpack_newest_archives(inbox: DataFrame, zone: RawZone) -> DataFrame:
    """Build a lazy plan that lands the latest CSV from each source's latest archive.

    Returns one row per source with status ``landed``, ``no_archive``, ``bad_archive`` or
    ``no_csv``. There is no fallback to an older archive, as that would make stale data look fresh.
    """
    landing_results = archives.land_archives(
        select_top_file_per_source(inbox, recency_rank(".zip")), zone
    )
    status = (
        when(col("status") == archives.USABLE, LANDED)
        .when(col("status").isin(archives.DAMAGED, archives.UNSAFE), "bad_archive")
        .otherwise(col("status"))
    )
    metadata_columns = ("archive_name", "member_name", "n_bytes", "sha256", "raw_path")
    return landing_results.select(
        "source_name", status.alias("status"), *metadata_columns
    )


def land_loose_files(
    inbox: DataFrame, zone: RawZone, requested_name: str, fallback_name: str
) -> DataFrame:
    """Land each source's ``requested_name`` file, or ``fallback_name`` if it is missing."""
    file_name = col("file_name")
    priority = when(file_name == requested_name, 2).when(file_name == fallback_name, 1)
    status = when(file_name == requested_name, "requested").when(
        file_name == fallback_name, "fallback"
    )
    with Scratch(zone.spark, "landing"):
        landed = zone.land(select_top_file_per_source(inbox, priority))
    return landed.select(
        "source_name",
        status.otherwise("missing").alias("status"),
        file_name,
        "n_bytes",
        "sha256",
    )


def extract_archives(inbox: DataFrame, target: str) -> DataFrame:
    """Extract top-level archives to ``<target>/<source>/<archive>``; return one row per member."""
    target = qualify(inbox.sparkSession, target)
    output_dir = concat(
        lit(f"{target}/source="),
        safe_name("source_name"),
        lit("/"),
        safe_name("file_name"),
    )
    with_output_dir = inbox.filter(is_top_level(".zip")).withColumn(
        "folder", output_dir
    )
    return materialize(
        archives.extract_members(with_output_dir, f"{target}/_staging"), "extracted"
    )


def ingest_newest_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest CSV from each source's latest ZIP in the raw zone."""
    inbox = read_table(spark, data_dir, "inbox_files")
    return land_newest_archives(inbox, Lake.fresh(spark, "ingest").raw)


def land_raw_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each source's standalone export.csv in the raw zone, falling back to titles.csv."""
    inbox = read_table(spark, data_dir, "inbox_files")
    return land_loose_files(
        inbox, Lake.fresh(spark, "landing").raw, "export.csv", "titles.csv"
    )


def extract_all_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all members of every archive, rejecting corrupt or unsafe archives entirely."""
    inbox = read_table(spark, data_dir, "inbox_files")
    target = Lake.fresh(spark, "archives").path("extracted")
    return extract_archives(inbox, target).drop("member_path")
