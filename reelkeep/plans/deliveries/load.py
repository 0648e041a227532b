"""Load Parquet files into the warehouse table (the final refresh stage) and spot-check it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from reelkeep.operators.conform import SchemaMismatchError, apply_column_aliases
from reelkeep.plans.curation.titles import TITLE_CURATION
from reelkeep.sources.parquet import read_parquet_files
from reelkeep.sources.tables import create_literal_df, read_table
from reelkeep.storage.warehouse import WarehouseTable

SPOT_CHECK_IDS = ("s0", "s1", "s2", "s17", "s100", "s2000", "S1")


def load_folder(
    table: WarehouseTable, folder: str, renames: Mapping[str, str] | None = None
) -> None:
    """Overwrite the table with the titles in a folder's ``*.parquet`` files.

    The table is created if it does not exist. It is left unchanged if the files do not match its
    schema or lack a required column, so loading the wrong folder cannot fill it with nulls.
    """
    titles = apply_column_aliases(read_parquet_files(table.spark, folder), renames)
    if missing := [
        name for name in TITLE_CURATION.required_columns if name not in titles.columns
    ]:
        raise SchemaMismatchError(missing)
    table.load(titles, tags={"loaded_from": folder})


def spot_check_ids(
    published: DataFrame, raw: DataFrame, ids: Sequence[str]
) -> DataFrame:
    """Return the published title, if any, and the raw row count for each id in a short list.

    The id filter is pushed down to both scans, so only row groups that may match are read.
    """
    unique_ids = sorted(set(ids))
    is_requested = col("show_id").isin(unique_ids)
    ids_df = create_literal_df(
        published.sparkSession, zip(unique_ids), "show_id string"
    )
    matched_titles = published.filter(is_requested).select(
        "show_id", lit(True).alias("is_published"), "show_type", "title", "release_year"
    )
    raw_counts = (
        raw.filter(is_requested).groupBy("show_id").agg(count("*").alias("raw_copies"))
    )
    return (
        ids_df.join(matched_titles, "show_id", "left")
        .join(raw_counts, "show_id", "left")
        .fillna({"is_published": False, "raw_copies": 0})
    )


def lookup_titles_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot-check a short list of ids against the warehouse table and the raw delivery."""
    published = read_table(spark, data_dir, "titles_published")
    return spot_check_ids(
        published, read_table(spark, data_dir, "titles_raw"), SPOT_CHECK_IDS
    )
