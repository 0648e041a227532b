"""Diff a new delivery against the warehouse table, or upsert it into the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from reelkeep.functions.rows import concat_names_where
from reelkeep.operators.curation import curate
from reelkeep.plans.curation.titles import TITLE_CURATION, publish_curated
from reelkeep.schemas import WAREHOUSE_FIELDS, WAREHOUSE_SCHEMA
from reelkeep.sources.tables import read_table
from reelkeep.storage.lake import Lake
from reelkeep.storage.warehouse import WarehouseTable

MERGED_SCHEMA = StructType(
    [*WAREHOUSE_SCHEMA, StructField("merge_action", StringType())]
)


def _join_old_and_new(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Full outer join on show_id, which must be unique on each side.

    Fields are returned as ``old`` and ``new`` structs, which are null where that side has no row.
    """
    fields = struct(*WAREHOUSE_FIELDS)
    old = stored.select("show_id", fields.alias("old"))
    return old.join(incoming.select("show_id", fields.alias("new")), "show_id", "full")


def diff_titles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the titles added, removed or changed in ``incoming`` relative to ``stored``."""
    old, new = col("old"), col("new")
    diff_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_cols = concat_names_where(
        {name: ~old[name].eqNullSafe(new[name]) for name in WAREHOUSE_FIELDS}
    )
    return (
        _join_old_and_new(stored, incoming)
        .filter(~old.eqNullSafe(new))
        .select(
            "show_id",
            diff_type.alias("difference"),
            when(diff_type == "changed", changed_cols).alias("changed_columns"),
            old["title"].alias("old_title"),
            new["title"].alias("new_title"),
        )
    )


def upsert(table: WarehouseTable, incoming: DataFrame) -> None:
    """Atomically upsert the incoming titles, retaining all other rows.

    If the table has a merge_action column, it records the action applied to each row.
    """
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = _join_old_and_new(table.read(), incoming).withColumn(
        "kept", coalesce(new, old)
    )
    table.load(merged.select("show_id", "kept.*", action.alias("merge_action")))


def diff_delivery_against_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what the next full load would add, remove and change in the warehouse table."""
    incoming = curate(read_table(spark, data_dir, "titles_raw"), TITLE_CURATION)
    return diff_titles(read_table(spark, data_dir, "titles_published"), incoming)


def upsert_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the curated delivery into the warehouse table instead of overwriting the table."""
    lake = Lake.fresh(spark, "merged")
    table = lake.warehouse(MERGED_SCHEMA)
    table.load(read_table(spark, data_dir, "titles_published"))
    publish_curated(
        read_table(spark, data_dir, "titles_raw"), TITLE_CURATION, lake.processed
    )
    upsert(table, lake.processed.read())
    return table.read()
