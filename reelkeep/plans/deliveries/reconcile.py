"""Reconcile the lake's zones to verify that they contain the same delivery."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from reelkeep.functions.aggregates import content_digest, sum_where
from reelkeep.operators.curation import curate
from reelkeep.plans.curation.titles import TITLE_CURATION, publish_curated
from reelkeep.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA
from reelkeep.sources.tables import create_literal_df, read_table
from reelkeep.storage.lake import Lake

RAW = "raw"


def reconcile(raw: DataFrame, zones: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each zone with the curated ``raw`` data and return one row per zone, including raw.

    n_stored counts stored rows and n_rows counts compared rows (after curation for the raw zone).
    n_missing and n_extra come from a null-safe, full-row comparison that counts duplicates.
    Digests depend only on content, not on zone, row order or run, so they can be saved and
    compared later. The zones are read eagerly and are not modified.
    """
    zone_dfs = {RAW: curate(raw, TITLE_CURATION), **zones}
    tagged_dfs = (
        df.select(*WAREHOUSE_COLUMNS, lit(i).alias("zone"))
        for i, df in enumerate(zone_dfs.values())
    )
    row_counts = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*WAREHOUSE_COLUMNS)
        .agg(
            *(count_if(col("zone") == i).alias(f"in_{i}") for i in range(len(zone_dfs)))
        )
    )
    n_raw = lit(raw.count()).cast("bigint")

    def count_extra_rows(left_col: str, right_col: str) -> Column:
        return coalesce(F.sum(greatest(col(left_col) - col(right_col), lit(0))), lit(0))

    def summarize_zone(name: str, count_col: str) -> Column:
        n_missing = count_extra_rows("in_0", count_col)
        n_extra = count_extra_rows(count_col, "in_0")
        return struct(
            lit(name).alias("zone_name"),
            (n_raw if name == RAW else sum_where(count_col)).alias("n_stored"),
            sum_where(count_col).alias("n_rows"),
            n_missing.alias("n_missing"),
            n_extra.alias("n_extra"),
            (n_missing + n_extra == 0).alias("is_consistent"),
            content_digest(WAREHOUSE_COLUMNS, copies=col(count_col)).alias("digest"),
        )

    summaries = array(
        *(summarize_zone(name, f"in_{i}") for i, name in enumerate(zone_dfs))
    )
    report = row_counts.agg(summaries.alias("zones")).select(inline("zones"))
    return create_literal_df(raw.sparkSession, report.collect(), report.schema)


def reconcile_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw, processed and warehouse zones before and after the delivery is loaded."""
    lake = Lake.fresh(spark, "reconciled")
    raw_store = lake.store("landed")
    table = lake.warehouse(WAREHOUSE_SCHEMA)
    table.load(read_table(spark, data_dir, "titles_published"))
    raw_store.publish(read_table(spark, data_dir, "titles_raw"))
    publish_curated(raw_store.read(), TITLE_CURATION, lake.processed)

    def run_reconciliation(check_no: int) -> DataFrame:
        zones = {"processed": lake.processed.read(), "warehouse": table.read()}
        return reconcile(raw_store.read(), zones).select(
            lit(check_no).alias("check_no"), "*"
        )

    pre_load_report = run_reconciliation(1)
    table.load(lake.processed.read())
    return pre_load_report.union(run_reconciliation(2))
