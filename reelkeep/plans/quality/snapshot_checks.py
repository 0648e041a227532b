"""Checks that catch a faulty daily export before it replaces the warehouse table."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, stack

from reelkeep.plans.history.calendar import build_snapshot_calendar, count_snapshot_rows
from reelkeep.schemas import WAREHOUSE_SCHEMA
from reelkeep.sources.tables import create_literal_df, read_table
from reelkeep.storage.lake import Lake
from reelkeep.storage.warehouse import WarehouseTable

MIN_SHARE_OF_BASELINE = Fraction(9, 10)
DRIFT_COLUMNS = ("show_type", "country", "release_year", "duration", "listed_in")


class GateDecision(NamedTuple):
    """Whether a snapshot may be published, and which one the warehouse serves afterwards."""

    snapshot_date: date
    n_rows: int
    baseline_rows: int | None
    is_accepted: bool
    serving_date: date


_DECISION_SCHEMA = (
    "snapshot_date date, n_rows bigint, baseline_rows bigint, "
    "is_accepted boolean, serving_date date"
)


def validate_snapshot_sizes(
    row_counts: Mapping[date, int], min_share: Fraction
) -> Iterator[GateDecision]:
    """Check row counts against the last accepted snapshot, so rejections never lower the baseline."""
    serving_date = None
    for snapshot_date, n_rows in row_counts.items():
        baseline_rows = row_counts.get(serving_date)
        is_accepted = baseline_rows is None or n_rows >= min_share * baseline_rows
        serving_date = snapshot_date if is_accepted else serving_date
        yield GateDecision(
            snapshot_date, n_rows, baseline_rows, is_accepted, serving_date
        )


def gate_snapshots(
    snapshots: DataFrame,
    table: WarehouseTable,
    min_share: Fraction = MIN_SHARE_OF_BASELINE,
) -> DataFrame:
    """Validate row counts and load the latest accepted snapshot, which supersedes the others."""
    decisions = list(validate_snapshot_sizes(count_snapshot_rows(snapshots), min_share))
    if decisions:
        serving_date = decisions[-1].serving_date
        serving_snapshot = snapshots.filter(col("snapshot_date") == serving_date)
        table.load(serving_snapshot, tags={"snapshot_date": serving_date.isoformat()})
    return create_literal_df(snapshots.sparkSession, decisions, _DECISION_SCHEMA)


def compute_distribution_drift(
    snapshots: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the drift in each column's value distribution between consecutive snapshots.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    calendar = build_snapshot_calendar(snapshots)
    value_shares = (
        snapshots.select(
            "snapshot_date", *(col(name).cast("string") for name in columns)
        )
        .unpivot("snapshot_date", None, "column_name", "value")
        .groupBy("snapshot_date", "column_name", "value")
        .count()
        .join(calendar, "snapshot_date")
        .withColumn("share", col("count") / col("n_rows"))
    )
    # Emit each share as positive for its own date and negative for the next to avoid a self-join.
    signed_shares = stack(lit(2), "snapshot_date", "share", "next_date", -col("share"))
    return (
        value_shares.select(
            "column_name", "value", signed_shares.alias("snapshot_date", "share")
        )
        .groupBy("snapshot_date", "column_name", "value")
        .agg(
            F.abs(F.sum("share")).alias("moved"),
            (F.min("share") > 0).alias("is_new"),
            (F.max("share") < 0).alias("is_lost"),
        )
        .join(calendar.filter(col("previous_date").isNotNull()), "snapshot_date")
        .groupBy("snapshot_date", "column_name", "previous_date")
        .agg(
            least(F.sum("moved") / 2, lit(1.0)).alias("drift"),
            count_if("is_new").alias("n_new_values"),
            count_if("is_lost").alias("n_lost_values"),
        )
    )


def gate_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep truncated snapshots out of the warehouse by comparing each with the last accepted."""
    table = Lake.fresh(spark, "gated").warehouse(WAREHOUSE_SCHEMA)
    return gate_snapshots(read_table(spark, data_dir, "title_snapshots"), table)


def snapshot_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily distribution drift to catch faulty exports with normal row counts."""
    return compute_distribution_drift(
        read_table(spark, data_dir, "title_snapshots"), DRIFT_COLUMNS
    )
