"""Change feed statistics: affected title counts and arrival delays."""

from datetime import time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_date,
)

from reelkeep.functions.aggregates import distinct_sketch
from reelkeep.functions.times import seconds_between
from reelkeep.sources.tables import read_table
from reelkeep.storage.lake import Lake

REFRESH_ZONE = "Europe/Warsaw"
REFRESH_TIME = time(12)

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_RANK_ERROR = 0.0005


def summarize_changes_per_run(
    changes: DataFrame, timezone: str, run_time: time
) -> DataFrame:
    """Return change counts and the maximum wait per daily run at ``run_time`` in ``timezone``.

    A change is assigned to the first run at or after its received_at, and is overdue if it was made
    in time for an earlier run. Timestamps are UTC, and the schedule follows daylight saving time.
    """
    run_offset = timedelta(hours=run_time.hour, minutes=run_time.minute)
    until_day_end = timedelta(days=1) - run_offset - timedelta(microseconds=1)

    def get_next_run_date(timestamp_col: str) -> Column:
        local_timestamp = convert_timezone(lit("UTC"), lit(timezone), timestamp_col)
        return (local_timestamp + until_day_end).cast("date")

    local_run_at = col("run_date").cast("timestamp_ntz") + run_offset
    return (
        changes.select("change_id", "show_id", "changed_at", "received_at")
        .distinct()
        .withColumn("run_date", get_next_run_date("received_at"))
        .withColumn("run_at", convert_timezone(lit(timezone), lit("UTC"), local_run_at))
        .groupBy("run_date", "run_at")
        .agg(
            count("*").alias("n_changes"),
            count_distinct("show_id").alias("n_titles"),
            count_if(get_next_run_date("changed_at") < col("run_date")).alias(
                "n_overdue"
            ),
            seconds_between(F.min("changed_at"), col("run_at")).alias(
                "max_wait_seconds"
            ),
        )
    )


def estimate_delay_quantiles(changes: DataFrame) -> DataFrame:
    """Estimate arrival delay quantiles in seconds, per day and overall (null changed_on)."""
    quantiles = percentile_approx(
        "delay", list(_QUANTILES.values()), round(1 / _RANK_ERROR)
    )
    agg_exprs = [
        count("*").alias("n_rows"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        F.max("delay").alias("max_delay"),
    ]
    delays = changes.select(
        col("changed_at").cast("date").alias("changed_on"),
        seconds_between(col("changed_at"), col("received_at")).alias("delay"),
    )
    daily_stats = delays.groupBy("changed_on").agg(*agg_exprs)
    return daily_stats.unionByName(delays.agg(*agg_exprs), allowMissingColumns=True)


def build_daily_title_sketches(changes: DataFrame) -> DataFrame:
    """Build a fixed-size HyperLogLog sketch of the titles changed on each day."""
    return (
        changes.filter(col("show_id").isNotNull())
        .groupBy(col("changed_at").cast("date").alias("changed_on"))
        .agg(distinct_sketch(col("show_id")).alias("sketch"))
    )


def estimate_rolling_title_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct title counts from daily sketches.

    The windows are unpartitioned because the input has only one small row per day.
    """
    window = Window.orderBy(unix_date("changed_on"))
    merged_sketch = hll_union_agg("sketch")
    return sketches.select(
        "changed_on",
        hll_sketch_estimate("sketch").alias("titles_day"),
        hll_sketch_estimate(merged_sketch.over(window.rangeBetween(-6, 0))).alias(
            "titles_7_days"
        ),
        hll_sketch_estimate(merged_sketch.over(window)).alias("titles_to_date"),
    )


def changes_by_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total and overdue change counts for each noon refresh."""
    changes = read_table(spark, data_dir, "title_changes")
    return summarize_changes_per_run(changes, REFRESH_ZONE, REFRESH_TIME)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles to help decide how long loads should wait for late data."""
    return estimate_delay_quantiles(read_table(spark, data_dir, "title_changes"))


def approx_rolling_changed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each day's changed titles and estimate rolling counts from the store."""
    sketch_store = Lake.fresh(spark, "changed_titles").store("daily_sketches")
    sketch_store.publish(
        build_daily_title_sketches(read_table(spark, data_dir, "title_changes"))
    )
    return estimate_rolling_title_counts(sketch_store.read())
