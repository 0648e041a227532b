"""Forward-fill values by key without moving all of a key's rows into one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    spark_partition_id,
    struct,
    when,
)

from reelkeep.functions.rows import all_of
from reelkeep.storage.scratch import materialize


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, into: str
) -> DataFrame:
    """Add the column ``into`` with the last non-null ``value`` from preceding rows of the same key.

    This is equivalent to ``lag`` if the value is never null, and to an as-of join if it is null on
    the probe rows. ``order_by`` is ascending and must be unique within a key. The result is backed
    by a table owned by the caller's `Scratch` block.

    A plain window would sort a hot key in a single task. Instead, the data is range-partitioned
    evenly, possibly splitting a key, and the window runs within each range. Only a range's first
    key can continue from an earlier range, so one carry-in value per range is enough.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranged_df = materialize(partitioned_df, "ranges")
    preceding_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_first_key = all_of(col(key).eqNullSafe(col("_first_key")[key]) for key in keys)
    filled = coalesce(
        last(value, ignorenulls=True).over(preceding_window),
        when(is_first_key, col("_inherited")),
    )
    carry_in_df = _compute_carry_in_values(ranged_df, keys, order_by, value)
    return ranged_df.join(carry_in_df, "_range", "left").select(
        *df.columns, filled.alias(into)
    )


def _compute_carry_in_values(
    ranged_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str
) -> DataFrame:
    """Return each range's first key and that key's last non-null value from earlier ranges."""
    key = struct(*keys)
    candidate = struct(key.alias("key"), struct(*order_by), col(value).alias("value"))
    bounds_df = ranged_df.groupBy("_range").agg(
        F.min(key).alias("first_key"),
        F.max(when(col(value).isNotNull(), candidate)).alias("last"),
    )
    first_keys_df = bounds_df.select(
        "_range", col("first_key").alias("key"), lit(False).alias("offers")
    )
    last_values_df = bounds_df.select(
        "_range", "last.key", lit(True).alias("offers"), "last.value"
    )
    running_window = Window.partitionBy("key").orderBy("_range", "offers")
    return (
        first_keys_df.unionByName(last_values_df, allowMissingColumns=True)
        .withColumn("_inherited", last("value", ignorenulls=True).over(running_window))
        .filter(~col("offers"))
        .select("_range", col("key").alias("_first_key"), "_inherited")
    )
