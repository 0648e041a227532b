"""Mitigate data skew, mainly by salting hot join keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
That excludes the most common case here: joining rows to an aggregate over the same key.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reelkeep.session import get_shuffle_partitions
from reelkeep.sources.tables import create_literal_df

_SALT_COLUMN = "_salt"
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 20_000
_COUNTERS_PER_SLICE = 10


@dataclass(frozen=True)
class HotKeys:
    """Keys too frequent for a single task, with the number of slices (salt buckets) for each.

    At most `_MAX_SLICES` keys are stored as 64-bit hashes and broadcast as a table. They only
    affect how rows are partitioned, so estimation errors and hash collisions never change a
    join's result.
    """

    on: tuple[str, ...]
    slices: Mapping[int, int]

    @classmethod
    def find(cls, rows: DataFrame, on: Sequence[str]) -> Self:
        """Detect hot keys in one pass, merging the per-task top-k sketches in two levels."""
        n_slices = _n_slices(rows.sparkSession)
        n_counters = n_slices * _COUNTERS_PER_SLICE
        merge_group = spark_partition_id() % math.isqrt(n_slices)
        summary = (
            rows.select(xxhash64(*on).alias("key"), merge_group.alias("merger"))
            .groupBy("merger")
            .agg(
                F.count("*").alias("n"),
                expr(f"approx_top_k_accumulate(key, {n_counters}) top"),
            )
            # Unlike a global aggregate, this returns no rows when there are no sketches to merge.
            .groupBy(col("n") > 0)
            .agg(
                F.sum("n").alias("n"),
                expr(f"approx_top_k_combine(top, {n_counters}) top"),
            )
            .selectExpr("n", f"approx_top_k_estimate(top, {n_slices})")
            .collect()
        )
        n_rows, top_key_counts = summary[0] if summary else (0, [])
        return cls.from_counts(rows.sparkSession, on, top_key_counts, n_rows)

    @staticmethod
    def among(spark: SparkSession, key_col: str, count_col: str, n_rows: int) -> Column:
        """Aggregate per-key counts totalling ``n_rows`` into the input for `from_counts`.

        Only keys above the average slice size are collected, so the result is bounded and can be
        used as an observed metric during a write.
        """
        is_hot = col(count_col) > max(1, n_rows / _n_slices(spark))
        return collect_list(when(is_hot, struct(xxhash64(key_col), count_col)))

    @classmethod
    def from_counts(
        cls,
        spark: SparkSession,
        on: Sequence[str],
        counts: Iterable[Sequence[int]],
        n_rows: int,
    ) -> Self:
        """Build from (hash, row count) pairs for the most frequent keys among ``n_rows`` rows."""
        n_slices = _n_slices(spark)
        slices_by_key = {
            key: min(count, math.ceil(count / n_rows * n_slices))
            for key, count in counts
        }
        return cls(
            tuple(on),
            {key: slices for key, slices in slices_by_key.items() if slices > 1},
        )

    def renamed(self, *on: str) -> Self:
        """Return a copy with different join key column names."""
        return replace(self, on=on)

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join with hot keys salted, replicating their lookup rows once per salt value."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a {how} join would return repeated lookup rows")
        if any(
            rows.schema[key].dataType != lookup.schema[key].dataType for key in self.on
        ):
            raise TypeError(
                "the key columns need the same types on both sides to hash alike"
            )
        if not self.slices:
            return rows.join(lookup, list(self.on), how)
        salt_values = explode(sequence(lit(0), col(_SALT_COLUMN) - 1))
        replicated_lookup = self._with_slices(lookup).withColumn(
            _SALT_COLUMN, salt_values
        )
        salted = rows if _SALT_COLUMN in rows.columns else self._scatter(rows)
        return salted.join(replicated_lookup, [*self.on, _SALT_COLUMN], how).drop(
            _SALT_COLUMN
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Salt, partition and sort rows for `join`. Cache the result to reuse it across joins."""
        keys = [*self.on, _SALT_COLUMN] if self.slices else self.on
        salted = self._scatter(rows) if self.slices else rows
        return spread(salted, *keys).sortWithinPartitions(*keys)

    def _scatter(self, rows: DataFrame) -> DataFrame:
        # The partition id distributes exact duplicates too and, unlike a random salt, is retry-safe.
        row_hash = xxhash64(spark_partition_id(), *rows.columns)
        salt = when(
            col(_SALT_COLUMN) > 1, pmod(row_hash, _SALT_COLUMN).cast("int")
        ).otherwise(0)
        return self._with_slices(rows).withColumn(_SALT_COLUMN, salt)

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        slice_counts = create_literal_df(
            rows.sparkSession, self.slices.items(), f"_hot long, {_SALT_COLUMN} int"
        )
        joined = rows.join(
            broadcast(slice_counts), xxhash64(*self.on) == col("_hot"), "left"
        )
        return joined.drop("_hot").withColumn(
            _SALT_COLUMN, coalesce(_SALT_COLUMN, lit(1))
        )


def _n_slices(spark: SparkSession) -> int:
    return min(get_shuffle_partitions(spark) * _SLICES_PER_PARTITION, _MAX_SLICES)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``rows.join(lookup, on, how)``, salting any hot keys in ``rows``, including null."""
    return HotKeys.find(rows, on).join(rows, lookup, how)


def spread(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition across all shuffle partitions by the given columns, or all columns by default.

    Use this for small rows that are expensive to process. Spark sizes tasks by bytes and would
    otherwise assign them all to a single task.
    """
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *(by or rows.columns)
    )
