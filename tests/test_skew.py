"""Tests that skew-handling operators return the same rows as their plain equivalents."""

import hashlib
import math

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, last, spark_partition_id, when

from reelkeep.operators.ordered import forward_fill
from reelkeep.operators.per_file import for_each_file
from reelkeep.operators.sampling import stratified_sample
from reelkeep.operators.skew import HotKeys, lookup_join
from reelkeep.plans.partners.combine import (
    compute_catalogue_overlap,
    generate_partner_pairs,
)
from reelkeep.storage.scratch import cached
from tests.support import assert_rows_equal, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("without_broadcasts")

N_ROWS = 6_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0 and a sixth have a null key."""
    key = expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 <> 0 THEN id % 500 END")
    return spark.range(N_ROWS).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 600, 3).select(
        (col("id") % 300).alias("key"), col("id").alias("x")
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_splits_hot_key_across_partitions(skewed):
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"], "left")
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.max("count")
    )
    assert max(row.n for row in partition_counts_df.collect()) < N_ROWS / 3


def test_short_path_list_is_distributed_across_tasks(spark):
    def emit_partition_id(_):
        yield {"task": TaskContext.get().partitionId()}

    paths_df = spark.range(100, numPartitions=1).select(
        col("id").cast("string").alias("file_path")
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    for_each_file(paths_df, emit_partition_id, "task int")
                )
            )
        )
        == 8
    )


def test_evenly_distributed_keys_are_not_salted(spark):
    assert not HotKeys.find(spark.range(N_ROWS), ["id"]).slices
    assert not HotKeys.find(spark.range(0), ["id"]).slices


def test_rejects_join_types_that_would_duplicate_lookup_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["key"], "full")


def test_rejects_mismatched_join_key_types(skewed):
    with pytest.raises(TypeError):
        lookup_join(skewed, skewed.select(col("key").cast("int")), ["key"])


@pytest.mark.parametrize("one_in", [1, 7, 2_500])
def test_forward_fill_propagates_values_across_range_partitions(skewed, one_in):
    df = skewed.withColumn("value", when(col("id") % one_in == 0, col("id")))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumn(
        "last", last("value", ignorenulls=True).over(preceding_window)
    )
    assert collect_sorted_rows(
        forward_fill(df, ["key"], ["id"], "value", "last")
    ) == collect_sorted_rows(expected_df)


def test_stratified_sample_selects_lowest_hashes_per_stratum(spark):
    stratum = expr("CASE WHEN id < 3 THEN 'small' WHEN id < 100003 THEN 'large' END")
    df = spark.range(100_014).select(col("id").cast("string"), stratum.alias("stratum"))
    strata = {
        "small": range(3),
        "large": range(3, 100_003),
        None: range(100_003, 100_014),
    }
    expected = []
    for name, ids in strata.items():
        sample_size = math.ceil(len(ids) / 10)
        ranked_ids = sorted(
            map(str, ids), key=lambda key: hashlib.sha256(key.encode()).hexdigest()
        )
        expected += [
            (key, name, len(ids), len(ids) / sample_size)
            for key in ranked_ids[:sample_size]
        ]
    assert_rows_equal(stratified_sample(df, ["stratum"], "id", one_in=10), expected)


def test_plan_stays_small_with_thousands_of_hot_keys(spark, skewed, capsys):
    hot_keys = HotKeys(("key",), dict.fromkeys(range(10_000), 2))
    hot_keys.join(skewed, skewed.groupBy("key").count()).explain()
    assert len(capsys.readouterr().out) < 6_000


def test_prepartitioned_rows_are_joined_without_another_shuffle(spark, skewed, capsys):
    hot_keys = HotKeys.find(skewed, ["key"])
    lookup_df = spark.range(9).toDF("key")
    with cached(hot_keys.arrange(skewed)) as partitioned_df:
        partitioned_df.count()
        joined_df = hot_keys.join(partitioned_df, lookup_df, "semi")
        joined_df.explain()
        assert (
            "Exchange" not in capsys.readouterr().out.partition("InMemoryTableScan")[0]
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed.join(lookup_df, "key", "semi")
        )


def test_partner_pairs_are_distributed_across_partitions(spark):
    listings_df = spark.range(40).selectExpr(
        "string(id) AS partner",
        "string(id) AS title",
        "'2020' AS release_year",
        "'' AS show_type",
    )
    partner_sizes_df = listings_df.groupBy("partner").agg(count("*").alias("n"))
    partition_counts = (
        generate_partner_pairs(partner_sizes_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(n for _, n in partition_counts)
        == compute_catalogue_overlap(listings_df).count()
        == 780
    )
    assert max(n for _, n in partition_counts) < 390
