"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from reelkeep.operators.curation import curate
from reelkeep.operators.graph import (
    _CHECKPOINT_INTERVAL,
    page_rank,
    build_undirected_graph,
)
from reelkeep.plans.curation.titles import TITLE_CURATION, publish_curated
from reelkeep.plans.deliveries.csv_audit import malformed_lines, read_multiline_csv
from reelkeep.plans.deliveries.load import lookup_titles_by_id
from reelkeep.plans.history.audit import catalogue_as_of
from reelkeep.plans.history.versions import build_version_history
from reelkeep.plans.insights.search import search_titles
from reelkeep.plans.insights.talent import top_actors_by_country
from reelkeep.plans.network.titles import similar_titles
from reelkeep.plans.partners.combine import partner_overlap_matrix
from reelkeep.plans.partners.fuzzy import fuzzy_match_listings
from reelkeep.sources.tables import read_table
from reelkeep.storage.scratch import Scratch


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of_job(spark, odd_dir, plan_of):
    """Return a function that explains a job's result and every intermediate table it saves."""

    def explain(job):
        with patch.object(
            Scratch, "save", autospec=True, side_effect=Scratch.save
        ) as save_spy:
            result_df = job(spark, odd_dir)
        return "".join(
            map(
                plan_of,
                [result_df, *(call.args[1] for call in save_spy.call_args_list)],
            )
        )

    return explain


def test_curation_uses_one_filtered_scan_and_one_preaggregated_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(curate(read_table(spark, odd_dir, "titles_raw"), TITLE_CURATION))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_min" in plan and "PushedFilters: [IsNotNull(" in plan


def test_publishing_with_counts_uses_one_scan_and_one_shuffle(
    spark, lake, odd_dir, plan_of
):
    with patch.object(lake.processed, "stage", wraps=lake.processed.stage) as stage_spy:
        publish_curated(
            read_table(spark, odd_dir, "titles_raw"), TITLE_CURATION, lake.processed
        )
    (stage_call,) = stage_spy.call_args_list
    plan = plan_of(*stage_call.args)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_min" in plan and "Python" not in plan


def test_history_queries_use_one_shuffle(spark, odd_dir, plan_of):
    versions_df = build_version_history(read_table(spark, odd_dir, "title_snapshots"))
    for df in (versions_df, catalogue_as_of(spark, odd_dir)):
        assert plan_of(df).count("Exchange hashpartitioning") == 1


def test_id_filter_is_pushed_down_to_both_scans(spark, odd_dir, plan_of):
    assert (
        plan_of(lookup_titles_by_id(spark, odd_dir)).count("PushedFilters: [In(show_id")
        == 2
    )


@pytest.mark.parametrize("job", [top_actors_by_country, search_titles])
def test_rankings_apply_window_group_limit_before_shuffle(plans_of_job, job):
    plan_lines = plans_of_job(job).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


@pytest.mark.parametrize(
    "job", [fuzzy_match_listings, similar_titles, partner_overlap_matrix]
)
def test_pair_generation_uses_equi_joins(plans_of_job, job):
    plan = plans_of_job(job)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.usefixtures("without_broadcasts")
def test_page_rank_shuffles_once_per_iteration_without_reshuffling_edges(
    spark, plan_of
):
    shuffle_ids = []
    element_counts = []
    original_save = Scratch.save

    def save_spy(scratch, df):
        plan = plan_of(df)
        saved_df = original_save(scratch, df)
        if "residual" in df.columns:
            shuffle_ids.append(set(re.findall(r"Exchange .*plan_id=(\d+)", plan)))
            values = (value for row in saved_df.collect() for value in row)
            element_counts.append(
                sum(len(value) for value in values if isinstance(value, list))
            )
        return saved_df

    star_edges_df = spark.range(1, 5_000).withColumn("hub", lit(0).cast("long"))
    with patch.object(Scratch, "save", save_spy):
        page_rank(build_undirected_graph(star_edges_df, "hub", "id"), tolerance=1e-3)
    # Shuffles that populated a cache reappear in every plan that reads it.
    assert len(shuffle_ids[1] - shuffle_ids[0]) == _CHECKPOINT_INTERVAL
    # Allow two values per node, plus only two per bundle of the hub's edges.
    assert max(element_counts) <= 2 * (5_000 + spark.sparkContext.defaultParallelism)


def test_each_csv_record_is_parsed_once(spark, odd_dir, plan_of):
    assert plan_of(read_multiline_csv(spark, odd_dir)).count("from_csv") == 1
    malformed_df = malformed_lines(read_table(spark, odd_dir, "raw_csv_files"))
    post_shuffle_plan = plan_of(malformed_df).partition("Exchange")[0]
    assert post_shuffle_plan.count("regexp_extract_all") == 1


def test_partitioned_store_supports_partition_pruning(spark, lake, plan_of):
    store = lake.partitioned_store("numbers", "digit")
    store.publish(spark.range(20).withColumn("digit", col("id") % 10))
    assert "PartitionFilters: [isnotnull(digit" in plan_of(
        store.read().filter("digit = 3")
    )
