"""Tests for snapshots, warehouse tables and their maintenance: read isolation and retention."""

import io
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from reelkeep.jobs import discover_jobs
from reelkeep.operators.conform import SchemaMismatchError, conform_to_schema
from reelkeep.plans.history.maintenance import (
    compact_partitions,
    count_data_files,
    sync_partitions,
)
from reelkeep.sources.parquet import read_conformed
from reelkeep.sources.tables import create_literal_df
from reelkeep.storage.files import FolderManager, qualify, write_file
from reelkeep.storage.lake import Lake
from reelkeep.storage.merge_table import MergeTable
from reelkeep.storage.scratch import Scratch, get_checkpoint_folder
from reelkeep.storage.snapshots import MissingVersionError
from tests.support import (
    assert_rows_equal,
    list_data_files,
    to_local_path,
    collect_sorted_rows,
)


def make_failing_df(spark):
    """Return a DataFrame that raises an error partway through a write."""
    return spark.range(0, 8, 1, 4).select(
        expr("if(id < 7, id, raise_error('stop')) AS id")
    )


def by_year(spark, *rows):
    return create_literal_df(spark, rows, "year int, name string")


def test_failed_write_leaves_previous_snapshot_current(spark, lake):
    lake.processed.publish(spark.range(3))
    with pytest.raises(PySparkException):
        lake.processed.publish(make_failing_df(spark))
    assert lake.store("processed").read().count() == 3


def test_round_trip_preserves_columns_with_special_names(spark, lake):
    df = create_literal_df(
        spark, [("a", "b", "c")], "write string, data string, `x.y z` string"
    )
    lake.processed.publish(df)
    assert lake.processed.read().columns == df.columns
    assert collect_sorted_rows(lake.processed.read()) == [("a", "b", "c")]


def test_read_before_first_commit_raises(spark, lake):
    lake.processed.stage(spark.range(3))
    assert lake.processed.current() is None
    with pytest.raises(MissingVersionError):
        lake.processed.read()


def test_restored_snapshot_stays_readable_after_original_version_expires(spark, lake):
    store = lake.processed
    versions = [store.publish(spark.range(n_rows)) for n_rows in (1, 2, 3)]
    store.restore(2)
    assert store.expire(keep=2) == []
    assert (store.read(3).count(), store.read().count()) == (3, 2)
    folder_exists = [
        to_local_path(store.locate(version.folders[0])).exists() for version in versions
    ]
    assert folder_exists == [False, True, True]
    with pytest.raises(MissingVersionError):
        lake.store("processed").read(2)


def test_expire_reports_but_does_not_delete_folders_from_earlier_runs(spark, lake):
    lake.store("table").publish(spark.range(1))
    store = lake.store("table")
    store.publish(spark.range(2))
    (undeleted_folder,) = store.expire(keep=1)
    assert to_local_path(undeleted_folder).exists()
    assert store.expire(keep=5) == [undeleted_folder] and not store.is_retained(1)


def test_expire_deletes_uncommitted_writes(spark, lake):
    lake.processed.publish(spark.range(1))
    published_files = list_data_files(lake.processed)
    lake.processed.stage(spark.range(2))
    assert lake.processed.expire(keep=1) == []
    assert list_data_files(lake.processed) == published_files


def test_only_folders_created_by_current_run_can_be_deleted(tmp_path):
    manager = FolderManager()
    owned_path = manager.new(f"file:{tmp_path}/work-")
    for unowned_path in (
        f"file:{tmp_path}",
        f"{owned_path}/..",
        f"{owned_path}/../other",
        f"{owned_path}x",
    ):
        with pytest.raises(PermissionError):
            manager.delete(unowned_path)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark, "test") as scratch:
        first_file = to_local_path(scratch.save(spark.range(3)).inputFiles()[0])
        assert first_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not first_file.parent.exists()


@pytest.mark.parametrize(
    "name",
    [
        "collaboration_distance",
        "detect_unchanged_deliveries",
        "duplicate_id_clusters",
        "fuzzy_match_listings",
        "refresh_catalogues",
        "stream_reinstated_titles",
    ],
)
def test_job_cleans_up_intermediate_data_and_keeps_result(spark, odd_dir, name):
    checkpoint_dir = to_local_path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*"))
    result_df = discover_jobs()[name](spark, odd_dir)
    assert len(set(checkpoint_dir.glob("*")) - paths_before) == 1 and result_df.count()


def test_unqualified_local_path_is_rejected_on_cluster():
    session = Mock(
        **{"sql.return_value.collect.return_value": [Mock(value="file:///")]}
    )
    session.sparkContext.master = "yarn"
    assert qualify(session, "file:/mount/lake") == "file:/mount/lake"
    with pytest.raises(ValueError, match="local to each machine"):
        qualify(session, "/data/lake")


def test_compaction_writes_each_partition_in_separate_task(spark, lake):
    table = lake.partitioned_store("titles", "year")
    df = by_year(spark, *((i % 14 or None, str(i)) for i in range(280)))
    table.publish(df.repartition(2, "name"))
    compact_partitions(table)
    table.expire(keep=1)
    assert len({path.name.split("-")[1] for path in list_data_files(table)}) == 14
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_local_checkpoint_dir_defaults_to_warehouse_without_modifying_session():
    settings = {"spark.sql.warehouse.dir": "file:/data/warehouse"}
    session = Mock(**{"conf.get.side_effect": settings.get})
    session.sparkContext = Mock(
        master="local[2]", **{"getCheckpointDir.return_value": None}
    )
    assert get_checkpoint_folder(session) == "file:/data/warehouse/reelkeep_scratch"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_scratch_requires_checkpoint_dir_on_cluster():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        Scratch(session, "test")


def test_interrupted_write_keeps_old_file_and_leaves_no_temp_files(tmp_path):
    class FailingStream(io.BytesIO):
        def read(self, size):
            return super().read(1) or 1 / 0

    target = f"file:{tmp_path}/titles.csv"
    staging = f"file:{tmp_path}/staging"
    write_file(io.BytesIO(b"old"), target, staging)
    with pytest.raises(ZeroDivisionError):
        write_file(FailingStream(b"new"), target, staging)
    assert [path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()] == [
        b"old"
    ]


def test_first_load_creates_table_and_next_load_replaces_it(spark, tmp_path):
    table = Lake(spark, str(tmp_path / "it's a lake"), "replaced").warehouse(
        spark.range(0).schema
    )
    assert not table.exists()
    first_version = table.load(spark.range(5))
    first_snapshot_df = table.read()
    table.load(table.read().filter("id > 2"))
    assert_rows_equal(spark.sql("SELECT * FROM replaced"), zip([3, 4]))
    assert first_snapshot_df.count() == 5
    table.roll_back(first_version.number)
    assert table.read().count() == 5


def test_failed_load_or_schema_mismatch_leaves_table_unchanged(spark, lake):
    table = lake.warehouse(StructType.fromDDL("id bigint"))
    table.load(spark.range(2))
    with pytest.raises(PySparkException):
        table.load(make_failing_df(spark))
    with pytest.raises(SchemaMismatchError):
        table.load(spark.range(9).select(col("id").cast("string")))
    with pytest.raises(SchemaMismatchError):
        lake.warehouse(StructType.fromDDL("id bigint, name string")).load(
            spark.range(9)
        )
    assert_rows_equal(table.read(), zip([0, 1]))


def test_conform_widens_adds_and_drops_columns_but_rejects_narrowing(spark):
    df = create_literal_df(spark, [("x", 1)], "extra string, n int")
    conformed_df = conform_to_schema(df, StructType.fromDDL("n bigint, absent date"))
    assert conformed_df.dtypes == [("n", "bigint"), ("absent", "date")]
    assert collect_sorted_rows(conformed_df) == [(1, None)]
    with pytest.raises(SchemaMismatchError) as exc_info:
        conform_to_schema(
            df, StructType.fromDDL("n smallint, extra int, needed int NOT NULL")
        )
    assert exc_info.value.columns == ["n", "extra", "needed"]


def test_folder_with_schema_drift_is_rejected_with_mismatched_column(spark, lake):
    valid_path = lake.path("good")
    drifted_path = lake.path("bad")
    by_year(spark, (1, "a")).write.parquet(valid_path)
    by_year(spark, (2, "b")).withColumn("year", lit("2")).write.parquet(drifted_path)
    result = read_conformed(
        spark,
        [valid_path, drifted_path],
        StructType.fromDDL("name string, year bigint"),
    )
    assert (collect_sorted_rows(result.rows), result.rejected) == (
        [("a", 1)],
        {drifted_path: ["year"]},
    )


def test_sync_updates_only_changed_partitions(spark, lake):
    table = lake.partitioned_store("titles", "year")
    table.publish(by_year(spark, (1, "same"), (2, "old"), (-3, "gone"), (None, "old")))
    unchanged_files = [
        path for path in list_data_files(table) if path.parent.name == "year=1"
    ]
    source_df = by_year(
        spark, (1, "same"), (2, "new"), (2, "new"), (4, "added"), (None, "new")
    )
    assert_rows_equal(
        sync_partitions(table, source_df),
        [
            (1, "kept", 1, 1),
            (2, "rewritten", 1, 2),
            (-3, "dropped", 1, 0),
            (4, "created", 0, 1),
            (None, "rewritten", 1, 1),
        ],
    )
    table.expire(keep=1)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(source_df)
    assert [
        path
        for path in list_data_files(table)
        if path.parent.name in ("year=1", "year=-3")
    ] == unchanged_files
    assert set(
        collect_sorted_rows(sync_partitions(table, source_df), "partition_action")
    ) == {("kept",)}
    assert len(table.history()) == 2


@pytest.mark.parametrize("single_file", [True, False])
def test_compaction_leaves_one_file_per_partition_and_is_idempotent(
    spark, lake, single_file
):
    table = lake.partitioned_store("titles", "year")
    df = by_year(spark, *((i % 2, str(i)) for i in range(20)))
    table.publish(df.repartition(4, "name"))
    assert min(count_data_files(table).values()) > 1
    compact_partitions(table, single_file)
    table.expire(keep=1)
    compacted_files = list_data_files(table)
    compact_partitions(table, single_file)
    assert len(compacted_files) == 2 and list_data_files(table) == compacted_files
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def totals(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def make_constant_df(spark, n_rows):
    return spark.range(n_rows).withColumn("n", lit(1).cast("bigint"))


def test_merge_table_applies_each_batch_once_and_defers_base_rewrite(spark, lake):
    MergeTable(lake.store("totals"), totals).seed(make_constant_df(spark, 3))
    for batch_id in (0, 1, 1, 2, 0, 3):
        table = MergeTable(lake.store("totals"), totals)
        table.seed(make_constant_df(spark, 100))
        table.merge(make_constant_df(spark, 2), batch_id)
    assert_rows_equal(table.read(), [(0, 5), (1, 5), (2, 1)])
    operations = [version.operation for version in table.store.history()]
    assert operations == ["load", "append", "append", "load", "append"]


def test_small_batches_are_compacted_without_rewriting_base(spark, lake, monkeypatch):
    monkeypatch.setattr("reelkeep.storage.merge_table.MAX_PENDING_FOLDERS", 2)
    table = MergeTable(lake.store("totals"), totals)
    table.seed(make_constant_df(spark, 50))
    for batch_id in range(6):
        table.merge(make_constant_df(spark, 1), batch_id)
    assert_rows_equal(table.read(), [(0, 7), *((key, 1) for key in range(1, 50))])
    versions = table.store.history()
    assert len({version.folders[0] for version in versions}) == 1
    assert max(len(version.folders) for version in versions) == 3
