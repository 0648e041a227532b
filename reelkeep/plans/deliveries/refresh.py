"""Daily refresh pipeline that loads each source's latest archive into the warehouse table.

Each stage publishes its data and then the run report, tagged with the stage name. The next stage
is driven only by that report, so a run can start at any stage or resume an interrupted run. A
stage interrupted before publishing its report is rerun, which overwrites its earlier output.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when
from pyspark.sql.types import StructType

from reelkeep.operators.conform import conform_to_schema
from reelkeep.plans.deliveries.ingest import LANDED, unpack_newest_archives
from reelkeep.plans.deliveries.transform import curate_files
from reelkeep.schemas import REFRESHED_SCHEMA
from reelkeep.sources.inbox import select_top_file_per_source
from reelkeep.sources.tables import create_literal_df, read_table
from reelkeep.storage.lake import Lake
from reelkeep.storage.raw_zone import FROM_ARCHIVE, LOOSE
from reelkeep.storage.scratch import Scratch
from reelkeep.storage.snapshots import SnapshotStore

log = logging.getLogger(__name__)

STAGES = ("unpack", "land", "transform", "load")
LOADED = "loaded"

_STATUS_AFTER = dict(
    zip(STAGES, ("unpacked", LANDED, "transformed", LOADED), strict=True)
)
_ROW_COUNTS = ("rows_read", "rows_clean", "rows_kept")
_LANDING_COLUMNS = (
    "source_name string, status string, failed_stage string, archive_name string, "
    "member_name string, raw_origin string"
)
_REPORT_COLUMNS = (
    f"{_LANDING_COLUMNS}, dedup_key string, missing_columns string, "
    "rows_read bigint, rows_clean bigint, rows_kept bigint"
)


def refresh(
    inbox: DataFrame | None,
    lake: Lake,
    start: str | None = STAGES[0],
    through: str = STAGES[-1],
    renames: Mapping[str, str] | None = None,
    fallback: str | None = None,
) -> DataFrame:
    """Run `STAGES` from ``start`` to ``through`` and return a report with one row per source.

    With ``start=None``, the run resumes after the last completed stage. ``inbox`` is required only
    to unpack, and to land the unarchived file named ``fallback`` for sources missing from the last
    unpack report. ``renames`` maps source column names to canonical names.

    A failed source has failed_stage set and the reason as its status: ``no_archive``,
    ``bad_archive``, ``no_csv``, ``no_file`` or ``missing_columns``. It skips downstream stages,
    retains its existing data in them and does not block other sources. Only rows from successful
    sources are replaced, so reruns are idempotent and failures cause no data loss.
    """
    report_store = lake.store("reports/refresh")
    start_index = (
        STAGES.index(start) if start else _count_completed_stages(report_store)
    )
    if start_index == len(STAGES):
        log.warning(
            "nothing to resume: no run has got past unpacking since the last load"
        )
    for stage in STAGES[start_index : STAGES.index(through) + 1]:
        with Scratch(lake.spark, stage):
            match stage:
                case "unpack":
                    report = _unpack(_require_inbox(inbox, stage), lake)
                case "land":
                    report = _land(
                        _read_stage_report("unpack", report_store),
                        lake,
                        inbox,
                        fallback,
                    )
                case "transform":
                    report = _transform(
                        _read_stage_report("land", report_store), lake, renames
                    )
                case _:
                    report = _load(_read_stage_report("transform", report_store), lake)
            _publish_report(report, stage, report_store)
    return report_store.read()


def _require_inbox(inbox: DataFrame | None, stage: str) -> DataFrame:
    if inbox is None:
        raise ValueError(f"the {stage} stage needs the inbox")
    return inbox


def _count_completed_stages(report_store: SnapshotStore) -> int:
    stage = report_store.current_tag("stage")
    return STAGES.index(stage) + 1 if stage else 0


def _read_stage_report(stage: str, report_store: SnapshotStore) -> DataFrame:
    """Return the stage's latest report, or an empty report if the stage has never completed."""
    current = report_store.current()
    for version_number in range(current.number if current else 0, 0, -1):
        if report_store.version(version_number).tags.get("stage") == stage:
            return report_store.read(version_number)
    return create_literal_df(report_store.spark, [], _REPORT_COLUMNS)


def _filter_succeeded(report: DataFrame) -> DataFrame:
    return report.filter(col("failed_stage").isNull())


def _mark_failed(
    report: DataFrame, condition: Column, stage: str, reason: str
) -> DataFrame:
    """Mark sources matching ``condition`` as failed, preserving any earlier failure."""
    newly_failed = col("failed_stage").isNull() & condition
    updates = {"failed_stage": stage, "status": reason}
    return report.withColumns(
        {
            name: when(newly_failed, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def _unpack(inbox: DataFrame, lake: Lake) -> DataFrame:
    report = unpack_newest_archives(inbox, lake.unpacked)
    return report.withColumn("failed_stage", when(col("status") != LANDED, "unpack"))


def _land(
    unpack_report: DataFrame, lake: Lake, inbox: DataFrame | None, fallback: str | None
) -> DataFrame:
    members = unpack_report.withColumns(
        {
            "file_name": col("member_name"),
            "file_path": lake.unpacked.path_of("source_name"),
        }
    )
    report = lake.raw.copies(members, FROM_ARCHIVE, _LANDING_COLUMNS)
    if fallback:
        unmatched_files = _require_inbox(inbox, "land").join(
            unpack_report, "source_name", "anti"
        )
        fallback_files = select_top_file_per_source(
            unmatched_files, when(col("file_name") == fallback, 1)
        )
        report = report.union(lake.raw.copies(fallback_files, LOOSE, _LANDING_COLUMNS))
    return _mark_failed(report, col("raw_origin").isNull(), "land", "no_file")


def _transform(
    land_report: DataFrame, lake: Lake, renames: Mapping[str, str] | None
) -> DataFrame:
    files = _filter_succeeded(land_report).withColumn(
        "raw_path", lake.raw.path_of("source_name")
    )
    with (
        Scratch(lake.spark, "transformed") as scratch,
        curate_files(
            lake.raw, files, ["source_name"], renames, ["archive_name"]
        ) as curated,
    ):
        counts = curated.report
        lacks_key = col("dedup_key").isNull()
        joined = land_report.drop(*counts.columns[1:]).join(
            counts, "source_name", "left"
        )
        report = scratch.keep(
            _mark_failed(joined, lacks_key, "transform", "missing_columns")
        )
        lake.processed.publish(
            _merge_with_stored_rows(curated.rows, report, lake.processed)
        )
    return report


def _load(transform_report: DataFrame, lake: Lake) -> DataFrame:
    table = lake.warehouse(REFRESHED_SCHEMA)
    updates = lake.processed.read().join(
        _filter_succeeded(transform_report), "source_name", "semi"
    )
    table.load(_merge_with_stored_rows(updates, transform_report, table.store))
    return transform_report


def _merge_with_stored_rows(
    updates: DataFrame, report: DataFrame, store: SnapshotStore
) -> DataFrame:
    """Union ``updates`` with the stored rows of sources that did not succeed in this run."""
    conformed = conform_to_schema(updates, REFRESHED_SCHEMA)
    if store.current() is None:
        return conformed
    retained = store.read().join(_filter_succeeded(report), "source_name", "anti")
    return conformed.union(conform_to_schema(retained, REFRESHED_SCHEMA))


def _publish_report(report: DataFrame, stage: str, report_store: SnapshotStore) -> None:
    status = when(isnull("failed_stage"), _STATUS_AFTER[stage]).otherwise(col("status"))
    metrics = report_store.publish_measured(
        conform_to_schema(
            report.withColumn("status", status), StructType.fromDDL(_REPORT_COLUMNS)
        ),
        stage=lit(stage),
        failed_sources=count("failed_stage"),
        **{name: F.sum(name) for name in _ROW_COUNTS},
    ).tags
    summary = ", ".join(
        f"{name} {value}" for name, value in metrics.items() if value is not None
    )
    level = logging.WARNING if metrics["failed_sources"] else logging.INFO
    log.log(level, "refresh: %s; see %s", summary, report_store.path)


def refresh_catalogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every source from its latest ZIP and return the warehouse table's titles."""
    lake = Lake.fresh(spark, "catalogues")
    refresh(read_table(spark, data_dir, "inbox_files"), lake)
    return spark.table(lake.table_name).drop("archive_name")


def refresh_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every source and report its status and row counts."""
    return refresh(
        read_table(spark, data_dir, "inbox_files"), Lake.fresh(spark, "catalogues")
    )
