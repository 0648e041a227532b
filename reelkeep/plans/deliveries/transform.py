"""Transform stage of a refresh: convert raw CSV files to curated Parquet.

Each file has its own header and therefore its own deduplication key. All files are curated in a
single query plan that selects the key per file. This takes one scan and one shuffle regardless of
the number of sources, and very large files are split across tasks.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count_if,
    isnull,
    lit,
    when,
)

from reelkeep.functions.csv import resolve_header_names
from reelkeep.operators.curation import (
    stage_counts,
    select_curated_rows,
    curate_with_counts,
)
from reelkeep.plans.curation.titles import TITLE_CURATION
from reelkeep.schemas import COMMON_ALIASES, RAW_COLUMNS, SOURCED_WAREHOUSE_SCHEMA
from reelkeep.sources.csv_files import read_aligned, with_headers
from reelkeep.sources.csv_records import build_header_layout
from reelkeep.sources.tables import read_table
from reelkeep.storage.lake import Lake
from reelkeep.storage.raw_zone import RawZone
from reelkeep.storage.scratch import Scratch, cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CuratedFiles:
    """The result of curating CSV files.

    Attributes:
        rows: The curated titles, with the file key columns first.
        report: Each file's dedup_key, missing_columns, rows_read, rows_clean and rows_kept. A file
            whose header supports no deduplication key yields no rows, and only rows_read is counted.
    """

    rows: DataFrame
    report: DataFrame


@contextmanager
def curate_files(
    zone: RawZone,
    files: DataFrame,
    file_key: Sequence[str],
    renames: Mapping[str, str] | None = None,
    carried: Sequence[str] = (),
    keep_added: bool = False,
) -> Iterator[CuratedFiles]:
    """Curate each file independently. Read the result inside the ``with`` block.

    ``files`` has one row per raw-zone file, with its raw_path and the ``file_key`` columns.
    ``renames`` maps source column names to canonical names. The ``carried`` columns are passed
    through from each file to its titles. ``keep_added`` also includes each record's added_fields.
    """
    spec = replace(TITLE_CURATION, scope=tuple(file_key))
    with Scratch(zone.spark, "headers") as scratch:
        file_metadata = scratch.save(
            with_headers(files.select(*file_key, *carried, "raw_path"))
            .withColumn(
                "layout",
                build_header_layout(col("header"), RAW_COLUMNS, renames, keep_added),
            )
            .withColumn("header", resolve_header_names(col("header"), renames))
            .withColumn("dedup_key", spec.key_name_for(col("header")))
        )
        key_exprs = [
            when(col("dedup_key") == key.name, expr)
            for key in spec.keys
            for expr in key.expressions()
        ]
        is_valid = col("is_complete") & col("dedup_key").isNotNull()
        records = read_aligned(zone.path, file_metadata.drop("header"), RAW_COLUMNS)
        with cached(
            curate_with_counts(records, spec, key_exprs, is_valid)
        ) as curated_with_counts:
            counts = curated_with_counts.groupBy(*file_key).agg(*stage_counts())
            yield CuratedFiles(
                rows=select_curated_rows(curated_with_counts).drop(
                    "dedup_key", "is_complete"
                ),
                report=_build_report(
                    file_metadata.join(counts, list(file_key), "left"), file_key
                ),
            )


def _build_report(file_stats: DataFrame, file_key: Sequence[str]) -> DataFrame:
    has_key = col("dedup_key").isNotNull()
    missing_columns = array_except(lit(list(RAW_COLUMNS)), "header")
    return file_stats.fillna(0, ["rows_read", "rows_clean", "rows_kept"]).select(
        *file_key,
        "dedup_key",
        array_join(missing_columns, ",").alias("missing_columns"),
        "rows_read",
        when(has_key, col("rows_clean")).alias("rows_clean"),
        when(has_key, col("rows_kept")).alias("rows_kept"),
    )


def transform(
    lake: Lake,
    files: DataFrame | None = None,
    renames: Mapping[str, str] | None = None,
    keep_added: bool = False,
) -> DataFrame:
    """Curate the raw files, overwrite the processed snapshot, and publish and return the report.

    ``files`` limits the run to specific raw-zone sources, identified by source_name and raw_path.
    See `curate_files` for ``renames`` and ``keep_added``.
    """
    input_files = lake.raw.list_files() if files is None else files
    report_store = lake.store("reports/transform")
    with curate_files(
        lake.raw, input_files, ["source_name"], renames, (), keep_added
    ) as curated:
        lake.processed.publish(curated.rows)
        report_store.publish_measured(
            curated.report, unusable_files=count_if(isnull("dedup_key"))
        )
    if n_files := report_store.current_tag("unusable_files"):
        log.warning(
            "%d files lack a required column; see %s", n_files, report_store.path
        )
    return report_store.read()


def harmonise_raw_files(
    lake: Lake, aliases: Mapping[str, str] = COMMON_ALIASES
) -> DataFrame:
    """Load raw files with source-specific column names into the warehouse and return the report.

    Each title column is read from the first header column matching its name or an alias. Columns
    outside the warehouse schema stay in the processed snapshot as ``name=value`` added_fields.
    """
    report = transform(lake, renames=aliases, keep_added=True)
    lake.warehouse(SOURCED_WAREHOUSE_SCHEMA).load(lake.processed.read())
    return report


def land_csv_texts(csv_texts: DataFrame, zone: RawZone) -> DataFrame:
    """Write each source's csv_text value to the raw zone as a CSV file."""
    content = col("csv_text").cast("binary").alias("file_bytes")
    return zone.land(
        csv_texts.select("source_name", lit("titles.csv").alias("file_name"), content)
    )


def transform_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate each raw CSV using the key its header supports and publish the processed snapshot."""
    lake = Lake.fresh(spark, "transform")
    transform(
        lake, land_csv_texts(read_table(spark, data_dir, "raw_csv_files"), lake.raw)
    )
    return lake.processed.read()
