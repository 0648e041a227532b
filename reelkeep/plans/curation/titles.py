"""Standard curation of the title catalogue, with per-run metrics."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StructType

from reelkeep.functions.aggregates import sum_where
from reelkeep.functions.csv import CSV_QUOTE_OPTIONS
from reelkeep.functions.text import match_key
from reelkeep.operators.cleaning import drop_incomplete, is_complete
from reelkeep.operators.conform import apply_column_aliases
from reelkeep.operators.curation import (
    CurationSpec,
    curate,
    normalize,
    stage_counts,
    select_curated_rows,
    curate_with_counts,
)
from reelkeep.operators.dedup import DedupKey
from reelkeep.schemas import RAW_COLUMNS
from reelkeep.sources.csv_files import read_csv
from reelkeep.sources.tables import read_table
from reelkeep.storage.lake import Lake
from reelkeep.storage.snapshots import SnapshotStore, Tags

log = logging.getLogger(__name__)

BY_ID = DedupKey("show_id", ("show_id",))
BY_NATURAL_KEY = DedupKey(
    "natural", ("title", "release_year", "show_type"), caseless=("title",)
)

TITLE_CURATION = CurationSpec(
    keys=(BY_ID, BY_NATURAL_KEY),
    integer_columns=("release_year",),
    trimmed_columns=("title",),
    dropped_columns=("rating",),
)


@dataclass(frozen=True)
class CurationReport:
    """The dedup key and per-stage row counts of a curation run."""

    dedup_key: str
    rows_read: int
    rows_clean: int
    rows_kept: int

    @property
    def duplicates_removed(self) -> int:
        """The number of complete rows removed by deduplication."""
        return self.rows_clean - self.rows_kept


def publish_curated(
    df: DataFrame,
    spec: CurationSpec,
    processed: SnapshotStore,
    tags: Tags | None = None,
    n_files: int | None = None,
) -> CurationReport:
    """Curate a delivery and replace the processed snapshot, in one scan and one shuffle.

    Row counts are observed during the write and stored with the new version. ``n_files`` sets the
    number of output files at the cost of a second shuffle; by default Spark sizes them.
    """
    key = spec.key_for(df.columns)
    with_counts = curate_with_counts(df, spec, key.expressions())
    if n_files is not None:
        with_counts = with_counts.repartition(n_files)
    observation = Observation()
    staged = processed.stage(
        select_curated_rows(with_counts.observe(observation, *stage_counts()))
    )
    report = CurationReport(key.name, **observation.get)
    processed.publish(staged, {**vars(report), **(tags or {})})
    log.info("%s, %d duplicates removed", report, report.duplicates_removed)
    return report


def curate_csv(
    path: str,
    processed: SnapshotStore,
    schema: StructType | None = None,
    renames: Mapping[str, str] | None = None,
    n_files: int | None = None,
) -> CurationReport:
    """Curate one CSV delivery of titles using the columns in its header.

    Standard columns are read as strings so that ids like ``007`` and ``7`` remain distinct. Other
    columns keep their inferred types, which takes an extra pass unless ``schema`` is provided.
    ``renames`` maps source column names to the standard names.
    """
    spark = processed.spark
    if schema is None:
        untyped = spark.read.csv(path, header=True, **CSV_QUOTE_OPTIONS)
        standard_mask = [
            name in RAW_COLUMNS
            for name in apply_column_aliases(untyped, renames).columns
        ]
        inferred = untyped if all(standard_mask) else read_csv(spark, path)
        fields = zip(standard_mask, untyped.schema, inferred.schema, strict=True)
        schema = StructType(
            [
                string_field if is_standard else inferred_field
                for is_standard, string_field, inferred_field in fields
            ]
        )
    delivery = apply_column_aliases(read_csv(spark, path, schema), renames)
    return publish_curated(delivery, TITLE_CURATION, processed, n_files=n_files)


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned main delivery before deduplication, with each row's match key."""
    complete = drop_incomplete(read_table(spark, data_dir, "titles_raw"))
    return normalize(complete, TITLE_CURATION).withColumn(
        "title_key", match_key("title")
    )


def curate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the main delivery, deduplicate by show_id and publish the processed snapshot."""
    processed = Lake.fresh(spark, "curated").processed
    publish_curated(
        read_table(spark, data_dir, "titles_raw"), TITLE_CURATION, processed
    )
    return processed.read()


def curate_titles_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate each partner's listings, which have no show_id, by title, year and type.

    The earliest listing is kept because listing_id is the first tiebreaker.
    """
    processed = Lake.fresh(spark, "curated_listings").processed
    partner_spec = replace(TITLE_CURATION, scope=("partner",))
    publish_curated(
        read_table(spark, data_dir, "partner_titles"), partner_spec, processed
    )
    return processed.read()


def dedup_by_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the main delivery, deduplicating by title, year and type so reissues appear once."""
    natural_key_spec = replace(TITLE_CURATION, keys=(BY_NATURAL_KEY,))
    return curate(read_table(spark, data_dir, "titles_raw"), natural_key_spec)


def curation_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the main delivery's rows that curation would keep and drop, shuffling only ids."""
    raw = read_table(spark, data_dir, "titles_raw")
    id_counts = raw.groupBy(
        when(is_complete(raw), col("show_id")).alias("clean_id")
    ).count()
    counts = id_counts.agg(
        sum_where("count").alias("rows_read"),
        sum_where("count", where=col("clean_id").isNotNull()).alias("rows_clean"),
        count("clean_id").alias("rows_kept"),
    )
    return counts.withColumns(
        {
            "rows_incomplete": col("rows_read") - col("rows_clean"),
            "duplicates_removed": col("rows_clean") - col("rows_kept"),
        }
    )
