"""Lenient curation strategies that retain titles the standard curation drops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    nullif,
    trim,
    when,
)

from reelkeep.functions.aggregates import top_value, sum_where
from reelkeep.functions.rows import count_true
from reelkeep.functions.text import full_match
from reelkeep.functions.titles import DURATION_PATTERN
from reelkeep.operators.cleaning import drop_incomplete
from reelkeep.operators.curation import normalize
from reelkeep.operators.dedup import deduplicate, find_duplicate_values
from reelkeep.operators.skew import HotKeys
from reelkeep.plans.curation.titles import TITLE_CURATION
from reelkeep.schemas import RAW_FIELDS
from reelkeep.sources.tables import read_table
from reelkeep.storage.scratch import self_contained

REQUIRED_COLUMNS = ("show_id", "show_type", "title")


def curate_leniently(raw: DataFrame) -> DataFrame:
    """Keep the most complete record for each title that has an id, a type and a name.

    Durations misplaced in the rating column are restored first. ``n_missing`` counts the null
    fields in the retained record.
    """
    misplaced_duration = when(full_match("rating", DURATION_PATTERN), col("rating"))
    repaired = drop_incomplete(raw, REQUIRED_COLUMNS).withColumn(
        "duration", coalesce("duration", misplaced_duration)
    )
    cleaned = normalize(repaired, TITLE_CURATION)
    n_missing = count_true(col(name).isNull() for name in cleaned.columns)
    deduplicated = deduplicate(cleaned, ["show_id"], order_by=[n_missing])
    return deduplicated.withColumn("n_missing", n_missing)


@self_contained
def merge_by_majority(rows: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Build one row per key from the most frequent trimmed, non-empty value of each string field.

    Ties resolve to the smallest value. ``n_rows`` counts the merged rows and ``n_disputed`` the
    fields with conflicting values. Most keys have a single row and skip the merge.
    """
    trimmed_values = {name: nullif(trim(name), lit("")) for name in fields}
    cleaned = (
        rows.filter(col(key).isNotNull())
        .select(key, *fields)
        .withColumns(trimmed_values)
    )
    duplicate_keys = find_duplicate_values(cleaned, key)
    hot_keys = HotKeys.find(cleaned, [key])
    unique_rows = hot_keys.join(cleaned, duplicate_keys, "anti").withColumns(
        {"n_rows": lit(1), "n_disputed": lit(0)}
    )
    return _merge_by_majority_vote(
        hot_keys.join(cleaned, duplicate_keys, "semi"), key, fields
    ).unionByName(unique_rows)


def _merge_by_majority_vote(
    duplicates: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Select the mode of each field per key, pre-aggregating by value to reduce hot key skew."""
    value_counts = (
        duplicates.unpivot(key, list(fields), "_field", "_value")
        .groupBy(key, "_field", "_value")
        .count()
    )
    field_filters = {
        name: (col("_field") == name) & isnotnull("_value") for name in fields
    }
    return value_counts.groupBy(key).agg(
        *(
            top_value("_value", "count", field_filters[name]).alias(name)
            for name in fields
        ),
        sum_where("count", where=col("_field") == fields[0]).alias("n_rows"),
        count_true(
            count_if(condition) > 1 for condition in field_filters.values()
        ).alias("n_disputed"),
    )


def curate_with_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the main delivery, repairing misplaced durations and allowing null optional fields."""
    return curate_leniently(read_table(spark, data_dir, "titles_raw"))


def consolidate_duplicate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each title's duplicate records using the most frequent value of each field."""
    return merge_by_majority(
        read_table(spark, data_dir, "titles_raw"), "show_id", RAW_FIELDS
    )
