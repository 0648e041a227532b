"""Validation rules for data quality issues that null checks cannot detect."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    explode,
    lit,
    size,
    trim,
    try_divide,
    when,
)

from reelkeep.functions.text import full_match
from reelkeep.functions.titles import DURATION_PATTERN
from reelkeep.operators.dedup import find_duplicate_values
from reelkeep.operators.skew import lookup_join
from reelkeep.sources.tables import read_table
from reelkeep.storage.lake import Lake
from reelkeep.storage.snapshots import SnapshotStore


@dataclass(frozen=True)
class ValueRule:
    """Every non-null value of a column must satisfy a predicate."""

    name: str
    column: str
    test: Callable[[Column], Column]

    def flag(self, df: DataFrame) -> DataFrame:
        """Add a column named after the rule that is true for rows that violate it."""
        return df.withColumn(self.name, ~self.test(F.col(self.column)))


@dataclass(frozen=True)
class UniqueRule:
    """Every non-null value of a column must be unique."""

    name: str
    column: str

    def flag(self, df: DataFrame) -> DataFrame:
        """Add a column named after the rule that is true for rows that violate it."""
        duplicates = find_duplicate_values(df, self.column).withColumn(
            self.name, lit(True)
        )
        return lookup_join(df, duplicates, [self.column], "left")


Rule = ValueRule | UniqueRule

TITLE_RULES = (
    ValueRule("id_format", "show_id", lambda col: full_match(col, "s[0-9]+")),
    UniqueRule("id_unique", "show_id"),
    ValueRule("type_known", "show_type", lambda col: col.isin("Movie", "TV Show")),
    ValueRule("title_present", "title", lambda col: trim(col) != ""),
    ValueRule("year_format", "release_year", lambda col: full_match(col, "[0-9]{4}")),
    ValueRule(
        "duration_format", "duration", lambda col: full_match(col, DURATION_PATTERN)
    ),
    ValueRule(
        "rating_not_duration", "rating", lambda col: ~full_match(col, DURATION_PATTERN)
    ),
)


def find_invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each invalid row once, listing all the rules it violates in ``broken_rules``."""
    flagged = df
    for rule in rules:
        flagged = rule.flag(flagged)
    violations = array_compact(
        array(*(when(F.col(rule.name), rule.name) for rule in rules))
    )
    with_violations = flagged.select(*df.columns, violations.alias("broken_rules"))
    return with_violations.filter(size("broken_rules") > 0)


def validate(
    df: DataFrame, rules: Sequence[Rule], quarantine: SnapshotStore
) -> DataFrame:
    """Quarantine invalid rows and return the checked and failed row counts per rule."""
    quarantine.publish(find_invalid_rows(df, rules))
    checked_counts = df.agg(*(count(rule.column).alias(rule.name) for rule in rules))
    failed_counts = (
        quarantine.read()
        .select(explode("broken_rules").alias("rule_name"))
        .groupBy("rule_name")
        .agg(count("*").alias("n_failed"))
    )
    return (
        checked_counts.unpivot([], None, "rule_name", "n_checked")
        .join(failed_counts, "rule_name", "left")
        .fillna({"n_failed": 0})
        .withColumn("fail_share", try_divide("n_failed", "n_checked"))
    )


def validate_title_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw delivery against the title rules and quarantine invalid rows for review."""
    quarantine = Lake.fresh(spark, "validation").store("quarantine")
    return validate(read_table(spark, data_dir, "titles_raw"), TITLE_RULES, quarantine)
