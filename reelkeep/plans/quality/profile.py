"""Column profiling: exact statistics, and sketch-based estimates that avoid shuffling values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    trim,
    try_divide,
    when,
)

from reelkeep.functions.aggregates import distinct_sketch, top_value, sum_where
from reelkeep.functions.rows import column
from reelkeep.functions.text import is_numeric, lenient_int
from reelkeep.sources.tables import create_literal_df, read_table

SKEW_PRONE_COLUMNS = ("show_id", "title", "director", "country", "listed_in")

# Frequent-items sketch error is below 3.5 N / counters, so 40 keeps it under 10% of the threshold.
_COUNTERS_PER_FREQUENT_VALUE = 40


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact counts, lengths and the most frequent value per string column in one scan."""
    unpivoted = df.unpivot([], list(map(column, df.columns)), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    # Zero-count rows ensure every column is reported even if the table is empty.
    zero_counts = [(name, None, 0) for name in df.columns]
    value, length = col("value"), F.length("value")
    is_not_null = value.isNotNull()
    is_blank = trim(value) == ""
    return (
        value_counts.unionByName(
            create_literal_df(df.sparkSession, zero_counts, value_counts.schema)
        )
        .groupBy("column_name")
        .agg(
            sum_where("count", where=~is_not_null).alias("n_null"),
            sum_where("count", where=is_blank).alias("n_blank"),
            sum_where("count", where=~is_blank & (trim(value) != value)).alias(
                "n_padded"
            ),
            count(value).alias("n_distinct"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            try_divide(
                F.sum(length * col("count")), sum_where("count", where=is_not_null)
            ).alias("mean_length"),
            top_value("value", "count", where=is_not_null).alias("top_value"),
            F.max(when(is_not_null, col("count")).otherwise(0)).alias("top_count"),
        )
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    summaries = (
        struct(
            lit(name).alias("column_name"),
            count(column(name)).alias("n_values"),
            hll_sketch_estimate(distinct_sketch(column(name))).alias("approx_distinct"),
        )
        for name in df.columns
    )
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return non-null values occurring in at least ``share`` of the rows, with estimated counts.

    There are no false negatives, but values down to two thirds of ``share`` may also be reported.
    """
    cutoff = 0.75 * share
    k = math.ceil(1 / cutoff)
    n_counters = math.ceil(_COUNTERS_PER_FREQUENT_VALUE / share)

    def build_sketch(name: str) -> Column:
        top_k = call_function("approx_top_k", column(name), lit(k), lit(n_counters))
        return struct(lit(name).alias("column_name"), top_k.alias("top"))

    return (
        df.agg(
            count("*").alias("n_rows"),
            array(*map(build_sketch, columns)).alias("sketches"),
        )
        .select("n_rows", inline("sketches"))
        .select(
            "n_rows", "column_name", inline("top").alias("field_value", "approx_rows")
        )
        .filter(col("field_value").isNotNull())
        .filter(col("approx_rows") >= cutoff * col("n_rows"))
        .drop("n_rows")
    )


def audit_years(raw: DataFrame) -> DataFrame:
    """Return the parsed year, conversion outcome and row count per distinct raw release_year."""
    raw_year = col("raw_year")
    parsed_year = col("release_year")
    outcome = (
        when(raw_year.isNull(), "missing")
        .when(~is_numeric(raw_year), "malformed")
        .when(parsed_year.isNull(), "overflow")
        .when(parsed_year.cast("string") == raw_year, "exact")
        .otherwise("coerced")
    )
    return (
        raw.groupBy(col("release_year").alias("raw_year"))
        .agg(count("*").alias("n_rows"))
        .withColumn("release_year", lenient_int(raw_year))
        .select(raw_year, parsed_year, outcome.alias("outcome"), "n_rows")
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, blanks, padding, distinct values, lengths and top value."""
    return profile_columns(read_table(spark, data_dir, "titles_raw"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality to find candidate keys and near-constant columns."""
    return estimate_cardinality(read_table(spark, data_dir, "titles_raw"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that occur in roughly 1% or more of the raw rows and could skew joins."""
    raw = read_table(spark, data_dir, "titles_raw")
    return estimate_frequent_values(raw, SKEW_PRONE_COLUMNS, share=0.01)


def year_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of leniently casting each year string, including those cast to null."""
    return audit_years(read_table(spark, data_dir, "titles_raw"))
