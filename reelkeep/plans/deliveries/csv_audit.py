"""Audit raw-zone CSV files for header drift, column types and malformed lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    length,
    lit,
    posexplode,
    size,
    substring,
    when,
)

from reelkeep.functions import csv
from reelkeep.functions.text import full_match
from reelkeep.plans.curation.titles import TITLE_CURATION
from reelkeep.schemas import RAW_COLUMNS
from reelkeep.sources.csv_texts import parse_texts, split_texts
from reelkeep.sources.tables import read_table
from reelkeep.storage.lake import Lake

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*"
_TIMESTAMP_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2})?"
)

# Column types in order of preference, mapped to the inferred value types each can hold.
_COMPATIBLE_TYPES = {
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "double"),
    "boolean": ("boolean",),
    "date": ("date",),
    "timestamp": ("date", "timestamp"),
}


def _parse_header() -> Column:
    return csv.parse_header(csv.first_line(col("csv_text")))


def _infer_value_type(value: Column) -> Column:
    numeric_type = (
        when(value.try_cast("int").isNotNull(), "int")
        .when(value.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("double")
    )
    is_valid_date = substring(value, 1, 10).try_cast("date").isNotNull()
    temporal_type = when(length(value) == 10, "date").otherwise("timestamp")
    return (
        when(full_match(value, _INTEGER_PATTERN), numeric_type)
        .when(full_match(value, _DECIMAL_PATTERN), "double")
        .when(full_match(value, "(?i:true|false)"), "boolean")
        .when(full_match(value, _TIMESTAMP_PATTERN) & is_valid_date, temporal_type)
        .when(value.isNotNull(), "string")
    )


def _resolve_column_type(value_types: Column) -> Column:
    def select_if_compatible(type_name: str) -> Column:
        incompatible_types = array_except(
            value_types, lit(list(_COMPATIBLE_TYPES[type_name]))
        )
        return when(
            (size(value_types) > 0) & (size(incompatible_types) == 0), type_name
        )

    return coalesce(*map(select_if_compatible, _COMPATIBLE_TYPES), lit("string"))


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return the non-null count and narrowest compatible type for each file's header columns.

    A column falls back to string if it has any incompatible value or no values at all.
    """
    column_stats = (
        split_texts(files.select("source_name", "csv_text"))
        .select(
            "source_name",
            posexplode(csv.field_values("record")).alias("position", "value"),
        )
        .groupBy(
            "source_name",
            "position",
            _infer_value_type(col("value")).alias("value_type"),
        )
        .agg(count("value").alias("n_values"))
        .groupBy("source_name", "position")
        .agg(
            F.sum("n_values").alias("n_values"),
            collect_set("value_type").alias("value_types"),
        )
    )
    header_columns = files.select(
        "source_name", posexplode(_parse_header()).alias("position", "column_name")
    )
    return header_columns.join(
        column_stats, ["source_name", "position"], "left"
    ).select(
        "source_name",
        (col("position") + 1).alias("column_no"),
        "column_name",
        coalesce("n_values", lit(0)).alias("n_values"),
        _resolve_column_type(col("value_types")).alias("inferred_type"),
    )


def malformed_lines(files: DataFrame) -> DataFrame:
    """Return lines with a repeated header, an unclosed quote or the wrong number of fields."""
    n_fields = size("fields")
    n_expected = size("header")
    error_type = (
        when(col("record") == col("header_line"), "repeated_header")
        .when(csv.has_unclosed_quote(element_at("fields", -1)), "open_quote")
        .when(n_fields < n_expected, "too_few")
        .when(n_fields > n_expected, "too_many")
    )
    lines = split_texts(files.select("source_name", "csv_text"))
    # Drop valid lines with explode; a filter would make Spark re-split each line per reference.
    return lines.withColumn("fields", csv.split_raw_fields("record")).select(
        "source_name",
        "line_no",
        explode(array_compact(array(error_type))).alias("fault"),
        n_fields.alias("n_fields"),
        n_expected.alias("n_expected"),
        col("record").alias("line_text"),
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report each file's missing, extra and reordered columns and the dedup key it supports."""
    expected = lit(list(RAW_COLUMNS))
    header = col("header")
    extra_columns = F.filter(header, lambda name: ~name.isin(*RAW_COLUMNS))
    actual_order = array_intersect(header, expected)
    return files.select("source_name", _parse_header().alias("header")).select(
        "source_name",
        size(header).alias("n_columns"),
        array_join(array_except(expected, header), ",").alias("missing_columns"),
        array_join(extra_columns, ",").alias("extra_columns"),
        (actual_order != array_intersect(expected, header)).alias("is_reordered"),
        coalesce(TITLE_CURATION.key_name_for(header), lit("none")).alias("dedup_key"),
    )


def read_multiline_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw-zone files, preserving quoted line breaks and aligning columns by name."""
    files = read_table(spark, data_dir, "raw_csv_files").select(
        "source_name", "csv_text"
    )
    return parse_texts(files, RAW_COLUMNS, multiline=True).drop("is_complete")


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column of each raw-zone file from all of its values."""
    return infer_column_types(read_table(spark, data_dir, "raw_csv_files"))


def quarantine_malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that a permissive CSV reader would silently pad, truncate or misparse."""
    quarantine = Lake.fresh(spark, "malformed_lines").store("quarantine")
    quarantine.publish(malformed_lines(read_table(spark, data_dir, "raw_csv_files")))
    return quarantine.read()


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw-zone file's header with the expected columns."""
    return detect_header_drift(read_table(spark, data_dir, "raw_csv_files"))
