"""Column lists and declared schemas of the catalogue's tables."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns of a raw title record, in source order. All arrive as strings.
RAW_COLUMNS = (
    "show_id",
    "show_type",
    "title",
    "director",
    "cast_list",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
)
WAREHOUSE_COLUMNS = tuple(name for name in RAW_COLUMNS if name != "rating")

# Common source column aliases, mapped to their canonical names.
COMMON_ALIASES = {"type": "show_type", "cast": "cast_list", "released": "release_year"}

# Non-key attributes: the column lists above without show_id.
RAW_FIELDS = RAW_COLUMNS[1:]
WAREHOUSE_FIELDS = WAREHOUSE_COLUMNS[1:]

RAW_SCHEMA = StructType([StructField(name, StringType()) for name in RAW_COLUMNS])

WAREHOUSE_SCHEMA = StructType(
    [
        StructField(name, IntegerType() if name == "release_year" else StringType())
        for name in WAREHOUSE_COLUMNS
    ]
)

# Schema of the warehouse table that stores catalogues from multiple sources.
SOURCED_WAREHOUSE_SCHEMA = StructType(
    [StructField("source_name", StringType()), *WAREHOUSE_SCHEMA]
)

# The multi-source schema used by refreshes, which also records each row's source archive.
REFRESHED_SCHEMA = StructType(
    [*SOURCED_WAREHOUSE_SCHEMA, StructField("archive_name", StringType())]
)

CHANGE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("show_id", StringType()),
        StructField("change_kind", StringType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *(RAW_SCHEMA[name] for name in RAW_FIELDS),
    ]
)

INBOX_SCHEMA = StructType(
    [
        StructField("source_name", StringType()),
        StructField("file_name", StringType()),
        StructField("modified_at", TimestampNTZType()),
        StructField("file_bytes", BinaryType()),
    ]
)

CSV_TEXT_SCHEMA = StructType(
    [
        StructField("source_name", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("csv_text", StringType()),
    ]
)
