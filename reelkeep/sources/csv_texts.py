"""Parse CSV files stored in a DataFrame, with one whole file per csv_text value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
)

from reelkeep.functions import csv
from reelkeep.operators.skew import spread
from reelkeep.sources.csv_records import align_records, build_header_layout

RECORDS_PER_BLOCK = 1_000


def split_texts(files_df: DataFrame, multiline: bool = False) -> DataFrame:
    """Split each file into one row per data record. Supports streaming DataFrames.

    Each row has the file's other columns, the unparsed ``record`` and ``header_line``, ``header``
    as an array of names, a 1-based ``record_no``, and a ``line_no`` that also counts the header and
    blank lines. With ``multiline``, line breaks inside quotes are not counted.

    The task that reads a file only finds record boundaries. Records are then repartitioned in
    blocks so that a large file is parsed in parallel across the cluster.
    """
    passthrough = [name for name in files_df.columns if name != "csv_text"]
    split_fn = csv.split_records if multiline else csv.split_lines
    lines = transform(
        split_fn(col("csv_text")),
        lambda text, index: struct(text.alias("text"), (index + 1).alias("line_no")),
    )
    lines_df = files_df.select(
        *passthrough,
        F.filter(lines, lambda line: csv.has_content(line["text"])).alias("_lines"),
    )
    blocks = transform(
        sequence(lit(1), greatest(size("_lines") - 1, lit(1)), lit(RECORDS_PER_BLOCK)),
        lambda start: struct(
            get("_lines", 0)["text"].alias("header_line"),
            start.alias("_first_record"),
            F.slice("_lines", start + 1, RECORDS_PER_BLOCK).alias("_block"),
        ),
    )
    return (
        lines_df.select(*passthrough, inline(blocks))
        .withColumn("header", csv.parse_header(col("header_line")))
        .transform(spread, *passthrough, "_first_record")
        .select("*", posexplode("_block").alias("_offset", "_line"))
        .select(
            *passthrough,
            "header_line",
            "header",
            (col("_first_record") + col("_offset")).cast("bigint").alias("record_no"),
            col("_line.line_no").cast("bigint").alias("line_no"),
            col("_line.text").alias("record"),
        )
    )


def parse_texts(
    df: DataFrame,
    columns: Sequence[str],
    multiline: bool = False,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse all files into string ``columns``, matched by header name or through ``renames``.

    Each row also has its file's other columns, its ``record_no``, and an ``is_complete`` flag that
    is true if the record has a value for every column in its own file's header.
    """
    passthrough = [*(name for name in df.columns if name != "csv_text"), "record_no"]
    layout = build_header_layout(col("header"), columns, renames).alias("layout")
    return align_records(
        split_texts(df, multiline).select(*passthrough, "record", layout), columns
    )
