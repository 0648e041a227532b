"""CSV file I/O using Spark's built-in data source, which splits large files across tasks."""

import io
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    left,
    length,
    lit,
    octet_length,
    sequence,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from reelkeep.functions import csv
from reelkeep.operators.per_file import FileRow, for_each_file
from reelkeep.sources.csv_records import align_records
from reelkeep.storage.files import open_file

# Enough for the header layouts of well over 100,000 typical files.
MAX_BROADCAST_BYTES = 32 << 20
BYTES_PER_SLICE = 128 << 20


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files that share a header and escape quotes by doubling them.

    Without a ``schema``, types are inferred in an extra pass. Empty and missing fields are null
    and extra fields are ignored. Each line is one record unless ``multiline`` is set, which
    also prevents files from being split across tasks.
    """
    reader = spark.read.options(header=True, **csv.CSV_QUOTE_OPTIONS)
    return reader.csv(
        path, schema=schema, inferSchema=schema is None, multiLine=multiline
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a new folder of CSV files for `read_csv`, preserving whitespace Spark would trim."""
    writer = rows.write.options(header=True, **csv.CSV_QUOTE_OPTIONS)
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def with_headers(files: DataFrame) -> DataFrame:
    """Add ``header``, the column names of the file at raw_path, reading only the file's start."""

    def read_header_line(file: FileRow) -> Iterator[FileRow]:
        stream = open_file(file["raw_path"])
        with io.TextIOWrapper(
            stream, "utf-8-sig", errors="replace", newline="\n"
        ) as lines:
            # Match Spark: a line is blank unless it has a character above U+0020 (space).
            line = next((line for line in lines if max(line) > " "), "")
        yield {"header": line.removesuffix("\n").removesuffix("\r")}

    schema = files.withColumn("header", lit(None).cast("string")).schema
    header_lines = for_each_file(files, read_header_line, schema)
    return header_lines.withColumn("header", csv.parse_header(col("header")))


def read_aligned(folder: str, files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read files with differing headers in one scan, matching ``columns`` by name.

    ``files`` has the raw_path and ``layout`` of each file to read from ``folder``. Each line after
    the header becomes a row with its file's other columns and those added by `align_records`.
    """
    spark = files.sparkSession
    passthrough_cols = [
        name for name in files.columns if name not in ("raw_path", "layout")
    ]
    file_name = substring_index("raw_path", "/", -1).alias("_file")
    layouts = files.select(*passthrough_cols, file_name, "layout")
    (n_bytes,) = layouts.agg(F.sum(octet_length(to_json(struct("*"))))).collect()[0]
    if not n_bytes:
        # Skip the scan: there are no files to read and the folder may not exist.
        records = layouts.withColumn("record", lit(""))
    elif n_bytes <= MAX_BROADCAST_BYTES:
        records = _read_unparsed(spark, folder).join(broadcast(layouts), "_file")
    else:
        split_layouts = layouts.join(_list_file_splits(spark, folder), "_file")
        records = _read_unparsed(spark, folder).join(split_layouts, ["_file", "_slice"])
    return align_records(records.select(*passthrough_cols, "record", "layout"), columns)


def _read_unparsed(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record as an unparsed string, with its file name and split index.

    Unlike the text reader, the CSV reader skips blank lines and each file's header. Setting all
    its special characters to newline leaves the remaining lines intact.
    """
    whole_line_options = dict.fromkeys(("lineSep", "sep", "quote", "escape"), "\n")
    line = col("line")
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return spark.read.csv(
        folder, "line string", header=True, **whole_line_options
    ).select(
        col("_metadata.file_name").alias("_file"),
        floor(col("_metadata.file_block_start") / BYTES_PER_SLICE).alias("_slice"),
        record.alias("record"),
    )


def _list_file_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file split, so a join need not shuffle a large file into one task."""
    last_split = floor(col("length") / BYTES_PER_SLICE)
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select(
            col("_metadata.file_name").alias("_file"),
            explode(sequence(lit(0), last_split)).alias("_slice"),
        )
    )
