"""Apply a Python function on the executors to a DataFrame with one row per file."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkeep.session import get_shuffle_partitions

FileRow = dict[str, Any]

_ROWS_PER_BATCH = 1_000
_TASKS_PER_CORE = 4


def for_each_file(
    files_df: DataFrame,
    func: Callable[[FileRow], Iterable[FileRow]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each input row and return the rows it yields.

    Output columns that ``func`` omits are copied from the input row, or set to null if absent.
    ``func`` may run more than once per file, so its writes must be idempotent.
    """
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)

    def iter_output_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[FileRow]:
        for batch in batches:
            # Convert one row at a time so that only one file's bytes are copied into Python.
            for index in range(batch.num_rows):
                (file_row,) = batch.slice(index, 1).to_pylist()
                defaults = {name: file_row.get(name) for name in arrow_schema.names}
                yield from (defaults | result for result in func(file_row))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = iter_output_rows(batches)
        while rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return _repartition_files(files_df).mapInArrow(process_batches, output_schema)


def _repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition the rows, unless they contain file bytes and the scan has enough parallelism.

    Even empty tasks incur Python overhead, so fixed-size clusters are capped at a few per core.
    """
    spark = files_df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if "file_bytes" in files_df.columns and len(files_df.inputFiles()) >= cores:
        return files_df
    n_partitions = get_shuffle_partitions(spark)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        n_partitions = min(n_partitions, cores * _TASKS_PER_CORE)
    return files_df.repartition(n_partitions, *files_df.drop("file_bytes").columns)
