"""Shared streaming sinks, and helpers that run a job until all available data is processed."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelkeep.functions.times import timestamp_literal
from reelkeep.operators.conform import conform_to_schema
from reelkeep.storage.lake import Lake
from reelkeep.storage.scratch import Scratch

StreamingJob = Callable[[DataFrame, Lake], Sequence[DataStreamWriter]]


def build_file_sink(stream_df: DataFrame, lake: Lake, name: str) -> DataStreamWriter:
    """Build a writer that appends Parquet to the lake exactly once, using Spark's file sink."""
    return (
        _build_checkpointed_writer(stream_df, lake, name)
        .format("parquet")
        .option("path", lake.path(name))
    )


def read_file_sink(lake: Lake, name: str, schema_ddl: str) -> DataFrame:
    """Read the ``schema_ddl`` columns from committed `build_file_sink` output, which may be empty."""
    return lake.spark.read.schema(schema_ddl).parquet(lake.path(name))


def to_batches(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a foreachBatch writer that passes each micro-batch and its ID to ``handler``.

    An interrupted batch is reprocessed on restart. Data that ``handler`` materializes is deleted
    after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(lake.spark, name):
            handler(batch_df, batch_id)

    return _build_checkpointed_writer(stream_df, lake, name).foreachBatch(process_batch)


def _build_checkpointed_writer(
    stream_df: DataFrame, lake: Lake, name: str
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", lake.path(f"checkpoints/{name}")
    )


def process_available_data(job: StreamingJob, lake: Lake, stream_df: DataFrame) -> None:
    """Start or resume a job, process all new data in the stream, and stop."""
    queries = []
    try:
        for writer in job(stream_df, lake):
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    job: StreamingJob,
    lake: Lake,
    history_df: DataFrame,
    schema: StructType,
    arrived_at: str,
    n_batches: int = 3,
) -> None:
    """Replay a stored table through a job in arrival order, for example to backfill a new lake.

    Rows are split into batches of roughly equal size. The job stops after each one and resumes from
    its checkpoint for the next. Rows with a null arrival time go in the first batch.
    """
    with Scratch(lake.spark, "replay") as scratch:
        source_dir = scratch.folder()
        for batch_df in _split_into_batches(
            conform_to_schema(history_df, schema), arrived_at, n_batches
        ):
            batch_df.write.mode("append").parquet(source_dir)
            process_available_data(
                job, lake, lake.spark.readStream.schema(schema).parquet(source_dir)
            )


def _split_into_batches(
    history_df: DataFrame, arrived_at: str, n_batches: int
) -> Iterator[DataFrame]:
    fractions = [i / n_batches for i in range(1, n_batches + 1)]
    (quantiles,) = history_df.agg(percentile_approx(arrived_at, fractions)).collect()[0]
    boundaries = [
        timestamp_literal(quantile) for quantile in sorted(set(quantiles or ()))[:-1]
    ]
    arrival_time = col(arrived_at)
    for lower, upper in pairwise([None, *boundaries, None]):
        df = history_df if lower is None else history_df.filter(arrival_time > lower)
        yield (
            df
            if upper is None
            else df.filter((arrival_time <= upper) | arrival_time.isNull())
        )
