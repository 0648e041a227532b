"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet there. Such a result outlives any executor, can be read column
by column, and tells the optimiser its true size.

Every table belongs to a `Scratch` block and is deleted when that ends. Blocks nest: the result
that an inner block keeps belongs to the block around it, so a job leaves only its own result.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession

from reelkeep.operators.measure import observe_metrics
from reelkeep.storage.files import FolderManager, is_local, qualify


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local session without one uses its warehouse folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured := configured or spark.sparkContext.getCheckpointDir():
        return qualify(spark, configured, known_shared=True)
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return (
        f"{qualify(spark, spark.conf.get('spark.sql.warehouse.dir'))}/reelkeep_scratch"
    )


class Scratch:
    """The intermediate tables of one job. As a context manager it deletes them on the way out."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._label = label
        self._prefix = f"{get_checkpoint_folder(spark)}/{label}-"
        self._own = FolderManager()
        self._contents: dict[str, DataFrame | None] = {}
        self._outer = _active_scratch.get()

    def __enter__(self) -> Self:
        _active_scratch.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _active_scratch.set(self._outer)
        while self._contents:
            self._own.delete(self._contents.popitem()[0])

    def folder(self) -> str:
        """A fresh folder for the caller to fill."""
        path = self._own.new(self._prefix)
        self._contents[path] = None
        return path

    def save(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Compute ``rows`` now and return them as read back from storage."""
        path = self.folder()
        rows.write.parquet(path, partitionBy=partition_by)
        saved = self._contents[path] = rows.sparkSession.read.schema(
            rows.schema
        ).parquet(path)
        return saved

    def save_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `save`, and evaluate aggregates over the rows in the same pass."""
        watched, observation = observe_metrics(rows, **metrics)
        return self.save(watched), observation.get

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like `save`, for a result that is still needed after this block."""
        return (
            self._outer or Scratch(rows.sparkSession, f"{self._label}_result")
        ).save(rows)

    def discard(self, *tables: DataFrame) -> None:
        """Delete saved tables that nothing will read again; other DataFrames are ignored."""
        for path, saved in list(self._contents.items()):
            if any(saved is table for table in tables):
                self._own.delete(path)
                del self._contents[path]


_active_scratch: ContextVar[Scratch | None] = ContextVar(
    "innermost_scratch", default=None
)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once, so that side effects and generated ids are not repeated by readers.

    The table belongs to the innermost open `Scratch` block. Outside any, it stays under ``label``.
    """
    return (_active_scratch.get() or Scratch(rows.sparkSession, label)).save(rows)


def self_contained(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a function of a DataFrame in its own `Scratch` block, keeping only its result."""

    @wraps(job)
    def run(rows: DataFrame, *arguments: Any, **options: Any) -> DataFrame:
        with Scratch(rows.sparkSession, job.__name__) as scratch:
            return scratch.keep(job(rows, *arguments, **options))

    return run


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` on the executors for a few actions; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
