"""Read folders of Parquet files written by other jobs."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelkeep.operators.conform import conform_to_schema, find_incompatible_columns
from reelkeep.sources.tables import create_literal_df

log = logging.getLogger(__name__)

_PARALLEL_SCHEMA_READS = 8


@dataclass(frozen=True)
class ConformedFolders:
    """Rows from schema-compatible folders, and the incompatible columns of each rejected folder."""

    rows: DataFrame
    rejected: Mapping[str, Sequence[str]]


def read_parquet_files(
    spark: SparkSession, *folders: str, schema: StructType | None = None
) -> DataFrame:
    """Read only the ``*.parquet`` files in the given folders or glob patterns into one DataFrame.

    Without a ``schema``, the schemas in all file footers are merged so that no columns are missed.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*folders, pathGlobFilter="*.parquet", mergeSchema=True)


def read_conformed(
    spark: SparkSession, folders: Sequence[str], target_schema: StructType
) -> ConformedFolders:
    """Read folders with schema drift into one DataFrame conforming to ``target_schema``.

    Each folder is accepted or rejected as a whole, based only on its stored schema. Folders with
    the same schema share a scan, so the plan grows with the number of schemas, not folders.
    """
    with ThreadPoolExecutor(_PARALLEL_SCHEMA_READS) as pool:
        schemas = pool.map(
            lambda folder: read_parquet_files(spark, folder).schema, folders
        )
    folders_by_schema: dict[StructType, list[str]] = defaultdict(list)
    rejected = {}
    for folder, source_schema in zip(folders, schemas, strict=True):
        if incompatible_cols := find_incompatible_columns(source_schema, target_schema):
            log.warning(
                "rejected %s: unfit type of %s", folder, ", ".join(incompatible_cols)
            )
            rejected[folder] = incompatible_cols
        else:
            folders_by_schema[source_schema].append(folder)
    dfs = [
        conform_to_schema(
            read_parquet_files(spark, *paths, schema=source_schema), target_schema
        )
        for source_schema, paths in folders_by_schema.items()
    ]
    conformed_df = reduce(
        DataFrame.unionByName, dfs, create_literal_df(spark, [], target_schema)
    )
    return ConformedFolders(conformed_df, rejected)
