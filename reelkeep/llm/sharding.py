"""Split a corpus into contiguous shards, minimizing the size of the largest shard.

Documents are sorted by text digest, which randomizes their order and makes identical texts adjacent
as one atomic group. A binary search finds the minimum capacity at which a greedy pass fits all
groups into the shards, and the boundaries from that pass are used.

The search is exact without collecting the groups to the driver. It runs on a summary that merges
adjacent groups into ranges, and assumes that a range can be split anywhere, which gives a lower
bound. Spark then refines only the ranges that contain a boundary, until every boundary falls
between two groups and the bound is met.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    crc32,
    expr,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)
from pyspark.sql.types import StructType

from reelkeep.functions.rows import column
from reelkeep.llm.expressions import text_or_empty
from reelkeep.session import get_shuffle_partitions
from reelkeep.sources.tables import create_literal_df
from reelkeep.storage.scratch import Scratch

ROW_OVERHEAD_BYTES = 8
_SPLITS_PER_RANGE = 512


class _GroupRange(NamedTuple):
    """A range of consecutive groups. Multi-group ranges lie within one ``width``-byte bucket."""

    start: int
    end: int
    first_row: int
    n_groups: int
    width: int


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` in the shard.

    A row's size is its text's UTF-8 byte length plus 8. Null and empty texts form one group, and
    duplicate rows each get a slot. Slots are consecutive from 0 and independent of input order and
    partitioning. A group that exceeds the capacity needed for all others gets its own shard, so
    the rest stay balanced. With very few groups, trailing shards may be empty.
    """
    with Scratch(docs.sparkSession, "sharding") as scratch:
        assigned_df = _place(
            docs, n_shards, crc32(text_or_empty()).alias("text_crc32"), scratch
        )
        return scratch.keep(
            assigned_df.select("doc_id", "size", "text_crc32", "shard", "slot")
        )


def write_shards(docs: DataFrame, n_shards: int, folder: str) -> None:
    """Write full rows and their slots to ``<folder>/shard=<n>``, as assigned by `assign_shards`.

    Each shard is written by multiple tasks, and each file is sorted by slot. The folder must not
    already exist. Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    row_struct = struct(*map(column, docs.drop("shard", "slot").columns)).alias(
        "document"
    )
    with Scratch(docs.sparkSession, "sharding") as scratch:
        assigned_df = _place(docs, n_shards, row_struct, scratch).select(
            "document.*", "shard", "slot"
        )
        assigned_df.sortWithinPartitions("shard", "slot").write.parquet(
            folder, partitionBy="shard"
        )


def _place(
    docs: DataFrame, n_shards: int, extra_col: Column, scratch: Scratch
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``shard`` and ``slot``, along with ``extra_col``."""
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    text = text_or_empty()
    sized_df = docs.select(
        "doc_id",
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        unhex(sha2(text, 256)).alias("digest"),
        extra_col,
    )
    indexed_df = _add_global_offsets(scratch.save(sized_df), scratch)
    groups_df, metrics = scratch.save_measured(
        indexed_df.groupBy("digest")
        .agg(
            F.min("start").alias("start"),
            F.max(col("start") + col("size")).alias("end"),
            F.min("row").alias("first_row"),
        )
        .drop("digest"),
        n_groups=count("*"),
        n_bytes=F.max("end"),
    )
    start_rows = _find_shard_start_rows(
        groups_df, metrics["n_groups"], metrics["n_bytes"], n_shards
    )

    @arrow_udf("shard int, slot long")
    def locate_rows(row_numbers: pa.Array) -> pa.Array:
        shard = np.searchsorted(start_rows, row_numbers.to_numpy(), "right") - 1
        slot = row_numbers.to_numpy() - start_rows[shard]
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    return indexed_df.withColumn("place", locate_rows("row")).select(
        *sized_df.columns, "place.*"
    )


def _add_global_offsets(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each document's global ``row`` number and ``start`` byte offset in the sorted corpus.

    Rows are range-partitioned evenly, which may split a group, and numbered within each partition.
    Only the totals, one row per partition, are collected to the driver.
    """
    spark = df.sparkSession
    schema = StructType(list(df.schema)).add("row", "long").add("start", "long")
    partitioned_df = scratch.save(
        df.repartitionByRange(get_shuffle_partitions(spark), "digest", "doc_id")
        .sortWithinPartitions("digest", "doc_id")
        .mapInArrow(_number_rows, schema)
        .withColumn("range", spark_partition_id())
    )
    totals = sorted(
        partitioned_df.groupBy("range").agg(count("*"), F.sum("size")).collect()
    )
    offsets = zip(
        (total[0] for total in totals),
        accumulate((total[1] for total in totals), initial=0),
        accumulate((total[2] for total in totals), initial=0),
    )
    offsets_df = create_literal_df(
        spark, offsets, "range int, rows_before long, bytes_before long"
    )
    return partitioned_df.join(broadcast(offsets_df), "range").withColumns(
        {"row": expr("row + rows_before"), "start": expr("start + bytes_before")}
    )


def _number_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_rows = n_bytes = 0
    for batch in batches:
        sizes = batch["size"].to_numpy()
        numbered_batch = batch.append_column(
            "row", pa.array(n_rows + np.arange(len(sizes)))
        )
        yield numbered_batch.append_column(
            "start", pa.array(n_bytes + sizes.cumsum() - sizes)
        )
        n_rows = n_rows + len(sizes)
        n_bytes = n_bytes + int(sizes.sum())


def _find_shard_start_rows(
    groups_df: DataFrame, n_groups: int, n_bytes: int, n_shards: int
) -> np.ndarray:
    """Return the global row number at which each shard starts."""
    if not n_groups:
        return np.zeros(1, np.int64)
    ranges = [_GroupRange(0, n_bytes, 0, n_groups, 1 << n_bytes.bit_length())]
    while True:
        starts = [group_range.start for group_range in ranges]
        capacity = bisect_left(
            range(n_bytes + 1),
            True,
            lo=1,
            key=lambda size: _find_greedy_boundaries(ranges, starts, size, n_shards)[-1]
            == n_bytes,
        )
        boundaries = _find_greedy_boundaries(ranges, starts, capacity, n_shards)[:-1]
        boundary_ranges = [
            ranges[bisect_right(starts, offset) - 1] for offset in boundaries
        ]
        ranges_to_split = {
            r for r, offset in zip(boundary_ranges, boundaries) if r.start < offset
        }
        if not ranges_to_split:
            return np.array(
                [group_range.first_row for group_range in boundary_ranges], np.int64
            )
        ranges = sorted(
            [
                *(set(ranges) - ranges_to_split),
                *_split_ranges(groups_df, ranges_to_split),
            ]
        )


def _find_greedy_boundaries(
    ranges: Sequence[_GroupRange], starts: Sequence[int], capacity: int, n_shards: int
) -> list[int]:
    """Fill shards greedily and return their start byte offsets, followed by the last end offset."""
    boundaries, n_bytes = [0], ranges[-1].end
    while len(boundaries) <= n_shards and boundaries[-1] < n_bytes:
        offset = min(boundaries[-1] + capacity, n_bytes)
        group_range = ranges[bisect_right(starts, offset) - 1]
        if group_range.n_groups == 1 and offset < group_range.end:
            offset = (
                group_range.start
                if group_range.start > boundaries[-1]
                else group_range.end
            )
        boundaries.append(offset)
    return boundaries


def _split_ranges(
    groups_df: DataFrame, ranges: Iterable[_GroupRange]
) -> list[_GroupRange]:
    """Split ``ranges`` into finer buckets. A group that spans buckets gets its own range."""
    buckets_by_width = defaultdict(list)
    for group_range in ranges:
        buckets_by_width[group_range.width].append(
            str(group_range.start // group_range.width)
        )
    when_clauses = " ".join(
        f"WHEN start div {width} = (end - 1) div {width} AND start div {width} IN ({','.join(ids)})"
        f" THEN {max(1, width // _SPLITS_PER_RANGE)}L"
        for width, ids in buckets_by_width.items()
    )
    subranges_df = (
        groups_df.withColumn("width", expr(f"CASE {when_clauses} END"))
        .filter(col("width").isNotNull())
        .groupBy("width", expr("start div width"), expr("(end - 1) div width"))
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("first_row").alias("first_row"),
            count("*").alias("n_groups"),
        )
    )
    return [
        _GroupRange(*row) for row in subranges_df.select(*_GroupRange._fields).collect()
    ]
