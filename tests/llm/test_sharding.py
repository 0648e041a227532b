"""Tests for minimax sharding against a dynamic programming search over all contiguous splits."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reelkeep.llm.jobs import balanced_shards
from reelkeep.llm.sharding import assign_shards, write_shards
from reelkeep.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    read_document_texts,
)


def optimal_max_shard_size(texts, n_shards):
    group_sizes = Counter()
    for text in texts:
        group_sizes[hashlib.sha256(text.encode()).digest()] += len(text.encode()) + 8
    prefix_sums = best = np.cumsum(
        [0, *(size for _, size in sorted(group_sizes.items()))]
    )
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], end - prefix_sums[: i + 1]).min()
                for i, end in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def validate_and_measure_shards(rows, texts):
    """Return bytes per shard after checking that slots are contiguous and duplicates share a shard."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row, text in zip(rows, texts, strict=True):
        assert (row.size, row.text_crc32) == (
            len(text.encode()) + 8,
            zlib.crc32(text.encode()),
        )
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[text].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return shard_sizes


def test_job_minimizes_max_shard_size(spark, corpus_dir):
    texts = read_document_texts(corpus_dir)
    shard_sizes = validate_and_measure_shards(
        collect_sorted(balanced_shards(spark, corpus_dir)), texts
    )
    assert set(shard_sizes) <= set(range(24))
    assert max(shard_sizes.values(), default=0) == optimal_max_shard_size(texts, 24)


@pytest.mark.parametrize("n_shards", [1, 7])
def test_sharding_is_optimal_when_groups_are_bucketed(spark, n_shards):
    rng = random.Random(n_shards)
    texts = [f"{i}{'x' * rng.randint(0, 60)}" for i in range(6_000)]
    docs = documents(spark, texts)
    rows = collect_sorted(assign_shards(docs, n_shards))
    assert max(
        validate_and_measure_shards(rows, texts).values()
    ) == optimal_max_shard_size(texts, n_shards)
    assert collect_sorted(assign_shards(docs.repartition(3), n_shards)) == rows


def test_skewed_group_is_isolated_and_other_shards_stay_balanced(spark):
    texts = ["copy" if i % 3 == 0 else str(i) for i in range(3_000)]
    shard_sizes = validate_and_measure_shards(
        collect_sorted(assign_shards(documents(spark, texts), 12)), texts
    )
    *others, largest = sorted(shard_sizes.values())
    assert largest == 12_000 and len(others) == 11 and max(others) <= sum(others) / 10


def test_duplicate_rows_and_null_ids_each_get_a_slot(spark):
    docs = create_literal_df(
        spark, [(1, None), (1, None), (None, "")], "doc_id long, text string"
    )
    assert validate_and_measure_shards(
        collect_sorted(assign_shards(docs, 3)), [""] * 3
    ) == {0: 24}


def test_written_shards_preserve_rows_and_match_assignments(spark, tmp_path):
    docs = documents(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]).withColumn(
        "shard", lit("mine")
    )
    write_shards(docs, 4, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written_df.drop("shard", "slot")) == collect_sorted(
        docs.drop("shard")
    )
    assignment_columns = "doc_id", "shard", "slot"
    assert collect_sorted(written_df.select(*assignment_columns)) == collect_sorted(
        assign_shards(docs, 4).select(*assignment_columns)
    )
