"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reelkeep.llm.jobs import simhash_components
from reelkeep.llm.pivots import find_near_duplicate_edges, iter_candidate_pairs
from reelkeep.llm.simhash import drop_near_duplicates
from reelkeep.sources.tables import create_literal_df
from reelkeep.storage.scratch import Scratch
from tests.llm.corpus import (
    collect_sorted,
    generate_prose,
    read_document_texts,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_pairs(fingerprints, max_distance):
    return {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(fingerprints), 2)
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    }


def find_connected_components(n_nodes, edges):
    component_ids = list(range(n_nodes))
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def make_clustered_fingerprints():
    """Return signed 64-bit fingerprints: a dense cluster, a long chain and unrelated values."""
    rng = random.Random(1)
    cluster_center = chain_value = rng.getrandbits(64)
    fingerprints = {0, 1 << 63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))}
    for _ in range(250):
        fingerprints.add(
            cluster_center
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        )
        chain_value ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 3]))
        )
        fingerprints.add(chain_value)
    return [value - (value >> 63 << 64) for value in sorted(fingerprints)]


def test_pivots_prune_most_pairs_without_false_negatives():
    fingerprints = make_clustered_fingerprints()
    batches = iter_candidate_pairs(
        np.zeros(len(fingerprints)), np.array(fingerprints).astype(np.uint64), 2
    )
    candidates = [tuple(sorted(pair)) for batch in batches for pair in zip(*batch)]
    assert find_near_pairs(fingerprints, 2) <= set(candidates)
    assert len(set(candidates)) == len(candidates) < 0.01 * len(fingerprints) ** 2


@pytest.mark.parametrize(
    ("distance", "slice_rows"), [(2, 10_000), (2, 5), (3, 5), (0, 5)]
)
def test_edges_yield_same_components_as_brute_force(
    spark, without_broadcasts, distance, slice_rows
):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = create_literal_df(spark, zip(fingerprints), "fingerprint long")
    with Scratch(spark, "test") as scratch:
        edges = find_near_duplicate_edges(
            fingerprints_df, distance, scratch, slice_rows
        ).collect()
    component_ids = find_connected_components(
        len(fingerprints), [tuple(map(fingerprints.index, edge)) for edge in edges]
    )
    assert component_ids == find_connected_components(
        len(fingerprints), find_near_pairs(fingerprints, distance)
    )


def test_job_matches_brute_force(spark, corpus_dir):
    fingerprints = [
        reference_fingerprint(text) for text in read_document_texts(corpus_dir)
    ]
    component_ids = find_connected_components(
        len(fingerprints), find_near_pairs(fingerprints, 2)
    )
    expected = [
        (i, f"{value:016x}", component_ids[i]) for i, value in enumerate(fingerprints)
    ]
    assert (
        list(map(tuple, collect_sorted(simhash_components(spark, corpus_dir))))
        == expected
    )


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_deduplication_keeps_one_row_per_component_with_all_columns(
    spark, without_broadcasts, monkeypatch, broadcast_ids
):
    monkeypatch.setattr("reelkeep.llm.simhash.MAX_BROADCAST_IDS", broadcast_ids)
    long_text = generate_prose(0, 5_000)
    rows = [
        (long_text, 5),
        (long_text.replace("a", "A") + " x", 3),
        (None, 7),
        (" ", 8),
    ]
    rows += (
        [(generate_prose(1), 9)] * 3
        + [(generate_prose(2), None)] * 2
        + [(generate_prose(3), None), (generate_prose(1), None)]
    )
    rows += [(generate_prose(4), 9), (generate_prose(5), 11), (long_text, 11)]
    docs = with_conflicting_columns(
        create_literal_df(spark, rows, "text string, doc_id long")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        rows[1],
        (None, 7),
        (generate_prose(1), 9),
        (generate_prose(4), 9),
        (generate_prose(5), 11),
    ]
    expected += [(generate_prose(2), None), (generate_prose(3), None)]
    assert Counter(
        (row.text, row.doc_id) for row in deduplicated_df.collect()
    ) == Counter(expected)
    assert set(deduplicated_df.collect()) <= set(docs.collect())
