"""Group near-duplicate documents by the SimHash fingerprints of their word shingles.

Texts are read once and only fingerprints are shuffled. Fingerprints are deduplicated before
candidate pairs are generated, so exact duplicates add no comparison cost.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    min_by,
    struct,
)

from reelkeep.functions.rows import column
from reelkeep.llm.expressions import text_or_empty
from reelkeep.llm.pivots import find_near_duplicate_edges
from reelkeep.operators.graph import build_undirected_graph
from reelkeep.operators.grouping import connected_components
from reelkeep.operators.measure import observe_metrics
from reelkeep.operators.skew import lookup_join
from reelkeep.storage.scratch import Scratch

MAX_BROADCAST_IDS = 2_000_000

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of ``text`` as a signed long.

    A bit is set if it is set in the XXH64 of more than half the shingles, counting duplicates.
    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle is
    treated as a single shingle. A text that is null or has no words has a fingerprint of zero.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_simhash(value.as_py() or b"", shingle_words) for value in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``leads`` flag.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its minimum ``doc_id``. All texts without words share one component. Duplicate
    rows are preserved. A row with a null ``doc_id`` is linked like any other but never supplies the
    component id. ``leads`` marks each component's representative rows: those with the smallest id
    (nulls last), with ties broken by the smallest fingerprint.
    """
    with Scratch(docs.sparkSession, "simhash") as scratch:
        fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
        fingerprints_df = scratch.save(docs.select("doc_id", fingerprint))
        components_df = _assign_component_ids(fingerprints_df, max_distance, scratch)
        labeled_df = lookup_join(fingerprints_df, components_df, ["fingerprint"])
        is_representative = col("holds_least") & col("doc_id").eqNullSafe(
            col("component_id")
        )
        result_df = labeled_df.select(
            "doc_id", "fingerprint", "component_id", is_representative.alias("leads")
        )
        return scratch.keep(result_df)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each near-duplicate group.

    Exactly one row per group is kept, even when ids are null or shared by different texts. Null ids
    sort last, and ties are broken by the smallest fingerprint and then the smallest text.

    Up to `MAX_BROADCAST_IDS` ids with rows to drop are broadcast, which avoids shuffling the texts.
    Above that threshold the texts are shuffled once, by id.
    """
    with Scratch(docs.sparkSession, "duplicates") as scratch:
        groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
        observed_df, observation = observe_metrics(
            groups_df.groupBy("doc_id")
            .agg(count("*").alias("n_rows"), F.max("leads").alias("stays"))
            .filter("n_rows > 1 OR NOT stays OR doc_id IS NULL"),
            n_ids=count("*"),
            n_unclear=count_if("stays"),
        )
        duplicate_ids_df = scratch.keep(observed_df)
        if observation.get["n_ids"] <= MAX_BROADCAST_IDS:
            duplicate_ids_df = broadcast(duplicate_ids_df)
        all_cols = list(map(column, docs.columns))
        with_id_df = docs.filter(col("doc_id").isNotNull())
        retained_df = with_id_df.join(duplicate_ids_df, "doc_id", "anti").select(
            all_cols
        )
        if not observation.get["n_unclear"]:
            return retained_df
        shared_id_df = with_id_df.join(
            duplicate_ids_df.filter("stays"), "doc_id", "semi"
        ).select(all_cols)
        ambiguous_df = shared_id_df.union(docs.filter(col("doc_id").isNull()))
        return retained_df.union(
            scratch.keep(
                _select_representative_rows(ambiguous_df, groups_df, shingle_words)
            )
        )


def _select_representative_rows(
    docs: DataFrame, groups_df: DataFrame, shingle_words: int
) -> DataFrame:
    """Return one row per group representative in ``docs``, whose ids are null or not unique."""
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    candidates_df = (
        docs.select(
            "doc_id", fingerprint, struct(*map(column, docs.columns)).alias("row")
        )
        .groupBy("doc_id", "fingerprint")
        .agg(min_by("row", struct("row.text")).alias("row"))
    )
    representatives_df = (
        groups_df.filter("leads")
        .select("doc_id", "fingerprint")
        .distinct()
        .toDF("id", "bits")
    )
    join_condition = expr("doc_id <=> id AND fingerprint = bits")
    return candidates_df.join(representatives_df, join_condition, "semi").select(
        "row.*"
    )


def _assign_component_ids(
    df: DataFrame, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``component_id`` and ``holds_least`` flag.

    ``holds_least`` marks the fingerprint of the component's representative.
    """
    distinct_df = scratch.save(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("own"))
    )
    graph = build_undirected_graph(
        find_near_duplicate_edges(distinct_df, max_distance, scratch), "src", "dst"
    )
    members_df = scratch.save(
        connected_components(graph)
        .toDF("fingerprint", "group")
        .join(distinct_df, "fingerprint")
    )
    sort_key = struct(isnull("own").alias("unnamed"), "own", "fingerprint")
    representatives_df = members_df.groupBy("group").agg(F.min(sort_key).alias("least"))
    linked_df = lookup_join(members_df, representatives_df, ["group"]).select(
        "fingerprint", "least"
    )
    representative = coalesce("least", sort_key)
    return distinct_df.join(linked_df, "fingerprint", "left").select(
        "fingerprint",
        representative["own"].alias("component_id"),
        (representative["fingerprint"] == col("fingerprint")).alias("holds_least"),
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
