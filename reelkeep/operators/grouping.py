"""Connected components and community detection by graph contraction.

At each level, every node selects a nearby parent, and nodes with the same parent are merged into
one node of the next, smaller graph. The graphs shrink geometrically, so the total cost is a small
multiple of the first level's. See `reelkeep.operators.graph` for the graph format.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, xxhash64

from reelkeep.functions.aggregates import sum_where
from reelkeep.operators.graph import join_endpoint_values
from reelkeep.operators.skew import HotKeys, lookup_join
from reelkeep.storage.scratch import Scratch

# At the default Arrow batch size, a task holds 500,000 edges in memory at a time.
_BATCHES_PER_CHUNK = 50
_HIGH_DEGREE_THRESHOLD = 8


@dataclass(frozen=True)
class Communities:
    """The assignment of each ``node`` to a ``group``, and the resulting modularity."""

    groups: DataFrame
    modularity: float


class _Level(NamedTuple):
    """One contraction level: its ``node`` to ``parent`` mapping and its high-degree nodes."""

    parents: DataFrame
    hubs: HotKeys


def connected_components(graph: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge, with its connected component ID as ``group``."""
    spark = graph.sparkSession
    with Scratch(spark, "components") as scratch:
        edges, n_edges = _checkpoint_and_count(graph, scratch)
        levels: list[_Level] = []
        while n_edges or not levels:
            parents, metrics = scratch.save_measured(
                _choose_parents_by_hash(edges, level=len(levels)),
                hubs=HotKeys.among(spark, "node", "degree", n_edges),
            )
            hubs = HotKeys.from_counts(spark, ["src"], metrics["hubs"], n_edges)
            levels.append(_Level(parents.drop("degree"), hubs))
            prev_edges, contracted = edges, _contract_graph(edges, *levels[-1]).filter(
                "src != dst"
            )
            edges, n_edges = _checkpoint_and_count(contracted, scratch)
            scratch.discard(prev_edges)
        return scratch.keep(_resolve_roots(levels))


def modularity_communities(graph: DataFrame, min_gain: float = 0.02) -> Communities:
    """Detect communities using Louvain-style modularity optimisation.

    Stops after the first level that improves modularity by less than ``min_gain``. Nodes merge only
    along edges, and the result is deterministic and independent of row order.
    """
    with Scratch(graph.sparkSession, "communities") as scratch:
        edges, n_edges = _checkpoint_and_count(graph, scratch)
        strengths, hubs, total_weight, modularity = _compute_graph_stats(
            edges, n_edges, scratch
        )
        levels = []
        identity_level = _Level(
            strengths.selectExpr("src AS node", "src AS parent"), hubs
        )
        gain = min_gain
        while total_weight and gain >= min_gain:
            level = _Level(
                scratch.save(
                    _choose_parents_by_gain(edges, strengths, total_weight, hubs)
                ),
                hubs,
            )
            edges, n_edges = _checkpoint_and_count(
                _contract_graph(edges, *level), scratch
            )
            strengths, hubs, _, new_modularity = _compute_graph_stats(
                edges, n_edges, scratch
            )
            gain = new_modularity - modularity
            if gain <= 0:
                break
            levels.append(level)
            modularity = new_modularity
        return Communities(
            scratch.keep(_resolve_roots(levels or [identity_level])), modularity
        )


def label_groups(groups: DataFrame) -> DataFrame:
    """Label each ``node`` with its group's ``name`` (the minimum node) and ``size``."""
    summary = groups.groupBy("group").agg(
        F.min("node").alias("name"), count("*").alias("size")
    )
    return lookup_join(groups, summary, ["group"]).select("node", "name", "size")


def _checkpoint_and_count(edges: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    checkpointed, metrics = scratch.save_measured(edges, n=count("*"))
    return checkpointed, metrics["n"]


def _contract_graph(edges: DataFrame, parents: DataFrame, hubs: HotKeys) -> DataFrame:
    """Merge nodes into their parents. Edges between siblings become a self-loop on the parent."""
    return (
        join_endpoint_values(edges, parents, hubs)
        .groupBy(col("src_value").alias("src"), col("dst_value").alias("dst"))
        .agg(F.sum("weight").alias("weight"))
    )


def _resolve_roots(levels: Sequence[_Level]) -> DataFrame:
    """Map each original node to its root, joining from the coarsest level down.

    Each child shares a task with one of its parent's edges, so only hubs have children across
    many tasks.
    """
    groups = levels[-1].parents.toDF("node", "group")
    for parents, hubs in reversed(levels[:-1]):
        joined = hubs.renamed("parent").join(
            parents, groups.toDF("parent", "group"), "left"
        )
        groups = joined.select("node", coalesce("group", "parent").alias("group"))
    return groups


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to the forest ``roots`` and return the minimum index in each node's component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _choose_parents_by_hash(edges: DataFrame, level: int) -> DataFrame:
    """Return each node's degree and parent, the lowest-hash connected node found by any task.

    Even if each task sees only individual edges, rehashing at every level contracts a long path in
    a logarithmic number of levels (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). As the graph shrinks, each task sees more of it and merges more nodes locally,
    which avoids a long tail of small levels. High-degree nodes rank first, so a star of any size
    contracts in one level.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    hashes = (xxhash64(lit(level), endpoint) for endpoint in ("src", "dst"))
    return (
        edges.select("src", "dst", *hashes)
        .mapInArrow(
            _propose_parents,
            f"node {node_type}, rank long, parent {node_type}, degree long",
        )
        .groupBy("node")
        .agg(
            F.min(struct("rank", "parent")).alias("best"),
            F.sum("degree").alias("degree"),
        )
        .select("node", "best.parent", "degree")
    )


def _propose_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        src, dst, *hashes = pa.Table.from_batches(chunk).columns
        endpoints = pa.concat_arrays([*src.chunks, *dst.chunks]).dictionary_encode()
        nodes = endpoints.dictionary
        indices = endpoints.indices.to_numpy()
        degrees = np.bincount(indices[: len(src)], minlength=len(nodes))
        ranks = np.empty(len(nodes), np.int64)
        ranks[indices] = np.concatenate([column.to_numpy() for column in hashes]) >> 2
        ranks[degrees > _HIGH_DEGREE_THRESHOLD] -= 1 << 62
        order = np.argsort(ranks)
        inverse = np.argsort(order)
        roots = order[
            union_find(np.arange(len(nodes)), *np.split(inverse[indices], 2))[inverse]
        ]
        yield pa.record_batch(
            {
                "node": nodes,
                "rank": ranks[roots],
                "parent": nodes.take(roots),
                "degree": degrees,
            }
        )


def _compute_graph_stats(
    edges: DataFrame, n_edges: int, scratch: Scratch
) -> tuple[DataFrame, HotKeys, int, float]:
    """Return node strengths, hubs, total weight and the modularity of singleton communities."""
    spark = edges.sparkSession
    nodes, stats = scratch.save_measured(
        edges.groupBy("src").agg(
            sum_where("weight").alias("strength"),
            sum_where("weight", where=col("src") == col("dst")).alias("inner"),
            count("*").alias("degree"),
        ),
        hubs=HotKeys.among(spark, "src", "degree", n_edges),
        weight=sum_where("strength"),
        inner=sum_where("inner"),
        squares=F.sum(col("strength").cast("decimal(18, 0)") * col("strength")),
    )
    weight = stats["weight"]
    modularity = (
        stats["inner"] / weight - int(stats["squares"]) / weight**2 if weight else 0.0
    )
    hubs = HotKeys.from_counts(spark, ["src"], stats["hubs"], n_edges)
    return nodes.select("src", "strength"), hubs, weight, modularity


def _choose_parents_by_gain(
    edges: DataFrame, strengths: DataFrame, total_weight: int, hubs: HotKeys
) -> DataFrame:
    """Choose the neighbour with the highest modularity gain as each node's parent.

    A node moves only if the gain is positive and that neighbour has greater strength. Otherwise it
    remains its own parent, and other nodes can still merge into it. This prevents two nodes from
    swapping communities, and prevents a hub from absorbing nodes with a higher gain elsewhere.
    """

    def build_sort_key(endpoint: str) -> Column:
        # Break ties by hash. By name, a sorted path would shift by one node instead of merging.
        return struct(
            col(f"{endpoint}_value").alias("strength"),
            xxhash64(endpoint),
            col(endpoint).alias("node"),
        )

    gain = col("weight") - col("src_value") / total_weight * col("dst_value")
    candidate = struct(gain.alias("gain"), build_sort_key("dst").alias("target"))
    best = F.max(when(col("src") != col("dst"), candidate))
    should_move = (best["gain"] > 0) & (best["target"] > build_sort_key("src"))
    return (
        join_endpoint_values(edges, strengths, hubs)
        .groupBy("src", "src_value")
        .agg(
            when(should_move, best["target"]["node"])
            .otherwise(col("src"))
            .alias("parent")
        )
        .select(col("src").alias("node"), "parent")
    )
