"""PageRank and hop distances, computed with iterative joins and aggregations.

A graph is a DataFrame of ``src``, ``dst`` and ``weight`` that lists every edge in both directions.
High-degree nodes are spread across tasks, and iterations are checkpointed to truncate lineage.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    pmod,
    posexplode,
    row_number,
    stack,
    struct,
    xxhash64,
)

from reelkeep.operators.skew import HotKeys
from reelkeep.storage.scratch import Scratch, cached

LINKS_PER_BUNDLE = 3_000_000

_CHECKPOINT_INTERVAL = 8
_BLOCK_SCHEMA = (
    "bundle int, strength array<double>, near array<int>, far array<int>, weight array<double>, "
    "peers array<int>, far_starts array<int>, shared array<int>, shared_starts array<int>"
)
_MESSAGE_SCHEMA = (
    "bundle int, sender int, sums array<double>, rates array<double>, "
    "score array<double>, before array<double>, residual double"
)


def build_undirected_graph(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Build a graph with each edge weighted by its row count in ``links``, in either direction."""
    both_directions = stack(lit(2), src_col, dst_col, dst_col, src_col).alias(
        "src", "dst"
    )
    return (
        links.select(both_directions)
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )


def join_endpoint_values(
    edges: DataFrame, node_values: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Add src_value and dst_value from a two-column table of nodes and their values."""
    for endpoint in ("src", "dst"):
        edges = hubs.renamed(endpoint).join(
            edges, node_values.toDF(endpoint, f"{endpoint}_value")
        )
    return edges


def page_rank(
    graph: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and weighted PageRank ``score``; scores average 1.

    Iterates until every score's relative residual is at most ``tolerance``. Because edges are
    undirected, Chebyshev acceleration applies (Golub and Varga, 1961) and converges in under a
    third of the steps that power iteration needs.

    Nodes are hash-partitioned into blocks (the ``bundle`` column): one per core, or more if
    `LINKS_PER_BUNDLE` requires it. Edges stay in their block, so each iteration shuffles only
    numeric arrays without keys: two values per node and at most two per edge.
    """
    spark = graph.sparkSession
    with Scratch(spark, "page_rank") as scratch:
        edges, edge_stats = scratch.save_measured(graph, links=count("*") / 2)
        cores = spark.sparkContext.defaultParallelism
        n_bundles = cores * max(
            1, math.ceil(edge_stats["links"] / LINKS_PER_BUNDLE / cores)
        )
        nodes, node_stats = scratch.save_measured(
            _assign_node_ids(edges, n_bundles), strength=avg("strength")
        )
        oriented_edges = scratch.save(_orient_edges(edges, nodes))
        with cached(_build_edge_blocks(oriented_edges, nodes, n_bundles)) as blocks:
            # Populate the cache first; Spark only uses its partitioning once it is materialized.
            blocks.count()
            scratch.discard(edges)
            init_scores = partial(
                _init_scores, damping=damping, mean_strength=node_stats["strength"]
            )
            messages = blocks.mapInArrow(init_scores, _MESSAGE_SCHEMA)
            momentum_weights = _chebyshev_weights(damping)
            residual = math.inf
            while residual > tolerance:
                prev_messages = messages
                for momentum in islice(momentum_weights, _CHECKPOINT_INTERVAL):
                    inboxes = messages.repartitionById(n_bundles, "bundle").groupBy(
                        "bundle"
                    )
                    messages = inboxes.cogroup(blocks.groupBy("bundle")).applyInArrow(
                        partial(_run_pagerank_step, damping=damping, momentum=momentum),
                        _MESSAGE_SCHEMA,
                    )
                messages, metrics = scratch.save_measured(
                    messages, residual=F.max("residual")
                )
                residual = metrics["residual"] or 0.0
                scratch.discard(prev_messages)
        scores = messages.select("bundle", posexplode("score").alias("place", "score"))
        return scratch.keep(
            nodes.join(scores, ["bundle", "place"]).select("node", "degree", "score")
        )


def _assign_node_ids(edges: DataFrame, n_bundles: int) -> DataFrame:
    """Compute each node's degree and total weight, and assign its block, local index and ID."""
    return (
        edges.groupBy(col("src").alias("node"))
        .agg(
            count("*").alias("degree"), F.sum("weight").cast("double").alias("strength")
        )
        .withColumn("bundle", pmod(xxhash64("node"), lit(n_bundles)).cast("int"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("bundle").orderBy("node")) - 1
        )
        .withColumn("id", col("place").cast("long") * n_bundles + col("bundle"))
    )


def _orient_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge once as a pair of node IDs, with the lower-degree endpoint as ``near``.

    An edge is stored in the block of ``near``, which spreads a hub's edges across its neighbours'
    blocks.
    """
    node_attrs = nodes.select("node", struct("degree", "id"))
    unique_edges = edges.filter(col("src") <= col("dst"))
    return join_endpoint_values(
        unique_edges, node_attrs, HotKeys.find(edges, ["src"])
    ).selectExpr(
        "least(src_value, dst_value).id AS near",
        "greatest(src_value, dst_value).id AS far",
        # Each iteration traverses edges in both directions, which would double-count self-loops.
        "double(weight) / if(src = dst, 2, 1) AS weight",
    )


def _build_edge_blocks(links: DataFrame, nodes: DataFrame, n_bundles: int) -> DataFrame:
    """Build one row of arrays per block, using the block ID as the partition ID."""
    near_block, far_block = (
        f"int({endpoint} % {n_bundles})" for endpoint in ("near", "far")
    )
    shared_nodes = links.selectExpr(
        f"{far_block} AS bundle", "far AS id", f"{near_block} AS peer"
    )
    members = nodes.select("bundle", "id", "strength").unionByName(
        shared_nodes.distinct(), allowMissingColumns=True
    )
    block_edges, members = (
        df.repartitionById(n_bundles, "bundle").groupBy("bundle")
        for df in (links.selectExpr(f"{near_block} AS bundle", "*"), members)
    )
    return (
        block_edges.cogroup(members)
        .applyInArrow(partial(_pack_block, n_bundles=n_bundles), _BLOCK_SCHEMA)
        .repartitionById(n_bundles, "bundle")
    )


def _pack_block(links: pa.Table, members: pa.Table, *, n_bundles: int) -> pa.Table:
    """Encode a block's edges as a single row of index arrays.

    ``near`` indexes the block's own nodes and ``far`` indexes its distinct far endpoints.
    ``shared`` lists the local nodes that are far endpoints in a peer block. Far endpoints and
    shared nodes are both sorted by peer and ID, with per-peer offsets in ``far_starts`` and
    ``shared_starts``, so sender and receiver agree on the order of the values they exchange.
    """
    links = links.sort_by([("near", "ascending"), ("far", "ascending")])
    members = members.sort_by([("peer", "ascending"), ("id", "ascending")])
    local_nodes, shared_nodes = (
        members.filter(members[name].is_valid()) for name in ("strength", "peer")
    )
    local_indices, far_blocks = np.divmod(links["far"].to_numpy(), n_bundles)
    far_endpoints, far_indices = np.unique(
        far_blocks << 32 | local_indices, return_inverse=True
    )
    far_peers = far_endpoints >> 32
    shared_peers = shared_nodes["peer"].to_numpy()
    block_id = local_nodes["bundle"][:1]
    peers = np.unique(np.concatenate([far_peers, shared_peers, block_id.to_numpy()]))
    indices = {
        "near": links["near"].to_numpy() // n_bundles,
        "far": far_indices,
        "peers": peers,
        "far_starts": np.searchsorted(far_peers, [*peers, n_bundles]),
        "shared": shared_nodes["id"].to_numpy() // n_bundles,
        "shared_starts": np.searchsorted(shared_peers, [*peers, n_bundles]),
    }
    arrays = {name: values.astype(np.int32) for name, values in indices.items()}
    arrays |= {
        "strength": local_nodes["strength"].to_numpy(),
        "weight": links["weight"].to_numpy(),
    }
    columns = {
        name: _to_list_array(values, [0, len(values)])
        for name, values in arrays.items()
    }
    return pa.table({"bundle": block_id, **columns})


def _unpack_block(packed: pa.Table) -> dict[str, np.ndarray]:
    array_columns = (name for name in packed.column_names if name != "bundle")
    return {name: packed[name][0].values.to_numpy() for name in array_columns}


def _to_list_array(values: np.ndarray, offsets: np.ndarray | list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - weight * spectral_radius**2 / 4)
        yield weight


def _init_scores(
    batches: Iterator[pa.RecordBatch], *, damping: float, mean_strength: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            packed = pa.table(batch.slice(row_index, 1))
            scores = (
                1
                - damping
                + damping * _unpack_block(packed)["strength"] / mean_strength
            )
            yield from _build_messages(packed, scores, scores, math.inf).to_batches()


def _run_pagerank_step(
    inbox: pa.Table, packed: pa.Table, *, damping: float, momentum: float
) -> pa.Table:
    block, inbox = _unpack_block(packed), inbox.sort_by("sender")
    sums, rates, scores, prev_scores = (
        inbox[name].combine_chunks().flatten().to_numpy()
        for name in ("sums", "rates", "score", "before")
    )
    far_contribs = np.bincount(
        block["near"], block["weight"] * rates[block["far"]], len(scores)
    )
    near_contribs = np.bincount(block["shared"], sums, len(scores))
    new_scores = 1 - damping + damping * (far_contribs + near_contribs)
    residual = np.max(np.abs(new_scores - scores) / np.maximum(scores, 1 - damping))
    return _build_messages(
        packed, prev_scores + momentum * (new_scores - prev_scores), scores, residual
    )


def _build_messages(
    packed: pa.Table, scores: np.ndarray, prev_scores: np.ndarray, residual: float
) -> pa.Table:
    """Build one message row for each of a block's peers.

    ``sums`` holds the contributions of this block's edges to the peer's nodes, and ``rates`` holds
    the score per unit of weight for edges stored in the peer. The block's message to itself also
    carries its state, so each iteration reads the messages only once and iterations can be chained.
    """
    block = _unpack_block(packed)
    block_id = packed["bundle"][0].as_py()
    peers = block["peers"]
    rates = scores / block["strength"]
    sums = np.bincount(block["far"], block["weight"] * rates[block["near"]])
    state_offsets = np.append(0, np.cumsum(peers == block_id)) * len(scores)
    return pa.table(
        {
            "bundle": peers,
            "sender": np.full_like(peers, block_id),
            "sums": _to_list_array(sums.astype(float), block["far_starts"]),
            "rates": _to_list_array(rates[block["shared"]], block["shared_starts"]),
            "score": _to_list_array(scores, state_offsets),
            "before": _to_list_array(prev_scores, state_offsets),
            "residual": np.full(len(peers), residual),
        }
    )


def compute_hop_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from any of ``sources`` to each reachable ``member``.

    ``memberships`` pairs a ``member`` with a ``group``; members of the same group are neighbours.
    The breadth-first search alternates between members and groups to avoid generating all pairs
    within a group. ``memberships`` should be materialized. It is shuffled once by member and once
    by group, after which each iteration shuffles only its frontier.
    """
    hot_members, hot_groups = (
        HotKeys.find(memberships, [key]) for key in ("member", "group")
    )
    with (
        Scratch(memberships.sparkSession, "hops") as scratch,
        cached(hot_members.arrange(memberships)) as by_member,
        cached(hot_groups.arrange(memberships)) as by_group,
    ):
        # Populate the caches first; Spark only uses their partitioning once they are materialized.
        by_member.count()
        by_group.count()
        frontiers = [scratch.save(sources.select("member", lit(0).alias("hops")))]
        while True:
            groups = (
                hot_members.join(by_member, frontiers[-1], "semi")
                .select("group")
                .distinct()
            )
            neighbours = hot_groups.join(by_group, groups, "semi").select("member")
            # Any neighbour that was already visited must be in the current or previous frontier.
            visited = reduce(DataFrame.union, frontiers[-2:])
            frontier, metrics = scratch.save_measured(
                visited.union(neighbours.withColumn("hops", lit(len(frontiers))))
                .groupBy("member")
                .agg(F.min("hops").alias("hops"))
                .filter(col("hops") == len(frontiers)),
                size=count("*"),
            )
            if not metrics["size"]:
                return scratch.keep(reduce(DataFrame.union, frontiers))
            frontiers.append(frontier)
