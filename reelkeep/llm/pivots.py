"""Find near-duplicate 64-bit fingerprints with a pivot-based Hamming distance search.

A fingerprint's coordinates are its Hamming distances to fixed pivots. By the triangle inequality,
two fingerprints within k bits differ by at most k in every coordinate. Pairs with a greater
difference are pruned in bulk, and exact distances are computed only for the remaining candidates.

Two sets of pivots are used:

* Routing pivots decide which fingerprints are compared in the same task. They are zero and the 32
  fingerprints with one aligned pair of bits set. Relative to the distance from zero, flipping a bit
  changes just one of these coordinates. So if they are split into k + 2 bands, near-duplicates
  match on at least two bands, and each pair of bands defines a blocking key (a cell).
* Filter pivots are spread over the whole space and prune the pairs within a cell.

Neither step produces false negatives.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelkeep.operators.grouping import union_find
from reelkeep.operators.skew import spread
from reelkeep.storage.scratch import Scratch

_N_ROUTING_PIVOTS = 32
_FILTER_PIVOTS = np.frombuffer(hashlib.shake_128(b"pivots").digest(8 * 32), "<u8")
_PAIRS_PER_BATCH = 1 << 13


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    slice_rows: int = 10_000,
) -> DataFrame:
    """Return edges (``src``, ``dst``) that connect fingerprints within ``max_distance`` bits.

    The values of ``fingerprint`` must be distinct. Tasks emit one edge per matched fingerprint
    instead of every matching pair, which preserves the connected components. A cell with more than
    ``slice_rows`` rows is split into slices, and each pair of slices is compared in its own tile,
    so no task holds an entire skewed cell.
    """
    if not 0 <= max_distance <= _N_ROUTING_PIVOTS - 2:
        raise ValueError(f"max_distance must be from 0 to {_N_ROUTING_PIVOTS - 2}")
    cells_df = fingerprints.select(
        "fingerprint", explode(_routing_cells(max_distance)).alias("cell")
    )
    skewed_cells_df = scratch.save(
        cells_df.groupBy("cell")
        .agg(ceil(count("*") / slice_rows).alias("n_slices"))
        .filter("n_slices > 2")
    )
    n_slices = coalesce("n_slices", lit(2))
    slice_id = pmod(xxhash64("fingerprint"), n_slices)
    paired_slice_id = (slice_id + col("step")) % n_slices
    tile_id = xxhash64(
        "cell", least(slice_id, paired_slice_id), greatest(slice_id, paired_slice_id)
    )
    tiles_df = (
        cells_df.join(skewed_cells_df, "cell", "left")
        .withColumn("step", explode(sequence(lit(1), n_slices - 1)))
        .select(tile_id.alias("tile"), "fingerprint")
    )
    return (
        spread(tiles_df, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_find_tile_edges, max_distance=max_distance), "src long, dst long"
        )
    )


def iter_candidate_pairs(
    tile_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-tile row index pairs within ``max_distance`` on every coordinate.

    The sorted distance table forms a trie with one level per pivot. Nodes are traversed in pairs,
    so a single comparison prunes all pairs between two distant subtrees.
    """
    distances = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in _FILTER_PIVOTS]
    )
    order = np.lexsort((*distances[::-1], tile_ids))
    # An extra leaf level keeps fingerprints with identical coordinates as separate nodes.
    levels = [*distances[:, order].astype(np.int8), np.zeros(len(order), np.int8)]
    is_node_start = np.append(True, tile_ids[order][1:] != tile_ids[order][:-1])
    node_starts = [np.flatnonzero(is_node_start)]
    for coordinates in levels[:-1]:
        is_node_start[1:] |= coordinates[1:] != coordinates[:-1]
        node_starts.append(np.flatnonzero(is_node_start))
    node_starts.append(np.arange(len(order)))
    child_offsets = [
        np.searchsorted(children, np.append(parents, len(order)))
        for parents, children in pairwise(node_starts)
    ]
    node_values = [
        coordinates[nodes] for coordinates, nodes in zip(levels, node_starts[1:])
    ]

    def traverse(depth: int, left: np.ndarray, right: np.ndarray) -> Iterator[tuple]:
        if depth == len(levels):
            yield order[left[left < right]], order[right[left < right]]
            return
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            next_left, next_right = _expand_children(
                child_offsets[depth], left[batch], right[batch]
            )
            next_right, next_left = _expand_children(
                child_offsets[depth], next_right, next_left
            )
            diffs = np.abs(
                node_values[depth][next_left] - node_values[depth][next_right]
            )
            is_candidate = (next_left <= next_right) & (diffs <= max_distance)
            yield from traverse(
                depth + 1, next_left[is_candidate], next_right[is_candidate]
            )

    multi_row_tiles = np.flatnonzero(np.diff(node_starts[0], append=len(order)) > 1)
    return traverse(0, multi_row_tiles, multi_row_tiles)


def _routing_cells(max_distance: int) -> Column:
    offsets = [
        f"bit_count(fingerprint ^ shiftleft(3L, {2 * pivot})) - bit_count(fingerprint)"
        for pivot in range(_N_ROUTING_PIVOTS)
    ]
    n_bands = max_distance + 2
    bands = [
        expr(f"xxhash64({i}, {', '.join(offsets[i::n_bands])})") for i in range(n_bands)
    ]
    return array(*(xxhash64(*band_pair) for band_pair in combinations(bands, 2)))


def _expand_children(
    child_offsets: np.ndarray, nodes: np.ndarray, paired_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each node into its children, repeating its paired node once per child."""
    counts = child_offsets[nodes + 1] - child_offsets[nodes]
    shifts = np.repeat(child_offsets[nodes] - (counts.cumsum() - counts), counts)
    return np.arange(len(shifts)) + shifts, np.repeat(paired_nodes, counts)


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input on tile boundaries, yielding (2, n) arrays of tile IDs and fingerprints."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.size and (
            last_tile_start := np.searchsorted(buffer[0], buffer[0, -1])
        ):
            yield buffer[:, :last_tile_start]
            buffer = buffer[:, last_tile_start:]
    if buffer.size:
        yield buffer


def _find_tile_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for tile_ids, fingerprints in _rebatch_by_tile(batches):
        bits = fingerprints.astype(np.uint64)
        roots = np.arange(len(bits))
        for left, right in iter_candidate_pairs(tile_ids, bits, max_distance):
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            roots = union_find(roots, left[is_match], right[is_match])
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"src": fingerprints[is_non_root], "dst": fingerprints[roots[is_non_root]]}
        )
