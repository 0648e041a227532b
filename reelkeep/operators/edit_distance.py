"""Exact similarity join for strings within edit distance two, without a cross join.

Each indexed string is split into four segments. Two edits affect at most two segments, so any match
still contains the others: those before the first edit as a prefix, those after the second as a
suffix, and those in between shifted by at most one position. Each choice of two omitted segments
yields a signature. The two sides are joined on signature, and edit distance is computed only for
the resulting candidate pairs. This is the pigeonhole filter of Pass-Join (Li, Deng, Wang and Feng,
2011) with one extra segment.

Many strings can share a signature, for example all those starting with "the story of". They differ
only in the omitted segments, so those are split recursively until no signature is too frequent.
Any remaining skew, from very short strings or on the probe side, is handled by salting.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    levenshtein,
    lit,
    struct,
    substr,
    when,
    xxhash64,
)

from reelkeep.operators.measure import observe_metrics
from reelkeep.operators.skew import HotKeys, spread
from reelkeep.storage.scratch import materialize

MAX_EDITS = 2

_N_SEGMENTS = 4
_SAMPLE_HITS_PER_HOT_SIGNATURE = 20


class _Alignment(NamedTuple):
    """The two omitted segments and their length differences from the indexed string."""

    first: int
    second: int
    first_growth: int = 0
    second_growth: int = 0


def _iter_shifted_alignments(alignment: _Alignment) -> Iterator[_Alignment]:
    """Generate an alignment for every shift that edits in the omitted segments can cause."""
    first, second = alignment.first, alignment.second
    if second == first + 1:
        # For adjacent segments, only the combined length difference matters.
        length_deltas = [(-1, -1), (-1, 0), (0, 0), (0, 1), (1, 1)]
    else:
        length_deltas = product((-1, 0, 1), repeat=2)
    return (_Alignment(first, second, *deltas) for deltas in length_deltas)


_UNSHIFTED_ALIGNMENTS = [
    _Alignment(*omitted) for omitted in combinations(range(_N_SEGMENTS), 2)
]
_SHIFTED_ALIGNMENTS = [
    variant
    for alignment in _UNSHIFTED_ALIGNMENTS
    for variant in _iter_shifted_alignments(alignment)
]


def edit_distance_join(
    probe_df: DataFrame,
    index_df: DataFrame,
    probe_col: str,
    index_col: str,
    on: Sequence[str] = (),
    crowd: int = 200,
) -> DataFrame:
    """Join rows with equal ``on`` keys and strings within two edits, adding ``edit_distance``.

    ``crowd`` is the approximate number of index rows sharing a signature that triggers refinement;
    it affects only performance. The result may contain duplicate pairs. Deduplicate both inputs
    first, since identical rows share all their signatures.
    """
    join_keys = ["_signature", *on]
    probe_df = _init_signatures(probe_df, probe_col, on)
    index_df = _init_signatures(index_df, index_col, on)
    candidates = []
    while True:
        keys_to_refine, hot_keys = _find_hot_signatures(
            probe_df, index_df, join_keys, crowd
        )
        sides = _expand_signatures(probe_df, _SHIFTED_ALIGNMENTS), _expand_signatures(
            index_df, _UNSHIFTED_ALIGNMENTS
        )
        probe_sigs, index_sigs = (side.drop("_rest", "_growth") for side in sides)
        if keys_to_refine is not None:
            probe_sigs, index_sigs = (
                hot_keys.join(side, keys_to_refine, "anti")
                for side in (probe_sigs, index_sigs)
            )
        # Force a sort-merge join: size estimates ignore the explode and could trigger a broadcast.
        candidates.append(
            hot_keys.join(probe_sigs, index_sigs.hint("merge")).drop("_signature")
        )
        if keys_to_refine is None:
            break
        probe_df, index_df = (
            materialize(hot_keys.join(side, keys_to_refine, "semi"), "signatures")
            for side in sides
        )
    return (
        reduce(DataFrame.unionByName, candidates)
        .withColumn("edit_distance", levenshtein(probe_col, index_col, MAX_EDITS))
        .filter(col("edit_distance") >= 0)
    )


def _init_signatures(df: DataFrame, text_col: str, on: Sequence[str]) -> DataFrame:
    """Add the helper columns, with a signature of only ``on`` and the full string left to match."""
    return df.withColumns(
        {
            "_signature": xxhash64(lit(0), *on),
            "_rest": col(text_col),
            "_growth": lit(None).cast("int"),
        }
    )


def _expand_signatures(df: DataFrame, alignments: Sequence[_Alignment]) -> DataFrame:
    """Explode rows by alignment, hashing the retained segments of ``_rest`` into ``_signature``.

    The omitted segments become the new ``_rest``. A row's first alignment sets ``_growth``, the
    length difference that all its later alignments must match.
    """
    first, second, first_delta, second_delta = (col("_alignment")[i] for i in range(4))
    length_delta = first_delta + second_delta
    length = col("_length")

    def get_offset(segment: Column) -> Column:
        return (segment * (length - length_delta) / _N_SEGMENTS).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return substr("_rest", start + 1, end - start)

    prefix_end = get_offset(first)
    suffix_start = get_offset(second + 1) + length_delta
    middle_start = get_offset(first + 1) + first_delta
    middle_end = get_offset(second) + first_delta
    retained = (
        slice_text(lit(0), prefix_end),
        slice_text(middle_start, middle_end),
        slice_text(suffix_start, length),
    )
    omitted = when(second == first + 1, slice_text(prefix_end, suffix_start)).otherwise(
        concat(
            slice_text(prefix_end, middle_start), slice_text(middle_end, suffix_start)
        )
    )
    signature = xxhash64("_signature", length - length_delta, first, second, *retained)
    alignment_array = expr(
        f"array({', '.join(f'array{tuple(alignment)}' for alignment in alignments)})"
    )
    return (
        spread(df)
        .withColumn("_length", F.length("_rest"))
        .withColumn("_alignment", explode(alignment_array))
        .filter(coalesce("_growth", length_delta) == length_delta)
        .withColumns(
            {"_signature": signature, "_rest": omitted, "_growth": length_delta}
        )
        .select(*df.columns)
    )


def _find_hot_signatures(
    probe_df: DataFrame, index_df: DataFrame, join_keys: Sequence[str], crowd: int
) -> tuple[DataFrame | None, HotKeys]:
    """Return the join keys to refine (or None) and the hot keys that need salting.

    A signature is refined if too many index rows share it, unless their strings are already
    guaranteed to be within `MAX_EDITS` of each other. Frequencies are estimated from a sample. A
    frequent signature that the sample misses is joined unrefined, which does not affect the result.
    """
    spark = index_df.sparkSession
    min_hits = min(crowd, _SAMPLE_HITS_PER_HOT_SIGNATURE)
    fraction = min_hits / crowd
    sigs_per_row = probe_df.select(lit(len(_SHIFTED_ALIGNMENTS))).union(
        index_df.select(lit(len(_UNSHIFTED_ALIGNMENTS)))
    )
    n_sampled = int((sigs_per_row.groupBy().sum().first()[0] or 0) * fraction)
    probe_sigs = _expand_signatures(
        probe_df.sample(fraction, seed=0), _SHIFTED_ALIGNMENTS
    ).select(*join_keys, lit(False))
    index_sigs = _expand_signatures(
        index_df.sample(fraction, seed=0), _UNSHIFTED_ALIGNMENTS
    ).select(*join_keys, (F.length("_rest") > MAX_EDITS).alias("_divisible"))
    key_counts, observation = observe_metrics(
        index_sigs.union(probe_sigs)
        .groupBy(struct(*join_keys).alias("key"))
        .agg(
            count("*").alias("n"), (count_if("_divisible") >= min_hits).alias("crowded")
        ),
        any_crowded=bool_or("crowded"),
        hot=HotKeys.among(spark, "key", "n", n_sampled),
    )
    keys_to_refine = materialize(
        key_counts.filter("crowded").select("key.*"), "signatures"
    )
    hot_keys = HotKeys.from_counts(
        spark, join_keys, observation.get["hot"], max(n_sampled, 1)
    )
    return keys_to_refine if observation.get["any_crowded"] else None, hot_keys
