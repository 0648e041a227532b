"""Exact Jaccard similarity self-join using prefix filtering.

With each set's items sorted by ascending frequency, two similar sets must share an item in their
prefixes (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
Only prefix items are used as join keys, so very frequent items generate few candidate pairs.
Identical sets are deduplicated before the search and expanded back to rows afterwards.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_sort,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
)

from reelkeep.operators.skew import HotKeys, lookup_join, spread
from reelkeep.storage.scratch import Scratch


def find_similar_pairs(
    df: DataFrame, key_col: str, items_col: str, threshold: Fraction
) -> DataFrame:
    """Return all pairs ``key_a`` < ``key_b`` with Jaccard similarity of at least ``threshold``.

    The result includes n_shared and similarity. ``items_col`` must hold arrays of distinct items.
    Empty arrays never match.
    """
    set_id = unhex(sha2(to_json(array_sort(items_col)), 256))
    with Scratch(df.sparkSession, "set_search") as scratch:
        members = scratch.save(
            df.filter(F.size(items_col) > 0)
            .select(key_col, items_col, set_id)
            .toDF("key", "items", "set_id")
        )
        sets = scratch.save(
            members.groupBy("set_id").agg(
                first("items").alias("items"), count("*").alias("n")
            )
        )
        prefixes = scratch.save(_build_prefixes(sets, threshold))
        similar_pairs = _verify_candidates(
            scratch.save(_find_candidate_pairs(prefixes, threshold)), sets, threshold
        )
        identical_pairs = sets.filter(col("n") > 1).selectExpr(
            "set_id AS set_a",
            "set_id AS set_b",
            "size(items) AS n_shared",
            "1D AS similarity",
        )
        return scratch.keep(
            _expand_to_row_pairs(
                scratch.save(similar_pairs.unionByName(identical_pairs)), members
            )
        )


def _meets_threshold(
    n_shared: Column, size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    """Check the Jaccard threshold using integer arithmetic to avoid rounding errors."""
    return (
        n_shared * threshold.denominator
        >= (size_a + size_b - n_shared) * threshold.numerator
    )


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: the items that could be the rarest one shared with a similar set.

    ``remaining`` counts the item and all more frequent ones, an upper bound on the overlap.
    """
    set_items = sets.select(
        "set_id", F.size("items").alias("size"), explode("items").alias("item")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), "item")
    remaining = col("remaining")
    return (
        lookup_join(
            set_items,
            set_items.groupBy("item").count().filter(col("count") > 1),
            ["item"],
        )
        .select(
            "item",
            "set_id",
            "size",
            row_number().over(frequency_window).alias("remaining"),
        )
        .filter(_meets_threshold(remaining, col("size"), remaining, threshold))
    )


def _find_candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return set id pairs that pass the prefix and positional filters, smaller set first."""
    entry = struct("size", "set_id", "remaining")
    size = col("size")
    # Matching a set of equal or greater size requires more overlap, so a shorter prefix is enough.
    short_prefixes = prefixes.filter(
        _meets_threshold(col("remaining"), size, size, threshold)
    )
    max_overlap = least("a.remaining", "b.remaining")
    return (
        lookup_join(
            prefixes.select("item", entry.alias("b")),
            short_prefixes.select("item", entry.alias("a")),
            ["item"],
        )
        .filter(col("a") < col("b"))
        .filter(_meets_threshold(max_overlap, col("a.size"), col("b.size"), threshold))
        .select(col("a.set_id").alias("set_a"), col("b.set_id").alias("set_b"))
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each candidate pair's exact overlap and keep the pairs that meet the threshold."""
    pairs = candidates
    for side in ("a", "b"):
        items_lookup = sets.select("set_id", "items").toDF(
            f"set_{side}", f"items_{side}"
        )
        pairs = HotKeys.find(candidates, [f"set_{side}"]).join(pairs, items_lookup)
    n_shared = col("n_shared")
    size_a = F.size("items_a")
    size_b = F.size("items_b")
    return (
        pairs.withColumn("n_shared", F.size(array_intersect("items_a", "items_b")))
        .filter(_meets_threshold(n_shared, size_a, size_b, threshold))
        .withColumn("similarity", n_shared / (size_a + size_b - n_shared))
        .select("set_a", "set_b", "n_shared", "similarity")
    )


def _expand_to_row_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of set ids into pairs of the corresponding row keys."""
    row_keys = members.select("set_id", "key")
    hot_keys = HotKeys.find(row_keys, ["set_id"])
    left_expanded = hot_keys.renamed("set_a").join(
        row_keys.toDF("set_a", "first"), pairs
    )
    return (
        hot_keys.renamed("set_b")
        .join(spread(left_expanded), row_keys.toDF("set_b", "second"))
        .filter((col("set_a") != col("set_b")) | (col("first") < col("second")))
        .select(
            least("first", "second").alias("key_a"),
            greatest("first", "second").alias("key_b"),
            "n_shared",
            "similarity",
        )
    )
