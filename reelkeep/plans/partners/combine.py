"""Join partner listings to the catalogue, and to each other, on title, year and type."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    trim,
    when,
)

from reelkeep.functions.aggregates import sum_where
from reelkeep.functions.rows import count_true, all_not_null
from reelkeep.functions.titles import NATURAL_KEY, has_natural_key, natural_key
from reelkeep.operators.skew import lookup_join, spread
from reelkeep.session import get_shuffle_partitions
from reelkeep.sources.tables import read_table

FILLABLE_FIELDS = ("director", "cast_list", "country")


def _select_with_natural_key(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.select(*natural_key(), *columns).filter(has_natural_key())


def fill_missing_fields(
    raw: DataFrame, listings: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return raw rows with nulls in ``fields``, filled from listings with the same natural key.

    Each null is replaced by the first non-null value in listing_id order. Listings are aggregated
    to one row per natural key first, so the join cannot duplicate rows.
    """

    def first_non_null(name: str) -> Column:
        return min_by(name, when(col(name).isNotNull(), col("listing_id"))).alias(name)

    fill_values = (
        _select_with_natural_key(listings, "listing_id", *fields)
        .groupBy(*NATURAL_KEY)
        .agg(struct(*map(first_non_null, fields)).alias("offer"))
    )
    incomplete = raw.filter(~all_not_null(fields)).select(
        *natural_key(), "show_id", "title", *fields
    )
    fallback = col("offer")
    return lookup_join(incomplete, fill_values, NATURAL_KEY, "left").select(
        "show_id",
        "title",
        *(coalesce(name, fallback[name]).alias(name) for name in fields),
        count_true(isnull(name) & fallback[name].isNotNull() for name in fields).alias(
            "n_filled"
        ),
    )


def list_works(published: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per work across all catalogues, with published, listing and partner counts.

    The title comes from the published row with the lowest id, falling back to the first listing.
    """
    trimmed_title = trim("title").alias("title")
    keyed_published = _select_with_natural_key(
        published, struct("show_id", trimmed_title).alias("own")
    )
    keyed_listings = _select_with_natural_key(
        listings, struct("listing_id", trimmed_title).alias("listed"), "partner"
    )
    per_source = (
        keyed_published.unionByName(keyed_listings, allowMissingColumns=True)
        .groupBy(*NATURAL_KEY, "partner")
        .agg(
            F.min("own").alias("own"),
            F.min("listed").alias("listed"),
            count("*").alias("n"),
        )
    )
    first_published = F.min("own")
    first_listing = F.min("listed")
    return per_source.groupBy(*NATURAL_KEY).agg(
        coalesce(first_published["title"], first_listing["title"]).alias("title"),
        first_published["show_id"].alias("show_id"),
        first_listing["listing_id"].alias("listing_id"),
        sum_where("n", where=col("own").isNotNull()).alias("n_published"),
        sum_where("n", where=col("listed").isNotNull()).alias("n_listings"),
        count("partner").alias("n_partners"),
    )


def compute_catalogue_overlap(listings: DataFrame) -> DataFrame:
    """Compute catalogue sizes, shared work count and Jaccard similarity for each partner pair.

    Works are first counted per set of partners that list them, and only those sets are exploded
    into pairs. Array sizes are bounded by the number of partners.
    """
    partner_sets = (
        _select_with_natural_key(listings, "partner")
        .groupBy(*NATURAL_KEY)
        .agg(array_sort(collect_set("partner")).alias("members"))
        .groupBy("members")
        .count()
    )
    shared_counts = (
        _explode_member_pairs(partner_sets)
        .groupBy("a", "b")
        .agg(sum_where("count").alias("n_shared"))
    )
    catalogue_sizes = (
        partner_sets.select(explode("members").alias("partner"), "count")
        .groupBy("partner")
        .agg(sum_where("count").alias("n"))
    )
    return (
        generate_partner_pairs(catalogue_sizes)
        .join(
            shared_counts.toDF("partner_a", "partner_b", "n_shared"),
            ["partner_a", "partner_b"],
            "left",
        )
        .fillna({"n_shared": 0})
        .withColumn("jaccard", expr("n_shared / (n_a + n_b - n_shared)"))
    )


def generate_partner_pairs(catalogue_sizes: DataFrame) -> DataFrame:
    """Generate all unordered partner pairs with a self-join partitioned by pairs of hash blocks."""
    n_blocks = math.isqrt(get_shuffle_partitions(catalogue_sizes.sparkSession)) + 1

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        replicated = catalogue_sizes.select(
            col("partner").alias(f"partner_{suffix}"),
            col("n").alias(f"n_{suffix}"),
            pmod(F.hash("partner"), lit(n_blocks)).alias(f"block_{suffix}"),
            explode(sequence(lit(0), lit(n_blocks - 1))).alias(f"block_{other_suffix}"),
        )
        return spread(replicated, "block_a", "block_b")

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), ["block_a", "block_b"])
        .filter("partner_a < partner_b")
        .select("partner_a", "partner_b", "n_a", "n_b")
    )


def _explode_member_pairs(df: DataFrame) -> DataFrame:
    """Explode the ``members`` array into one row per pair where ``a`` precedes ``b``."""
    later_members = F.slice("members", col("position") + 2, size("members"))
    exploded = df.select("*", posexplode("members").alias("position", "a"))
    return spread(exploded, "members", "a").withColumn("b", explode(later_members))


def fill_gaps_from_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing directors, casts and countries in the main delivery from partner listings."""
    raw = read_table(spark, data_dir, "titles_raw")
    return fill_missing_fields(
        raw, read_table(spark, data_dir, "partner_titles"), FILLABLE_FIELDS
    )


def combine_source_catalogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the warehouse catalogue and all partner catalogues into one list of works."""
    published = read_table(spark, data_dir, "titles_published")
    return list_works(published, read_table(spark, data_dir, "partner_titles"))


def partner_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pairwise overlap between partner catalogues."""
    return compute_catalogue_overlap(read_table(spark, data_dir, "partner_titles"))
