"""Fuzzy-match partner listings to published titles, tolerating typos and off-by-one years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct

from reelkeep.functions.titles import NATURAL_KEY, has_natural_key, natural_key
from reelkeep.operators.edit_distance import edit_distance_join
from reelkeep.operators.skew import lookup_join
from reelkeep.sources.tables import read_table
from reelkeep.storage.scratch import self_contained

MAX_YEAR_GAP = 1


@self_contained
def match_listings(listings: DataFrame, published: DataFrame) -> DataFrame:
    """Match each listing to the closest published title of the same type, if any.

    All candidates within two edits and one year are ranked by edit distance, then year difference,
    then lowest id. Listings are deduplicated by natural key so each work is matched only once.
    """
    keyed_listings = listings.select("listing_id", *natural_key())
    year = col("release_year").cast("bigint")
    distinct_keys = (
        keyed_listings.filter(has_natural_key())
        .select(*NATURAL_KEY)
        .distinct()
        .withColumn("year", year)
    )
    candidates = (
        published.select("show_id", *natural_key())
        .filter(has_natural_key())
        .groupBy(*NATURAL_KEY)
        .agg(F.min("show_id").alias("show_id"))
        .withColumn("offset", explode(sequence(lit(-MAX_YEAR_GAP), lit(MAX_YEAR_GAP))))
        .select(
            "show_id",
            "show_type",
            col("title_key").alias("published_key"),
            (year + col("offset")).alias("year"),
            F.abs("offset").alias("year_gap"),
        )
    )
    best_matches = (
        edit_distance_join(
            distinct_keys,
            candidates,
            "title_key",
            "published_key",
            on=["show_type", "year"],
        )
        .groupBy(*NATURAL_KEY)
        .agg(F.min(struct("edit_distance", "year_gap", "show_id")).alias("best"))
    )
    return lookup_join(keyed_listings, best_matches, NATURAL_KEY, "left").select(
        "listing_id", "best.show_id", "best.edit_distance", "best.year_gap"
    )


def fuzzy_match_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each partner listing to a warehouse title within two edits and one release year."""
    listings = read_table(spark, data_dir, "partner_titles")
    return match_listings(listings, read_table(spark, data_dir, "titles_published"))
