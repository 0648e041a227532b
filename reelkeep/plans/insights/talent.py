"""Actor rankings and director-actor collaboration reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, desc, explode, row_number

from reelkeep.functions.text import split_list
from reelkeep.operators.skew import HotKeys
from reelkeep.sources.tables import read_table


def _explode_list_column(published: DataFrame, col_name: str) -> DataFrame:
    return published.select(explode(split_list(col_name)).alias(col_name))


def get_collaborations(published: DataFrame) -> DataFrame:
    """Return one row per title and director-actor pair, with release_year, excluding self-pairs.

    ``is_mutual`` is true if the title also credits the pair with their roles swapped.
    """
    director = col("director")
    actor = col("actor")
    is_mutual = array_contains("directors", actor) & array_contains("actors", director)
    return (
        published.withColumn("directors", split_list(director))
        .withColumn("actors", split_list("cast_list"))
        .withColumn("director", explode("directors"))
        .withColumn("actor", explode("actors"))
        .filter(director != actor)
        .select(director, actor, "release_year", is_mutual.alias("is_mutual"))
    )


def rank_top_actors(published: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's ``top_n`` most credited actors, with their share of its titles.

    Spark pushes the rank limit down into each task, avoiding a full sort of a large country.
    """
    rank_window = Window.partitionBy("country").orderBy(desc("n_titles"), "actor")
    top_actors = (
        published.withColumn("actors", split_list("cast_list"))
        .withColumn("country", explode(split_list("country")))
        .select("country", explode("actors").alias("actor"))
        .groupBy("country", "actor")
        .agg(count("*").alias("n_titles"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    country_counts = (
        _explode_list_column(published, "country").groupBy("country").count()
    )
    share = col("n_titles") / col("count")
    return top_actors.join(country_counts, "country").select(
        "country", "place", "actor", "n_titles", share.alias("country_share")
    )


def find_repeat_collaborations(published: DataFrame, min_titles: int = 2) -> DataFrame:
    """Find director-actor pairs with at least ``min_titles`` titles in common.

    ``director_share`` is the fraction of the director's titles that feature the actor.
    """
    pairs = (
        get_collaborations(published)
        .groupBy("director", "actor")
        .agg(
            count("*").alias("n_titles"),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
        )
        .filter(col("n_titles") >= min_titles)
    )
    director_credits = _explode_list_column(published, "director")
    return (
        HotKeys.find(director_credits, ["director"])
        .join(pairs, director_credits.groupBy("director").count())
        .withColumn("director_share", col("n_titles") / col("count"))
        .drop("count")
    )


def top_actors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most credited actors of each production country."""
    return rank_top_actors(read_table(spark, data_dir, "titles_published"))


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat director-actor collaborations, with their first and last release years."""
    return find_repeat_collaborations(read_table(spark, data_dir, "titles_published"))
