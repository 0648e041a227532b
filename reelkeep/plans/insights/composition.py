"""Catalogue composition reports: growth, countries, genres and runtimes."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    array_join,
    array_sort,
    avg,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    month,
    percentile,
    product,
    sequence,
    size,
    trunc,
    when,
    year,
)

from reelkeep.functions.aggregates import sum_where
from reelkeep.functions.text import split_list
from reelkeep.functions.titles import decade, duration_minutes, parse_date
from reelkeep.session import get_shuffle_partitions
from reelkeep.sources.tables import read_table
from reelkeep.storage.scratch import materialize, self_contained

NO_ENTRY = "(none)"
MIN_GENRE_SUPPORT = Fraction(1, 500)

_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def summarize_monthly_additions(published: DataFrame) -> DataFrame:
    """Compute titles added, running totals and mean age when added, per show type and month.

    Gaps between months are filled with zero counts. The windows run on monthly aggregates, so
    their size does not depend on the number of titles.
    """
    month_window = Window.partitionBy("show_type").orderBy("month_start")
    monthly_stats = (
        published.select(
            "show_type", "release_year", parse_date("date_added").alias("added_on")
        )
        .groupBy("show_type", trunc("added_on", "month").alias("month_start"))
        .agg(
            count("*").alias("n_added"),
            avg(year("added_on") - col("release_year").cast("bigint")).alias(
                "mean_age"
            ),
        )
    )
    month_no = year("month_start") * 12 + month("month_start")
    months_to_next = (
        coalesce(lead(month_no).over(month_window), month_no + 1) - month_no
    )
    has_additions = col("step") == 0
    # Titles without a parseable date have a null span, so explode drops them.
    gap_filled = (
        monthly_stats.withColumn("span", months_to_next)
        .withColumn("step", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "show_type",
            add_months("month_start", "step").alias("month_start"),
            when(has_additions, col("n_added")).otherwise(0).alias("n_added"),
            when(has_additions, col("mean_age")).alias("mean_age_years"),
        )
    )
    return gap_filled.select(
        "show_type",
        "month_start",
        "n_added",
        F.sum("n_added").over(month_window).alias("n_to_date"),
        F.sum("n_added").over(month_window.rowsBetween(-11, 0)).alias("n_last_12"),
        "mean_age_years",
    )


def build_title_cube(published: DataFrame) -> DataFrame:
    """Count titles by country, genre and type with all subtotals; null marks a rolled-up dimension.

    A title can have several countries and genres, so ``cube`` would double-count it in the
    subtotals. Appending null to each array before exploding counts it exactly once per cell, so
    plain sums can replace distinct counts.
    """

    def split_or_default(col_name: str) -> Column:
        values = split_list(col_name)
        return when(size(values) > 0, values).otherwise(array(lit(NO_ENTRY)))

    def explode_with_subtotal(values: Column) -> Column:
        return explode(array_append(values, lit(None).cast("string")))

    return (
        published.groupBy("country", "listed_in", "show_type")
        .count()
        .withColumns(
            {
                "countries": split_or_default("country"),
                "genres": split_or_default("listed_in"),
            }
        )
        .withColumn("is_coproduction", size("countries") > 1)
        .withColumn("country", explode_with_subtotal(col("countries")))
        .withColumn("genre", explode_with_subtotal(col("genres")))
        .withColumn("show_type", explode_with_subtotal(array("show_type")))
        .groupBy("country", "genre", "show_type")
        .agg(
            sum_where("count").alias("n_titles"),
            sum_where("count", where=col("is_coproduction")).alias("n_coproductions"),
        )
    )


def compute_film_runtime_percentiles(published: DataFrame) -> DataFrame:
    """Compute exact film runtime percentiles per genre and decade from a histogram of minutes."""
    percentiles = percentile("minutes", list(_PERCENTILES.values()), col("count"))
    return (
        published.filter(col("show_type") == "Movie")
        .withColumn("minutes", duration_minutes("duration"))
        .filter(col("minutes").isNotNull())
        .withColumn("genre", explode(split_list("listed_in")))
        .groupBy("genre", decade("release_year").alias("decade"), "minutes")
        .count()
        .groupBy("genre", "decade")
        .agg(
            sum_where("count").alias("n_films"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )


@self_contained
def genre_sets(
    published: DataFrame, min_support: Fraction = MIN_GENRE_SUPPORT
) -> DataFrame:
    """Mine frequent itemsets of two or more genres with FP-Growth.

    An itemset must appear in at least two titles and meet ``min_support``. ``lift`` is the ratio of
    its support to the support expected if genres were independent.
    """
    n_titles = published.count()
    min_titles = max(2, math.ceil(min_support * n_titles))
    fp_growth = FPGrowth(
        itemsCol="genres",
        # Subtract 0.5 so that floating-point error cannot change the minimum count.
        minSupport=(min_titles - 0.5) / max(n_titles, min_titles),
        numPartitions=get_shuffle_partitions(published.sparkSession),
    )
    itemsets = fp_growth.fit(
        published.select(split_list("listed_in").alias("genres"))
    ).freqItemsets
    frequent_sets = materialize(
        itemsets.filter(col("freq") >= min_titles), "genre_sets"
    ).select(
        array_sort("items").alias("members"),
        size("items").alias("set_size"),
        col("freq").alias("n_titles"),
        (col("freq") / n_titles).alias("support"),
    )
    genre_support = frequent_sets.filter(col("set_size") == 1).select(
        col("members")[0].alias("genre"), col("support").alias("own_support")
    )
    return (
        frequent_sets.filter(col("set_size") > 1)
        .withColumn("genre", explode("members"))
        .join(genre_support, "genre")
        .groupBy(
            array_join("members", ",").alias("genres"),
            "set_size",
            "n_titles",
            "support",
        )
        .agg((col("support") / product("own_support")).alias("lift"))
    )


def monthly_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly catalogue growth and the mean age of titles when added."""
    return summarize_monthly_additions(read_table(spark, data_dir, "titles_published"))


def country_genre_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by country, genre and type with all subtotals, each title once per cell."""
    return build_title_cube(read_table(spark, data_dir, "titles_published"))


def runtime_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact film runtime percentiles by genre and release decade."""
    return compute_film_runtime_percentiles(
        read_table(spark, data_dir, "titles_published")
    )


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two or more genres that frequently co-occur."""
    return genre_sets(read_table(spark, data_dir, "titles_published"))
