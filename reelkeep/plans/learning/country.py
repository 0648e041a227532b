"""Predict a title's primary country from where its directors and actors usually work."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, get, lit

from reelkeep.functions.aggregates import top_value
from reelkeep.functions.text import split_list
from reelkeep.functions.titles import people
from reelkeep.operators.skew import lookup_join
from reelkeep.plans.learning.evaluation import (
    EvaluationResult,
    get_most_frequent_label,
    evaluate_classifier,
    is_holdout_title,
    get_training_rows,
)
from reelkeep.sources.tables import read_table
from reelkeep.storage.scratch import Scratch


def infer_home_countries(credits: DataFrame) -> DataFrame:
    """Return each person's most frequent known_country (``home``) and vote weight (``trust``).

    The weight is between 0 and 1. It increases with the person's title count in that country and
    decreases with their title count elsewhere.
    """
    return (
        credits.groupBy("person", "known_country")
        .count()
        .groupBy("person")
        .agg(
            top_value("known_country", "count").alias("home"),
            # Decimal sums are exact, so tie-breaking does not depend on row order.
            (F.max("count") / (F.sum("count") + 1))
            .cast("decimal(7, 6)")
            .alias("trust"),
        )
    )


def learn_countries(raw: DataFrame) -> EvaluationResult:
    """Train and evaluate a primary country classifier using weighted votes of directors and actors.

    The model is a table with one row per person, applied with a join, so it need not fit in memory.
    Titles with no people seen in training fall back to the most frequent country.
    """
    rows_with_id = raw.filter(col("show_id").isNotNull())
    with Scratch(raw.sparkSession, "countries") as scratch:
        titles = scratch.save(
            rows_with_id.groupBy("show_id")
            .agg(F.min(get(split_list("country"), 0)).alias("known_country"))
            .withColumn("is_holdout", is_holdout_title())
        )
        credits = scratch.save(
            rows_with_id.select("show_id", explode(people()).alias("person")).distinct()
        )
        train_df = get_training_rows(titles, "known_country")
        majority_label = get_most_frequent_label(train_df, "known_country")
        home_countries = infer_home_countries(
            lookup_join(credits, train_df, ["show_id"])
        )
        top_countries = (
            lookup_join(credits, home_countries, ["person"])
            .groupBy("show_id", "home")
            .agg(F.sum("trust").alias("votes"))
            .groupBy("show_id")
            .agg(top_value("home", "votes").alias("winner"))
        )
        predictions = titles.join(top_countries, "show_id", "left").select(
            *titles.columns,
            coalesce("winner", lit(majority_label)).alias("predicted_country")
        )
        return evaluate_classifier(
            predictions, "known_country", "predicted_country", majority_label
        )


def impute_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's primary country; missing values exclude many from the catalogue."""
    return learn_countries(read_table(spark, data_dir, "titles_raw")).predictions
