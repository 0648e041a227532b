"""Predict a title's primary genre from its description text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    log,
)

from reelkeep.functions.aggregates import top_value, sum_where
from reelkeep.functions.text import split_list, words
from reelkeep.operators.skew import HotKeys, lookup_join, spread
from reelkeep.plans.learning.evaluation import (
    EvaluationResult,
    get_most_frequent_label,
    evaluate_classifier,
    is_holdout_title,
    get_training_rows,
)
from reelkeep.sources.tables import read_table
from reelkeep.storage.scratch import Scratch


def learn_genres(published: DataFrame, smoothing: float = 1.0) -> EvaluationResult:
    """Train and evaluate a complement naive Bayes classifier for each title's first listed genre.

    The model is a table of counts by word and genre, applied with a join, so no word or genre has
    to be pruned. A title is scored only for genres that share a word with it, and falls back to the
    most frequent genre if there are none.
    """
    with Scratch(published.sparkSession, "genres") as scratch:
        titles = scratch.save(
            published.select(
                "show_id",
                get(split_list("listed_in"), 0).alias("genre"),
                is_holdout_title().alias("is_holdout"),
                array_distinct(words("description")).alias("words"),
            ).transform(spread, "show_id")
        )
        train_df = get_training_rows(titles, "genre")
        majority_label = get_most_frequent_label(train_df, "genre")
        top_genres = _predict_complement_nb(titles, train_df, smoothing, scratch)
        predicted_genre = coalesce("winner", lit(majority_label)).alias(
            "predicted_genre"
        )
        predictions = titles.join(top_genres, "show_id", "left").select(
            "show_id", "genre", "is_holdout", predicted_genre
        )
        return evaluate_classifier(
            predictions, "genre", "predicted_genre", majority_label
        )


def _fixed_point_log(value: Column) -> Column:
    """Return log(value) * 1e6 as an integer, so sums are exact and row order cannot affect ties."""
    return (log(value) * 1e6).cast("bigint")


def _predict_complement_nb(
    titles: DataFrame, train_df: DataFrame, smoothing: float, scratch: Scratch
) -> DataFrame:
    """Predict each title's genre (``winner``) as the one with the lowest complement likelihood.

    Complement naive Bayes suits imbalanced classes (Rennie et al., 2003). Each in-vocabulary word
    adds a base score as if it never occurred in the genre, plus an adjustment if it did. This keeps
    the model sparse: only observed word-genre pairs are stored and joined.
    """
    counts = scratch.save(
        train_df.select("genre", explode("words").alias("word"))
        .groupBy("word", "genre")
        .count()
    )
    vocabulary, metrics = scratch.save_measured(
        counts.groupBy("word").agg(sum_where("count").alias("n_uses")),
        n_uses=F.sum(col("n_uses") + smoothing),
    )
    complement_total = lit(metrics["n_uses"]) - sum_where("count")
    base_scores = counts.groupBy("genre").agg(
        _fixed_point_log(complement_total).alias("base")
    )
    smoothed = col("n_uses") + smoothing
    adjustment = _fixed_point_log(smoothed / (smoothed - col("count"))).alias("earned")
    model = scratch.save(
        lookup_join(counts, base_scores, ["genre"])
        .join(vocabulary, "word")
        .select("word", "genre", "base", adjustment)
    )
    title_words = titles.select("show_id", explode("words").alias("word"))
    hot_keys = HotKeys.find(title_words, ["word"])
    in_vocab_counts = (
        hot_keys.join(title_words, vocabulary, "semi").groupBy("show_id").count()
    )
    return (
        hot_keys.join(title_words, model)
        .groupBy("show_id", "genre", "base")
        .agg(F.sum("earned").alias("earned"))
        .join(in_vocab_counts, "show_id")
        .withColumn("score", expr("count * base + earned"))
        .groupBy("show_id")
        .agg(top_value("genre", "score").alias("winner"))
    )


def predict_primary_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's primary genre, to impute missing tags and identify suspect ones."""
    return learn_genres(read_table(spark, data_dir, "titles_published")).predictions
