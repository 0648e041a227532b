"""Predict a film's runtime from its primary genre, primary country and decade."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    lower,
    trim,
    try_divide,
    when,
)

from reelkeep.functions.text import full_match_group, lenient_int, split_list
from reelkeep.functions.titles import decade
from reelkeep.operators.skew import lookup_join
from reelkeep.plans.learning.evaluation import (
    EvaluationResult,
    evaluate,
    holdout_mean,
    is_holdout_title,
    get_training_rows,
)
from reelkeep.sources.tables import read_table
from reelkeep.storage.scratch import Scratch

FEATURE_COLUMNS = ("genre", "country", "decade")


def extract_film_features(raw: DataFrame) -> DataFrame:
    """Deduplicate films by id, returning `FEATURE_COLUMNS` and the minimum parseable runtime."""
    exprs = (
        lower(get(split_list("listed_in"), 0)),
        lower(get(split_list("country"), 0)),
        decade("year"),
    )
    minutes = full_match_group(trim("duration"), "([1-9][0-9]{0,2}) min").try_cast(
        "int"
    )
    features = (
        concat_ws("", F.min(expr)).alias(name)
        for name, expr in zip(FEATURE_COLUMNS, exprs)
    )
    return (
        raw.filter(col("show_id").isNotNull() & (col("show_type") == "Movie"))
        .withColumn("year", lenient_int("release_year"))
        .groupBy("show_id")
        .agg(F.min(minutes).alias("known_minutes"), *features)
        .withColumn("is_holdout", is_holdout_title())
    )


def learn_runtimes(
    raw: DataFrame, shrinkage: float = 2.0, tolerance: float = 0.1
) -> EvaluationResult:
    """Train and evaluate a ridge regression that predicts film runtime from categorical features.

    Coefficients are stored in a table, so even rare categories get one. ``shrinkage`` is the L2
    penalty, equivalent to adding that many average films to each category. Fitting stops when the
    mean squared error improves by no more than ``tolerance``.
    """
    label = col("known_minutes")
    with Scratch(raw.sparkSession, "runtimes") as scratch:
        films = scratch.save(extract_film_features(raw))
        train_df = get_training_rows(films, "known_minutes")
        # The exact median keeps a count per distinct value, of which there are at most 999.
        median, mean = train_df.agg(F.median(label), avg(label)).collect()[0]
        train_label = when(~col("is_holdout"), label)
        groups = films.groupBy(*FEATURE_COLUMNS).agg(
            count(train_label).alias("n"),
            coalesce(avg(train_label), lit(0.0)).alias("minutes"),
            lit(mean).cast("double").alias("predicted_minutes"),
        )
        scored = lookup_join(
            films, _backfit(groups, shrinkage, tolerance, scratch), FEATURE_COLUMNS
        )
        return evaluate(
            "predicted_minutes",
            scored.select("show_id", label, "is_holdout", "predicted_minutes"),
            mean_absolute_error=holdout_mean(F.abs(label - col("predicted_minutes"))),
            baseline_error=holdout_mean(F.abs(label - lit(median))),
        )


def _backfit(
    groups: DataFrame, shrinkage: float, tolerance: float, scratch: Scratch
) -> DataFrame:
    """Fit coefficients by backfitting, updating one feature at a time until convergence.

    ``groups`` has one row per distinct combination of feature values.
    """
    prediction = col("predicted_minutes")
    n = col("n")
    residual = col("minutes") - prediction
    groups = groups.withColumns(
        {f"{feature}_effect": lit(0.0) for feature in FEATURE_COLUMNS}
    )
    mse, improvement = math.inf, math.inf
    while improvement > tolerance:
        for feature in FEATURE_COLUMNS:
            feature_window = Window.partitionBy(feature)
            coef = col(f"{feature}_effect")
            partial_residual_sum = F.sum(n * (residual + coef)).over(feature_window)
            new_coef = partial_residual_sum / (
                F.sum(n).over(feature_window) + shrinkage
            )
            groups = groups.withColumns(
                {
                    "predicted_minutes": prediction - coef + new_coef,
                    f"{feature}_effect": new_coef,
                }
            )
        groups, metrics = scratch.save_measured(
            groups, error=try_divide(F.sum(n * residual * residual), F.sum(n))
        )
        new_mse = metrics["error"] or 0.0
        mse, improvement = new_mse, mse - new_mse
    return groups


def impute_film_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each film's runtime, to impute missing or unparseable durations."""
    return learn_runtimes(read_table(spark, data_dir, "titles_raw")).predictions
