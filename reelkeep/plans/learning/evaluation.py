"""Shared model utilities: the train/holdout split and evaluation against a naive baseline."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, desc, lit, when

from reelkeep.storage.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and holdout metrics. Metrics are None if the holdout set is empty."""

    predictions: DataFrame
    metrics: Mapping[str, float | None]


def is_holdout_title() -> Column:
    """Return a predicate for the deterministic 20% of titles that are excluded from training."""
    return col("show_id").endswith("0") | col("show_id").endswith("5")


def get_training_rows(df: DataFrame, label_col: str) -> DataFrame:
    """Return the labelled rows that are not in the holdout set."""
    return df.filter(col(label_col).isNotNull() & ~col("is_holdout"))


def get_most_frequent_label(train_df: DataFrame, label_col: str) -> str | None:
    """Return the most frequent label (the smallest on a tie), or None if the input is empty."""
    top_row = (
        train_df.groupBy(label_col).count().orderBy(desc("count"), label_col).first()
    )
    return top_row and top_row[label_col]


def holdout_mean(value: Column) -> Column:
    """Average a numeric or boolean column over the holdout rows, ignoring nulls."""
    return avg(when(col("is_holdout"), value.cast("double")))


def evaluate(
    model_name: str, predictions: DataFrame, **metrics: Column
) -> EvaluationResult:
    """Publish the predictions with ``metrics`` computed in the same pass, and log the metrics."""
    store = Lake.fresh(predictions.sparkSession, model_name).store("predictions")
    metric_values = store.publish_measured(predictions, **metrics).tags
    log.info("%s on held-out rows: %s", model_name, metric_values)
    return EvaluationResult(store.read(), metric_values)


def evaluate_classifier(
    predictions: DataFrame,
    label_col: str,
    prediction_col: str,
    baseline_label: str | None,
) -> EvaluationResult:
    """Run `evaluate` with the accuracy of the model and of always predicting ``baseline_label``."""
    return evaluate(
        prediction_col,
        predictions,
        accuracy=holdout_mean(col(label_col) == col(prediction_col)),
        baseline_accuracy=holdout_mean(col(label_col) == lit(baseline_label)),
    )
