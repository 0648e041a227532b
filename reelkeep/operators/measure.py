"""Collect aggregate metrics during an existing action, avoiding an extra pass over the data."""

from pyspark.sql import Column, DataFrame, Observation


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` with metrics attached, and the observation that holds them after an action.

    Spark counts a retried task only once if it is in a job's final stage. When the metrics must be
    exact, write the returned DataFrame without another shuffle.
    """
    observation = Observation()
    aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *aliased_metrics), observation
