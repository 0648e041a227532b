"""Gradient-boosted trees that score candidate spans, compiled to one SQL expression.

Spark extracts features for a bounded sample of candidates from labelled texts. The trees are
trained on that sample on the driver, and only the generated SQL is sent back to the cluster.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exists, get, inline, lit, xxhash64

from reelkeep.llm.logistic import fit_logistic, sigmoid
from reelkeep.llm.pii.candidates import PII_TYPES, find_candidates
from reelkeep.llm.pii.examples import generate_synthetic_examples

_N_TREES, _DEPTH, _LEARNING_RATE = 40, 5, 0.4
_LEAF_PENALTY, _MIN_GAIN = 1.0, 0.5
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """A SQL expression for the probability that ``candidate`` is PII, and per-type thresholds."""

    probability_sql: str
    thresholds: tuple[float, ...]


def fit_default_span_model(spark: SparkSession, n_examples: int = 9_000) -> SpanModel:
    """Fit a span model on the built-in synthetic examples."""
    return fit_span_model(generate_synthetic_examples(spark, n_examples))


def fit_span_model(
    examples: DataFrame, max_candidates: int = 50_000, precision: float = 0.98
) -> SpanModel:
    """Fit on at most ``max_candidates`` candidates from ``examples`` (``text``, ``spans``).

    A candidate is positive if it matches a labelled span's kind, start and end. A quarter of the
    texts are held out for calibration: Platt scaling converts the raw margin to a probability, and
    each PII type gets the lowest threshold (at least 0.5) that reaches ``precision`` on the
    holdout set. With no examples, the model predicts no positives.
    """
    pii_type = get(lit(list(PII_TYPES)), col("kind"))
    is_positive = exists(
        "spans",
        lambda span: (span["kind"] == pii_type)
        & (span["start"] == col("start"))
        & (span["end"] == col("end")),
    )
    rows = (
        examples.select(
            xxhash64("text").alias("draw"),
            "spans",
            inline(find_candidates(col("text"))),
        )
        .filter(~col("proven"))
        .select(
            "draw", "kind", coalesce(is_positive, lit(False)).alias("right"), "features"
        )
        .orderBy("draw", "kind", "right", "features")
        .limit(max_candidates)
        .collect()
    )
    if not rows:
        return SpanModel("0d", (1.0,) * len(PII_TYPES))
    text_hashes, type_ids, labels, features = map(np.array, zip(*rows, strict=True))
    is_holdout = text_hashes % _CALIBRATION_FOLDS == 0

    trees, margins = [], np.zeros(len(rows))
    for _ in range(_N_TREES):
        probs = sigmoid(margins)
        residuals = ~is_holdout * (labels - probs)
        hessians = ~is_holdout * probs * (1 - probs)
        trees.append(
            _grow_tree(
                features, residuals, hessians, np.arange(len(rows)), _DEPTH, margins
            )
        )

    # Regularize towards the identity calibration, so a small holdout set has little effect.
    design_matrix = np.column_stack([margins[is_holdout], np.ones(is_holdout.sum())])
    slope, intercept = fit_logistic(
        design_matrix, labels[is_holdout], penalty=1.0, prior=np.array([1.0, 0.0])
    )
    probs = sigmoid(slope * margins + intercept)
    thresholds = (
        _select_threshold(probs[type_mask], labels[type_mask], precision)
        for type_mask in (is_holdout & (type_ids == i) for i in range(len(PII_TYPES)))
    )
    return SpanModel(
        f"1 / (1 + exp(-({slope}d * {_balanced_sum_sql(trees)} + {intercept}d)))",
        tuple(thresholds),
    )


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    row_indices: np.ndarray,
    depth: int,
    margins: np.ndarray,
) -> str:
    """Fit a tree as a Newton step on the log loss and return its SQL. Updates ``margins`` in place."""
    node_residuals = residuals[row_indices]
    node_hessians = hessians[row_indices]
    best_gain, best_split = _MIN_GAIN, None
    for feature in range(features.shape[1] if depth else 0):
        values = features[row_indices, feature]
        residual_left, hessian_left = (
            np.bincount(values, w).cumsum() for w in (node_residuals, node_hessians)
        )
        gains = (
            residual_left**2 / (hessian_left + _LEAF_PENALTY)
            + (residual_left[-1] - residual_left) ** 2
            / (hessian_left[-1] - hessian_left + _LEAF_PENALTY)
            - residual_left[-1] ** 2 / (hessian_left[-1] + _LEAF_PENALTY)
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        leaf_value = round(
            _LEARNING_RATE
            * node_residuals.sum()
            / (node_hessians.sum() + _LEAF_PENALTY),
            5,
        )
        margins[row_indices] += leaf_value
        return f"{leaf_value}d"
    feature, threshold = best_split
    left_mask = features[row_indices, feature] <= threshold
    left_sql, right_sql = (
        _grow_tree(features, residuals, hessians, child_indices, depth - 1, margins)
        for child_indices in (row_indices[left_mask], row_indices[~left_mask])
    )
    return f"if(candidate.features[{feature}] <= {threshold}, {left_sql}, {right_sql})"


def _balanced_sum_sql(terms: list[str]) -> str:
    """Sum ``terms`` as a balanced tree, since Spark re-traverses a long chain for each addition."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


def _select_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    for threshold in np.arange(50, 100) / 100:
        selected = probs >= threshold
        if labels[selected].sum() >= precision * selected.sum():
            return float(threshold)
    return 1.0
