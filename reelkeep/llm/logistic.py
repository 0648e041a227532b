"""Logistic regression for datasets that fit in memory."""

import numpy as np

_TOLERANCE = 1e-8


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return its weights.

    Minimizes log loss plus ``penalty`` / 2 times the squared distance from the weights to
    ``prior``. Runs Newton's method, halving steps that overshoot, until the loss converges.
    """
    prior_weights = np.zeros(features.shape[1]) if prior is None else prior

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.logaddexp(0, logits) - labels * logits
        return log_loss.sum() + penalty / 2 * np.square(weights - prior_weights).sum()

    weights, loss = prior_weights, compute_loss(prior_weights)
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + penalty * (weights - prior_weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty * np.eye(
            len(prior_weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while (new_loss := compute_loss(weights - step)) > loss:
            step /= 2
        weights = weights - step
        if loss - new_loss <= _TOLERANCE * (1 + new_loss):
            return weights
        loss = new_loss
