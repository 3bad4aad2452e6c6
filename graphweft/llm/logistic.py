"""Logistic regression for small models fitted on pre-aggregated data."""

from __future__ import annotations

import numpy as np

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-9


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    ridge: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Return the coefficients that minimize weighted cross-entropy for targets in [0, 1].

    ``ridge`` is the strength of the L2 penalty that shrinks them towards ``prior`` (default zero).
    """
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        cross_entropy = weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return cross_entropy + ridge * np.sum((coefficients - prior) ** 2) / 2

    estimate = prior
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(features @ estimate)
        gradient = features.T @ (weights * (probs - targets)) + ridge * (
            estimate - prior
        )
        hessian = (features.T * (weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(estimate)), gradient)
        while loss(estimate - step) > loss(estimate):
            step /= 2
        estimate = estimate - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return estimate
