"""Estimate labeler reliability from votes alone, without ground-truth labels.

Each labeler votes for (1) or against (-1) a candidate, or abstains (0). Its votes are correct with
a labeler-specific probability, independently of the other labelers (Dawid and Skene, 1979).
"""

from __future__ import annotations

import numpy as np

from graphweft.llm.logistic import sigmoid

# Prior reliability of a labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY = 0.8
_PRIOR_VOTES = 20
# Clip estimates so that no labeler is treated as worse than chance or as always correct.
_RELIABILITY_RANGE = (0.5, 0.98)
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's reliability by expectation-maximization.

    ``votes`` has one row per vote pattern, and ``counts`` gives each pattern's frequency. Patterns
    with a single vote are ignored because they carry no information about agreement.
    """
    weights = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        posterior = sigmoid(votes @ vote_weights(reliabilities))
        n_correct = (weights * posterior) @ (votes > 0) + (
            weights * (1 - posterior)
        ) @ (votes < 0)
        n_votes = weights @ (votes != 0)
        updated = (n_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            n_votes + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(updated, *_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def vote_weights(reliabilities: np.ndarray) -> np.ndarray:
    """Return each labeler's per-vote contribution to the log-odds that a candidate is positive."""
    return np.log(reliabilities / (1 - reliabilities))
