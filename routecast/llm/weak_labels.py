"""Weak supervision: learning without ground truth from aggregated vote patterns and counts."""

import numpy as np

# Prior on each labeler's accuracy, and the weight of that prior as a pseudo-count.
PRIOR_RELIABILITY = 0.8
PRIOR_CASES = 20.0

# Clip estimates so that no labeler is treated as worse than random or as perfectly accurate.
RELIABILITY_RANGE = (0.5, 0.99)

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the positive class probability, given votes of 1, -1 or 0 (abstain)."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation (Dawid and Skene, 1979).

    ``votes`` has one row per pattern and one column per labeler. The class prior is uniform, so
    patterns with a single vote carry no information about reliability and are excluded.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        p_positive = posterior(votes, reliabilities)
        n_correct = (counts * p_positive) @ (votes > 0) + (
            counts * (1 - p_positive)
        ) @ (votes < 0)
        accuracy = (n_correct + PRIOR_CASES * PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + PRIOR_CASES
        )
        previous = reliabilities
        reliabilities = np.clip(accuracy, *RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def fit_to_soft_labels(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    l2_penalty: float = 0.05,
) -> np.ndarray:
    """Fit a logistic regression to soft labels by Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + l2_penalty * weights
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
