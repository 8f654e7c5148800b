"""A binary decision tree classifier, trained on a small dataset and applied to batches on executors."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A leaf that predicts ``verdict``, or a split that sends values <= ``threshold`` to ``low``."""

    verdict: bool
    feature: int = 0
    threshold: float = 0.0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted label for each row."""
        predictions = np.full(len(features), self.verdict)
        if self.low and len(features):
            is_low = features[:, self.feature] <= self.threshold
            predictions[is_low] = self.low.predict(features[is_low])
            predictions[~is_low] = self.high.predict(features[~is_low])
        return predictions


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> Tree:
    """Fit a tree by minimising Gini impurity at each split. Tied or empty leaves predict True."""
    n_rows = len(labels)
    n_positive = int(labels.sum())
    leaf = Tree(2 * n_positive >= n_rows)
    if not max_depth or n_positive in (0, n_rows):
        return leaf

    order = np.argsort(features, axis=0, kind="stable")
    sorted_values = np.take_along_axis(features, order, axis=0)
    n_low = np.arange(1, n_rows)[:, None]
    n_positive_low = np.cumsum(labels[order], axis=0)[:-1]
    n_high = n_rows - n_low
    n_positive_high = n_positive - n_positive_low
    impurity = n_positive_low * (1 - n_positive_low / n_low) + n_positive_high * (
        1 - n_positive_high / n_high
    )
    is_valid_split = (sorted_values[:-1] < sorted_values[1:]) & (
        np.minimum(n_low, n_high) >= min_samples_leaf
    )
    if not is_valid_split.any():
        return leaf

    split_idx, feature = np.unravel_index(
        np.where(is_valid_split, impurity, np.inf).argmin(), impurity.shape
    )
    threshold = float(sorted_values[split_idx : split_idx + 2, feature].mean())
    is_low = features[:, feature] <= threshold
    low = fit_tree(features[is_low], labels[is_low], max_depth - 1, min_samples_leaf)
    high = fit_tree(features[~is_low], labels[~is_low], max_depth - 1, min_samples_leaf)
    return (
        low if low == high else Tree(leaf.verdict, int(feature), threshold, low, high)
    )
