"""Classifier chains of sparse logistic regressions (Read, Pfahringer, Holmes and Frank, ECML 2009)."""

from dataclasses import dataclass

import numpy as np

from routecast.llm.weak_labels import sigmoid

# Regularisation strengths: L1 on the feature weights, L2 on all weights.
LASSO, RIDGE = 0.02, 0.01

_N_ITERATIONS = 150


@dataclass(frozen=True)
class Occurrences:
    """A sparse binary document-feature matrix with ``n_rows`` rows, in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, documents: list[np.ndarray]) -> "Occurrences":
        """Build the matrix from each document's distinct feature indices."""
        rows = np.repeat(
            np.arange(len(documents)), [len(columns) for columns in documents]
        )
        return cls(
            len(documents), rows, np.concatenate([np.zeros(0, np.intp), *documents])
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of the feature weights for each document."""
        return np.bincount(self.rows, weights[self.columns], self.n_rows)


@dataclass(frozen=True)
class LinkWeights:
    """One category's model: feature weights, plus an intercept and weights for earlier categories."""

    feature_weights: np.ndarray
    chain_weights: np.ndarray

    def predict(self, documents: Occurrences, previous_probs: np.ndarray) -> np.ndarray:
        """Predict this category's probability, given one probability column per earlier category."""
        chain_logits = self.chain_weights[0] + previous_probs @ self.chain_weights[1:]
        return sigmoid(documents.sums(self.feature_weights) + chain_logits)


def predict_chain(links: list[LinkWeights], documents: Occurrences) -> np.ndarray:
    """Predict the categories in chain order and return one probability column per category."""
    probabilities = np.zeros((documents.n_rows, len(links)))
    for category_idx, link in enumerate(links):
        probabilities[:, category_idx] = link.predict(
            documents, probabilities[:, :category_idx]
        )
    return probabilities


def fit_chain(
    documents: Occurrences,
    labels: np.ndarray,
    folds: np.ndarray,
    feature_masks: np.ndarray,
) -> tuple[list[LinkWeights], np.ndarray]:
    """Train one chain link per column of ``labels``, where NaN means unlabelled.

    Each link is trained on the out-of-fold probabilities of the earlier categories. These come from
    models that never saw the document, so their uncertainty matches that at inference time. They are
    returned along with the links. ``feature_masks[category, fold]`` marks the features selected with
    that fold held out; the last entry for each category is for the final model.
    """
    links, oof_probs = [], np.zeros(labels.shape)
    for category_idx, targets in enumerate(labels.T):
        is_labelled = ~np.isnan(targets)
        previous_probs = oof_probs[:, :category_idx]
        *fold_masks, final_mask = feature_masks[category_idx]
        for fold, feature_mask in enumerate(fold_masks):
            held_out = folds == fold
            link = _fit_link(
                documents,
                previous_probs,
                targets,
                is_labelled & ~held_out,
                feature_mask,
            )
            oof_probs[held_out, category_idx] = link.predict(documents, previous_probs)[
                held_out
            ]
        links.append(
            _fit_link(documents, previous_probs, targets, is_labelled, final_mask)
        )
    return links, oof_probs


def _fit_link(
    documents: Occurrences,
    previous_probs: np.ndarray,
    targets: np.ndarray,
    row_mask: np.ndarray,
    feature_mask: np.ndarray,
) -> LinkWeights:
    """Minimise the regularised logistic loss on the selected rows and features using Rprop.

    Feature weights are constrained to be non-negative, so benign text cannot offset toxic text. A
    category with no positive examples is never predicted.
    """
    n_features = len(feature_mask)
    targets = np.where(row_mask, targets, 0)
    if not targets.any():
        return LinkWeights(
            np.zeros(n_features), np.r_[-np.inf, np.zeros(previous_probs.shape[1])]
        )
    entry_mask = row_mask[documents.rows] & feature_mask[documents.columns]
    documents = Occurrences(
        documents.n_rows, documents.rows[entry_mask], documents.columns[entry_mask]
    )

    weights = np.zeros(n_features + 1 + previous_probs.shape[1])
    link = LinkWeights(weights[:n_features], weights[n_features:])
    step_sizes = np.full(len(weights), 0.1)
    previous_sign = np.zeros(len(weights))
    for _ in range(_N_ITERATIONS):
        errors = (link.predict(documents, previous_probs) - targets) * row_mask
        feature_grad = (
            np.bincount(documents.columns, errors[documents.rows], n_features) + LASSO
        )
        grad_sign = np.sign(
            np.r_[feature_grad, errors.sum(), errors @ previous_probs] + RIDGE * weights
        )
        sign_product = grad_sign * previous_sign
        step_sizes = np.minimum(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            0.5,
        )
        previous_sign = np.where(sign_product < 0, 0, grad_sign)
        weights -= step_sizes * previous_sign
        np.maximum(link.feature_weights, 0, out=link.feature_weights)
    return link
