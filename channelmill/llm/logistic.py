"""Logistic regression for bounded-size data, such as sampled features or vote pattern counts."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities) - np.log1p(-probabilities)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    ridge: float,
    prior: np.ndarray | None = None,
) -> tuple[np.ndarray, float]:
    """Fit by Newton's method and return the weights and loss. `counts` are sample weights; targets may be soft.

    The `ridge` penalty shrinks the weights towards `prior`, so they stay at it where the data is uninformative.
    """
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return counts @ (
            np.logaddexp(0, logits) - targets * logits
        ) + ridge / 2 * np.sum((weights - prior) ** 2)

    weights, best_loss = prior, compute_loss(prior)
    while True:
        predictions = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predictions - targets)) + ridge * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predictions * (1 - predictions))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        candidates = (weights - step / 2**halvings for halvings in range(12))
        next_weights = next(
            (
                candidate
                for candidate in candidates
                if compute_loss(candidate) < best_loss * (1 - 1e-6)
            ),
            None,
        )
        if next_weights is None:
            return weights, float(best_loss)
        weights, best_loss = next_weights, compute_loss(next_weights)
