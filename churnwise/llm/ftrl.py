"""Sparse linear classifiers, trained by follow-the-regularised-leader.

FTRL-proximal keeps a gradient sum and a squared gradient sum for each
weight. The L1 penalty leaves weights at exactly zero until enough evidence
has gathered, so words that occur by chance do not enter the model; the L2
penalty bounds the others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    classes: int,
    features: int,
    l1: float = 1.0,
    l2: float = 1.0,
    alpha: float = 0.5,
    epochs: int = 3,
    seed: int = 5,
) -> np.ndarray:
    """Weights (features, classes) of a multinomial logistic regression.

    ``rows`` holds the feature numbers and values of each example.
    """
    z, n = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, shrunk / ((1.0 + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = weights(at)
            error = softmax(x @ w)
            error[labels[i]] -= 1.0
            g = x[:, None] * error
            squared = n[at] + g * g
            z[at] += g - (np.sqrt(squared) - np.sqrt(n[at])) / alpha * w
            n[at] = squared
    return weights(slice(None))


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """Divisor of the scores that makes their softmax fit held-out labels best."""
    if not len(labels):
        return 1.0

    def loss(t: float) -> float:
        return -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()

    return float(min(np.geomspace(0.05, 20, 121), key=loss))
