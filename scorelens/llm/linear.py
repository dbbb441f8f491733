"""Sparse linear classifiers trained with the follow-the-regularised-leader rule.

FTRL-proximal keeps a learning rate per weight and applies the L1 and L2 penalties in closed form, so
weights that do not pay stay exactly 0. Training runs over a bounded sample of rows whose features are
already counted; one class per column gives the multinomial model, a single column the logistic one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Ftrl:
    """Settings: learning rate ``alpha``, its offset ``beta``, and the elastic-net penalties."""

    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    epochs: int = 3

    def fit(
        self, rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, n_features: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Weights (feature x class) and biases for sparse ``rows`` of (feature numbers, values).

        ``targets`` is one-hot (row x class) for the multinomial model, or a single 0/1 column.
        """
        classes = targets.shape[1]
        total = np.zeros((n_features + 1, classes))
        squares = np.zeros((n_features + 1, classes))
        order = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in order.permutation(len(rows)):
                features, values = rows[i]
                features = np.append(features, n_features)
                values = np.append(values, 1.0)
                weights = self._weights(total[features], squares[features], features == n_features)
                gradient = values[:, None] * (probabilities(values @ weights) - targets[i])
                grown = squares[features] + gradient**2
                step = (np.sqrt(grown) - np.sqrt(squares[features])) / self.alpha
                total[features] += gradient - step * weights
                squares[features] = grown
        weights = self._weights(total, squares, np.arange(n_features + 1) == n_features)
        return weights[:-1], weights[-1]

    def _weights(self, total: np.ndarray, squares: np.ndarray, bias: np.ndarray) -> np.ndarray:
        l1 = np.where(bias, 0.0, self.l1)[:, None]
        l2 = np.where(bias, 0.0, self.l2)[:, None]
        scale = (self.beta + np.sqrt(squares)) / self.alpha + l2
        return np.where(np.abs(total) <= l1, 0.0, (np.sign(total) * l1 - total) / scale)


def probabilities(scores: np.ndarray) -> np.ndarray:
    """Softmax over the last axis, or the logistic function where there is a single class."""
    scores = np.asarray(scores, float)
    if scores.shape[-1] == 1:
        return 1 / (1 + np.exp(-np.clip(scores, -500, 500)))
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which held-back ``labels`` are likeliest."""
    if not len(scores):
        return 1.0
    candidates = np.exp(np.linspace(np.log(0.02), np.log(20), 120))
    truth = np.arange(len(labels)), labels
    losses = [-np.log(probabilities(scores / t)[truth] + 1e-12).mean() for t in candidates]
    return float(candidates[int(np.argmin(losses))])
