"""Sparse multinomial logistic regression, trained with follow-the-regularised-leader and elastic-net penalties."""

from __future__ import annotations

import numpy as np


class Rows:
    """Sparse feature rows: indices and values of all rows in one array each, with row offsets."""

    def __init__(self, index: list[np.ndarray], value: list[np.ndarray]):
        self.index, self.value = index, value

    def __len__(self) -> int:
        return len(self.index)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: Rows, label: np.ndarray, n_classes: int, n_features: int, epochs: int = 4, alpha: float = 0.5,
          beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4, weight: np.ndarray | None = None, seed: int = 0) -> np.ndarray:
    """Weights of each feature and class by FTRL-Proximal over shuffled rows.

    Weights whose accumulated gradient stays within the L1 penalty are exactly 0.
    """
    z, n = np.zeros((n_features, n_classes)), np.zeros((n_features, n_classes))
    rng = np.random.default_rng(seed)

    def leader(i):
        own = np.sign(z[i]) * l1 - z[i]
        return np.where(np.abs(z[i]) <= l1, 0.0, own / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            i, x = rows.index[k], rows.value[k]
            w = leader(i)
            error = softmax(x @ w)
            error[label[k]] -= 1
            g = np.outer(x, error * (1.0 if weight is None else weight[k]))
            sigma = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha
            z[i] += g - sigma * w
            n[i] += g * g
    return leader(np.arange(n_features))


def temperature(logits: np.ndarray, label: np.ndarray) -> float:
    """The temperature that makes softmax(logits / t) most likely on held-back rows."""
    if not len(label):
        return 1.0

    def loss(t: float) -> float:
        return -np.log(softmax(logits / t)[np.arange(len(label)), label] + 1e-12).mean()
    grid = np.exp(np.linspace(np.log(0.02), np.log(20), 60))
    at = int(np.argmin([loss(t) for t in grid]))
    fine = np.linspace(grid[max(0, at - 1)], grid[min(len(grid) - 1, at + 1)], 40)
    return float(fine[np.argmin([loss(t) for t in fine])])
