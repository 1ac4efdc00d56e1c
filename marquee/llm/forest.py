"""A small random forest for scoring inside Spark tasks."""

from __future__ import annotations

import numpy as np


class Forest:
    """Binary classification trees on bootstrap samples with random feature choices.

    Trees are nested tuples ``(feature, threshold, left, right)``; a leaf is the
    share of positive training rows that reached it.
    """

    def __init__(self, trees: int = 40, depth: int = 8, leaf: int = 3, seed: int = 0):
        self.trees, self.depth, self.leaf, self.seed = trees, depth, leaf, seed
        self.grown: list = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> Forest:
        rng = np.random.default_rng(self.seed)
        for _ in range(self.trees):
            rows = rng.integers(0, len(y), len(y))
            self.grown.append(self._grow(x[rows], y[rows], self.depth, rng))
        return self

    def _grow(self, x: np.ndarray, y: np.ndarray, depth: int, rng: np.random.Generator):
        if depth == 0 or len(y) < 2 * self.leaf or y.min() == y.max():
            return float(y.mean())
        best = None
        for f in rng.choice(x.shape[1], max(1, round(x.shape[1] ** 0.5)), replace=False):
            order = np.argsort(x[:, f], kind="stable")
            value, ones = x[order, f], np.cumsum(y[order])
            n = np.arange(1, len(y))
            left, right = ones[:-1] / n, (ones[-1] - ones[:-1]) / (len(y) - n)
            impurity = n * left * (1 - left) + (len(y) - n) * right * (1 - right)
            impurity[(value[1:] == value[:-1]) | (n < self.leaf) | (len(y) - n < self.leaf)] = np.inf
            i = int(np.argmin(impurity))
            if np.isfinite(impurity[i]) and (best is None or impurity[i] < best[0]):
                best = (impurity[i], int(f), float((value[i] + value[i + 1]) / 2))
        if best is None:
            return float(y.mean())
        low = x[:, best[1]] <= best[2]
        return best[1], best[2], self._grow(x[low], y[low], depth - 1, rng), self._grow(x[~low], y[~low], depth - 1, rng)

    def score(self, row) -> float:
        """Mean share of positives over all trees."""
        total = 0.0
        for node in self.grown:
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += node
        return total / len(self.grown)
