"""A small random forest for two classes, trained in numpy."""

from __future__ import annotations

import numpy as np


class Forest:
    """Trees over bootstrap samples; each split looks at a random part of the features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 8, least: int = 3, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.trees = []
        for _ in range(trees):
            rows = rng.integers(0, len(y), len(y))
            nodes: list[list[float]] = []  # feature, threshold, left, right, share of class 1
            self._grow(x[rows], y[rows].astype(float), nodes, depth, least, rng)
            self.trees.append(np.array(nodes))

    def _grow(self, x: np.ndarray, y: np.ndarray, nodes: list, depth: int, least: int, rng: np.random.Generator) -> int:
        at = len(nodes)
        nodes.append([-1, 0, at, at, y.mean()])
        best = (y.var() * len(y) - 1e-9, -1, 0.0)
        if depth and len(y) >= 2 * least and 0 < y.mean() < 1:
            for f in rng.choice(x.shape[1], max(1, round(x.shape[1] ** 0.5)), replace=False):
                by = np.argsort(x[:, f], kind="stable")
                v, ones = x[by, f], np.cumsum(y[by])
                n = np.arange(1, len(y))
                cost = ones[:-1] * (1 - ones[:-1] / n) + (ones[-1] - ones[:-1]) * (1 - (ones[-1] - ones[:-1]) / (len(y) - n))
                cost[(v[1:] == v[:-1]) | (n < least) | (len(y) - n < least)] = np.inf
                if (k := int(cost.argmin())) >= 0 and cost[k] < best[0]:
                    best = (cost[k], f, (v[k] + v[k + 1]) / 2)
        if best[1] >= 0:
            left = x[:, best[1]] <= best[2]
            nodes[at][:2] = best[1:]
            nodes[at][2] = self._grow(x[left], y[left], nodes, depth - 1, least, rng)
            nodes[at][3] = self._grow(x[~left], y[~left], nodes, depth - 1, least, rng)
        return at

    def score(self, x: np.ndarray) -> np.ndarray:
        """The mean share of class 1 in the leaves that each row reaches."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for nodes in self.trees:
            at = np.zeros(len(x), int)
            while (feature := nodes[at, 0].astype(int)).max(initial=-1) >= 0:
                low = x[rows, feature] <= nodes[at, 1]
                at = np.where(feature < 0, at, np.where(low, nodes[at, 2], nodes[at, 3]).astype(int))
            total += nodes[at, 4]
        return total / len(self.trees)
