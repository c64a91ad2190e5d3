"""Gradient-boosted decision trees for two classes, small enough to fit on the driver."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class Trees:
    """Complete binary trees of one depth; node n has children 2n + 1 and 2n + 2."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += leaf[node - inner]
        return total


def fit(rows: np.ndarray, positive: np.ndarray, trees: int = 30, depth: int = 4, rate: float = 0.3) -> Trees:
    """Fit by Newton steps on the logistic loss, splitting at quantiles of each feature.

    Needs at least one row of either class. The same rows always give the same trees.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)])
    offset = np.arange(len(edges))[:, None] * BINS
    start = float(np.log(positive.mean() / (1 - positive.mean())))
    score, inner = np.full(len(rows), start), 2**depth - 1
    features, limits, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = positive - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for n in range(inner):
            inside = np.flatnonzero(node == n)
            cells = (binned[:, inside] + offset).ravel()
            sums = [np.bincount(cells, np.tile(x[inside], len(edges)), len(edges) * BINS).reshape(-1, BINS).cumsum(axis=1) for x in (slope, bend)]
            (left, weight), (all_left, all_weight) = sums, (s[:, -1:] for s in sums)
            gain = left**2 / (weight + 1) + (all_left - left) ** 2 / (all_weight - weight + 1) - all_left**2 / (all_weight + 1)
            best, cut = np.unravel_index(int(gain.argmax()), gain.shape)
            if gain[best, cut] > 1e-6 and cut < len(edges[best]):
                features[tree, n], limits[tree, n] = best, edges[best][cut]
            node[inside] = 2 * n + 1 + (rows[inside, features[tree, n]] > limits[tree, n])
        up, down = (np.bincount(node - inner, x, inner + 1) for x in (slope, bend))
        leaves[tree] = rate * up / (down + 1)
        score += leaves[tree][node - inner]
    return Trees(features, limits, leaves, start)
