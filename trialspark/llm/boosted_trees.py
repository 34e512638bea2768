"""Small gradient-boosted trees for yes/no labels, kept as flat node arrays for vectorised scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class Trees:
    """Every tree's nodes in one row of each array: a full binary tree in level order."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(int(np.log2(len(value) + 1)) - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def _best_split(bins, grad, hess, signs, low, high, ridge, least):
    """The feature and bin that gain most while keeping each constrained feature's direction."""
    best = (1e-6, None, None, 0.0, 0.0)
    whole = grad.sum() ** 2 / (hess.sum() + ridge)
    for f, sign in enumerate(signs):
        g = np.bincount(bins[:, f], grad, BINS).cumsum()
        h = np.bincount(bins[:, f], hess, BINS).cumsum()
        gl, hl, gr, hr = g[:-1], h[:-1], g[-1] - g[:-1], h[-1] - h[:-1]
        left = np.clip(-gl / (hl + ridge), low, high)
        right = np.clip(-gr / (hr + ridge), low, high)
        gain = gl ** 2 / (hl + ridge) + gr ** 2 / (hr + ridge) - whole
        gain[(hl < least) | (hr < least) | (sign * (right - left) < 0)] = -1
        cut = int(gain.argmax())
        if gain[cut] > best[0]:
            best = (gain[cut], f, cut, left[cut], right[cut])
    return best


def fit(x: np.ndarray, y: np.ndarray, signs: list[int], trees: int = 40, depth: int = 3,
        rate: float = 0.2, ridge: float = 1.0, least: float = 1.0) -> Trees:
    """Fit trees to labels 0 and 1.

    ``signs`` has +1 for a feature whose growth may only raise the score, -1 for one that may only
    lower it, and 0 for a free one.  A split on a constrained feature is taken only if its two sides are in
    order, and everything below stays on its own side of their midpoint, so the whole
    tree keeps the direction.  With one label only, every score is near that label.
    """
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
    rate_of_ones = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    size = 2 ** (depth + 1) - 1
    feature = np.zeros((trees, size), dtype=np.int64)
    threshold = np.full((trees, size), np.inf)
    value = np.zeros((trees, size))
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = p - y, p * (1 - p)
        nodes = {0: (np.arange(len(y)), -np.inf, np.inf, -grad.sum() / (hess.sum() + ridge))}
        for node in range(size):
            rows, low, high, mean = nodes.pop(node)
            value[t, node] = rate * mean
            if 2 * node + 2 >= size:
                total[rows] += value[t, node]
                continue
            _, f, cut, left, right = _best_split(bins[rows], grad[rows], hess[rows], signs, low, high, ridge, least)
            if f is None:                        # all rows go left, which repeats this node's value
                nodes[2 * node + 1] = (rows, low, high, mean)
                nodes[2 * node + 2] = (rows[:0], low, high, mean)
                continue
            feature[t, node], threshold[t, node] = f, edges[cut, f]
            goes_left = bins[rows, f] <= cut
            middle = (left + right) / 2
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)),
                      -1: ((middle, high), (low, middle))}[signs[f]]
            nodes[2 * node + 1] = (rows[goes_left], *bounds[0], left)
            nodes[2 * node + 2] = (rows[~goes_left], *bounds[1], right)
    return Trees(base, feature, threshold, value)
