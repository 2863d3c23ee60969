"""Small gradient-boosted trees that may be held to rise or fall with chosen features.

The trees are fitted on a bounded sample and kept as flat node arrays, so
scoring a batch is a handful of array lookups per tree level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth; node ``i`` leads to ``2i+1`` (value <= cut) and ``2i+2``."""

    depth: int
    base: float
    feature: np.ndarray  # (trees, inner nodes)
    cut: np.ndarray  # (trees, inner nodes)
    leaf: np.ndarray  # (trees, 2 ** depth)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _best_split(bins, gradient, hessian, cuts, trend, low, high, smoothing):
    """The split with the highest gain whose leaf values keep every feature's trend: (gain, feature, bin, left, right)."""
    best = (1e-6, 0, -1, 0.0, 0.0)
    g_all, h_all = gradient.sum(), hessian.sum()
    for f, edges in enumerate(cuts):
        if not len(edges):
            continue
        g = np.cumsum(np.bincount(bins[:, f], gradient, len(edges) + 1))[:-1]
        h = np.cumsum(np.bincount(bins[:, f], hessian, len(edges) + 1))[:-1]
        left = np.clip(g / (h + smoothing), low, high)
        right = np.clip((g_all - g) / (h_all - h + smoothing), low, high)
        gain = g**2 / (h + smoothing) + (g_all - g) ** 2 / (h_all - h + smoothing) - g_all**2 / (h_all + smoothing)
        allowed = (h > 1) & (h_all - h > 1) & (trend[f] * (right - left) >= 0)
        at = int(np.argmax(np.where(allowed, gain, -1)))
        if allowed[at] and gain[at] > best[0]:
            best = (float(gain[at]), f, at, float(left[at]), float(right[at]))
    return best


def fit_trees(
    x: np.ndarray, y: np.ndarray, trend: list[int], trees: int = 60, depth: int = 4, rate: float = 0.2, smoothing: float = 1.0
) -> Trees:
    """Trees for labels ``y`` in {0, 1}.

    ``trend`` holds per feature 1 (the chance may only rise with it), -1 (only
    fall) or 0.  Within a tree, the values below a split on such a feature are
    bounded by the middle of its two sides, so no deeper split can turn the
    trend around.
    """
    inner = 2**depth - 1
    quantiles = np.linspace(0, 1, 65)[1:-1]
    cuts = [np.unique(np.quantile(column, quantiles)) for column in x.T] if len(x) else [np.zeros(0)] * len(trend)
    bins = np.stack([np.searchsorted(edges, column, "left") for edges, column in zip(cuts, x.T)], 1) if len(x) else x
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(x), base)
    features, limits, leaves = [], [], []
    for _ in range(trees if len(x) else 0):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = y - p, p * (1 - p)
        feature, cut, value = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(2 * inner + 1)
        bounds = {0: (-4.0, 4.0)}
        node = np.zeros(len(x), int)
        for i in range(inner):
            low, high = bounds[i]
            rows = np.flatnonzero(node == i)
            gain, f, at, left, right = _best_split(
                bins[rows], gradient[rows], hessian[rows], cuts, trend, low, high, smoothing
            )
            middle = (left + right) / 2
            bounds[2 * i + 1] = (low, high) if at < 0 or not trend[f] else (low, middle) if trend[f] > 0 else (middle, high)
            bounds[2 * i + 2] = (low, high) if at < 0 or not trend[f] else (middle, high) if trend[f] > 0 else (low, middle)
            if at < 0:  # no split: everything goes left and keeps the value
                value[2 * i + 1] = value[2 * i + 2] = value[i]
                node[rows] = 2 * i + 1
            else:
                feature[i], cut[i] = f, cuts[f][at]
                value[2 * i + 1], value[2 * i + 2] = left, right
                node[rows] = 2 * i + 1 + (bins[rows, f] > at)
        leaf = rate * value[inner:]
        total += leaf[node - inner]
        features.append(feature), limits.append(cut), leaves.append(leaf)
    shape = (len(features), inner)
    return Trees(
        depth, base, np.array(features, int).reshape(shape), np.array(limits, float).reshape(shape),
        np.array(leaves, float).reshape(len(features), inner + 1),
    )
