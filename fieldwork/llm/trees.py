"""Boosted decision trees over a few numeric features, kept as flat numpy arrays.

Training works on a bounded table of labelled rows; scoring walks all rows of a
batch through one tree level at a time, with no loop over rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Trees:
    """Node arrays of all trees. A leaf points to itself, so every row may take ``depth`` steps."""

    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``features``."""
        rows = np.arange(len(features))
        margin = np.full(len(features), self.base)
        for root in self.roots:
            node = np.full(len(features), root)
            for _ in range(self.depth):
                low = features[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.below[node], self.above[node])
            margin += self.value[node]
        return 1.0 / (1.0 + np.exp(-margin))


def fit_trees(features: np.ndarray, labels: np.ndarray, directions: list[int], *, weights: np.ndarray | None = None,
              trees: int = 60, depth: int = 3, rate: float = 0.2, least: float = 5.0) -> Trees:
    """Fit boosted trees to 0/1 ``labels`` by Newton steps on the logistic loss.

    ``directions`` has one entry per feature: 1 if the probability may only rise
    with it, -1 if it may only fall, 0 if it is free. A split that would break a
    direction is not taken, and the two sides of a constrained split are kept on
    their side of its midpoint further down. ``least`` is the smallest weight of
    rows in a leaf. Without both classes the model is a constant.
    """
    weights = np.ones(len(labels)) if weights is None else np.asarray(weights, dtype=float)
    nodes: list[list[float]] = []
    if len(labels) == 0 or labels.min() == labels.max():
        base = 0.0 if len(labels) == 0 else float(np.where(labels[0] == 1, 6.0, -6.0))
        return _packed([[0, np.inf, 0, 0, 0.0]], [0], 0, base)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
    codes = np.stack([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, features.T, strict=True)])
    share = float(np.average(labels, weights=weights))
    base = float(np.log(share / (1 - share)))
    margin, roots = np.full(len(labels), base), []

    def grow(rows: np.ndarray, left: int, low: float, high: float) -> int:
        """Add the subtree over ``rows``, with leaf values between ``low`` and ``high``; return its index."""
        def best_value(gradient, curvature):
            return np.clip(-gradient / (curvature + LEAF_PENALTY), low, high)

        def loss(gradient, curvature, value):
            return gradient * value + 0.5 * (curvature + LEAF_PENALTY) * value * value

        total_g, total_h = slope[rows].sum(), bend[rows].sum()
        value = float(best_value(total_g, total_h))
        best = (1e-6, -1, 0, 0.0)
        for k, cut in enumerate(cuts if left else []):
            sums = [np.cumsum(np.bincount(codes[k, rows], weights=x[rows], minlength=len(cut) + 1))[:-1]
                    for x in (slope, bend, weights)]
            first, second = best_value(*sums[:2]), best_value(total_g - sums[0], total_h - sums[1])
            gain = loss(total_g, total_h, value) - loss(*sums[:2], first) - loss(
                total_g - sums[0], total_h - sums[1], second)
            allowed = (sums[2] >= least) & (weights[rows].sum() - sums[2] >= least)
            allowed &= (second - first) * directions[k] >= 0
            if allowed.any():
                at = int(np.argmax(np.where(allowed, gain, -np.inf)))
                if gain[at] > best[0]:
                    best = (gain[at], k, at, float(first[at] + second[at]) / 2)
        index = len(nodes)
        nodes.append([0, np.inf, index, index, value * rate])
        margin[rows] += value * rate if best[1] < 0 else 0.0
        if best[1] >= 0:
            _, k, at, middle = best
            low_side = codes[k, rows] <= at
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            below, above = bounds.get(directions[k], ((low, high), (low, high)))
            nodes[index] = [k, cuts[k][at], grow(rows[low_side], left - 1, *below),
                            grow(rows[~low_side], left - 1, *above), 0.0]
        return index

    for _ in range(trees):
        chance = 1.0 / (1.0 + np.exp(-margin))
        slope, bend = weights * (chance - labels), weights * chance * (1 - chance)
        roots.append(grow(np.arange(len(labels)), depth, -np.inf, np.inf))
    return _packed(nodes, roots, depth, base)


def _packed(nodes: list[list[float]], roots: list[int], depth: int, base: float) -> Trees:
    table = np.array(nodes, dtype=float)
    feature, below, above = (table[:, k].astype(np.int64) for k in (0, 2, 3))
    return Trees(feature, table[:, 1], below, above, table[:, 4], np.array(roots), depth, base)
