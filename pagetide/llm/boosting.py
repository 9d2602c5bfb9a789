"""Small gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class Trees:
    """Complete binary trees side by side: node n of a tree has the children 2n+1 and 2n+2.

    A row goes right where its feature exceeds the threshold; the last level holds the values.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probabilities for the rows of ``x``, one vectorised step per tree level."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        depth = (self.feature.shape[1] + 1).bit_length() - 1
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, signs: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.2, ridge: float = 2.0) -> Trees:
    """Boost ``rounds`` trees on the logistic loss.

    ``signs`` holds 1, -1 or 0 per feature: the score never falls, never rises,
    or may do either as that feature grows.  A split that breaks its sign is not
    taken, and the midpoint between its two values bounds what lies below them.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    bins = np.column_stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)])
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    inner, total = 2**depth - 1, np.full(len(y), base)
    features, thresholds, values = (np.zeros((rounds, n), t) for n, t in ((inner, np.int64), (inner, float), (inner + 1, float)))
    thresholds[:] = np.inf
    for tree in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        limits = {0: (-np.inf, np.inf)}
        for n in range(inner):
            here = np.flatnonzero(node == n)
            low, high = limits[n]
            best = _split(bins[here], slope[here], curve[here], signs, cuts, ridge, low, high)
            middle = high
            if best:
                f, cut, left, right = best
                features[tree, n], thresholds[tree, n] = f, cuts[f][cut]
                node[here] = 2 * n + 1 + (bins[here, f] > cut)
                middle = (left + right) / 2
                rising = signs[f]
            else:
                node[here] = 2 * n + 1
                rising = 0
            limits[2 * n + 1] = (low, middle) if rising > 0 else (middle, high) if rising < 0 else (low, high)
            limits[2 * n + 2] = (middle, high) if rising > 0 else (low, middle) if rising < 0 else (low, high)
        leaf = node - inner
        up, down = (np.bincount(leaf, v, inner + 1) for v in (slope, curve))
        bounds = np.array([limits[inner + k] for k in range(inner + 1)])
        values[tree] = rate * np.clip(up / (down + ridge), bounds[:, 0], bounds[:, 1])
        total += values[tree][leaf]
    return Trees(features, thresholds, values, base)


def _split(bins, slope, curve, signs, cuts, ridge, low, high) -> tuple[int, int, float, float] | None:
    """The best allowed split of some rows: (feature, last bin that goes left, left value, right value)."""
    best, gain = None, 1e-6
    up, down = slope.sum(), curve.sum()
    whole = up**2 / (down + ridge)
    for f, cut in enumerate(cuts):
        if not len(cut):
            continue
        left_up = np.cumsum(np.bincount(bins[:, f], slope, len(cut) + 1))[:-1]
        left_down = np.cumsum(np.bincount(bins[:, f], curve, len(cut) + 1))[:-1]
        left = np.clip(left_up / (left_down + ridge), low, high)
        right = np.clip((up - left_up) / (down - left_down + ridge), low, high)
        gains = left_up**2 / (left_down + ridge) + (up - left_up) ** 2 / (down - left_down + ridge) - whole
        gains[(right - left) * signs[f] < 0] = -np.inf
        k = int(np.argmax(gains))
        if gains[k] > gain:
            best, gain = (f, k, float(left[k]), float(right[k])), gains[k]
    return best
