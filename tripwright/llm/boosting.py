"""Gradient-boosted trees with monotonic constraints, stored as flat arrays of nodes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tripwright.llm.training import sigmoid

_NUM_BINS = 64
_L2_REGULARISATION = 1.0
_MIN_LEAF_WEIGHT = 0.5


@dataclass(frozen=True)
class Forest:
    """A flattened tree ensemble. Rows go to ``child``, or to ``child + 1`` if above ``threshold``.

    A leaf is its own child and has an infinite threshold, so traversal is branchless and
    vectorised: every row takes ``depth`` steps in all trees at once.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return each row's predicted probability of label 1."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.child[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.base + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit trees to the logistic loss by Newton boosting on binned features.

    ``constraints`` holds each feature's monotonic constraint: the score is non-decreasing for 1,
    non-increasing for -1 and unconstrained for 0. A split on a constrained feature must order its
    child values accordingly, and their midpoint then bounds all descendant leaves. An empty
    training set gives a constant score of 0.5.
    """
    quantiles = np.arange(1, _NUM_BINS) / _NUM_BINS
    edges = np.zeros((features.shape[1], _NUM_BINS - 1), features.dtype)
    if len(features):
        edges[:] = np.quantile(features, quantiles, axis=0).T
    bins = np.column_stack(
        [np.searchsorted(e, column) for e, column in zip(edges, features.T)]
    )
    base_margin = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    margins = np.full(len(labels), base_margin)
    nodes: list[tuple[int, float, int, float] | None] = []
    roots = []
    for _ in range(trees):
        probs = sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        roots.append(len(nodes))
        nodes.append(None)
        stack = [(roots[-1], np.arange(len(labels)), -np.inf, np.inf, max_depth)]
        while stack:
            node, rows, low, high, remaining_depth = stack.pop()
            split = remaining_depth and _find_best_split(
                bins[rows], residuals[rows], hessians[rows], constraints, low, high
            )
            if not split:
                leaf_value = (
                    learning_rate
                    * _compute_leaf_value(
                        residuals[rows].sum(), hessians[rows].sum(), low, high
                    )[0]
                )
                nodes[node] = (0, np.inf, node, leaf_value)
                margins[rows] += leaf_value
                continue
            feature, split_bin, midpoint = split
            nodes[node] = (feature, edges[feature, split_bin], len(nodes), 0.0)
            bounds = {0: [(low, high)] * 2, 1: [(low, midpoint), (midpoint, high)]}
            bounds[-1] = bounds[1][::-1]
            is_right = bins[rows, feature] > split_bin
            for mask, (child_low, child_high) in zip(
                (~is_right, is_right), bounds[constraints[feature]]
            ):
                stack.append(
                    (len(nodes), rows[mask], child_low, child_high, remaining_depth - 1)
                )
                nodes.append(None)
    return Forest(*map(np.array, zip(*nodes)), np.array(roots), max_depth, base_margin)


def _compute_leaf_value(residual_sum, hessian_sum, low: float, high: float):
    """Return the optimal leaf value clipped to ``[low, high]``, and its loss reduction (gain)."""
    value = np.clip(residual_sum / (hessian_sum + _L2_REGULARISATION), low, high)
    return value, value * residual_sum - 0.5 * value**2 * (
        hessian_sum + _L2_REGULARISATION
    )


def _find_best_split(
    bins, residuals, hessians, constraints, low, high
) -> tuple[int, int, float] | None:
    """Return the best valid split's feature, last left bin and midpoint, or None if no gain."""
    num_features = bins.shape[1]
    flat_bins = (bins + _NUM_BINS * np.arange(num_features)).ravel()
    left_residual, left_hessian = (
        np.bincount(
            flat_bins, np.repeat(values, num_features), num_features * _NUM_BINS
        )
        .reshape(num_features, -1)
        .cumsum(1)
        for values in (residuals, hessians)
    )
    right_hessian = hessians.sum() - left_hessian
    left, left_gain = _compute_leaf_value(left_residual, left_hessian, low, high)
    right, right_gain = _compute_leaf_value(
        residuals.sum() - left_residual, right_hessian, low, high
    )
    gain = (
        left_gain
        + right_gain
        - _compute_leaf_value(residuals.sum(), hessians.sum(), low, high)[1]
    )
    gain[np.minimum(left_hessian, right_hessian) < _MIN_LEAF_WEIGHT] = 0
    gain[constraints[:, None] * (right - left) < 0] = 0
    best = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (int(best[0]), int(best[1]), (left + right)[best] / 2)
        if gain[best] > 1e-6
        else None
    )
