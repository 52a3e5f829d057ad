"""Gradient-boosted trees with logistic loss, and isotonic calibration, for samples that fit in memory.

The trees are oblivious: all nodes at a level share the same split, so scoring takes a few vectorized comparisons.
"""

import math
from dataclasses import dataclass

import numpy as np

_BINS = 32


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(0.5 * margins))


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble with one row of ``columns`` and ``thresholds`` per tree. Split outcome bits index ``leaves``."""

    prior: float
    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        bit_weights = 1 << np.arange(self.columns.shape[1])[::-1]
        leaf_indices = (features[:, self.columns] > self.thresholds) @ bit_weights
        return self.prior + self.leaves[np.arange(len(self.leaves)), leaf_indices].sum(
            axis=1
        )


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 3,
    learning_rate: float = 0.15,
    l2_reg: float = 3.0,
    feature_fraction: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on quantile-binned features.

    Each split is chosen from a seeded random ``feature_fraction`` of the features, so that the trees do not all depend
    on one of several features that happen to perform equally well on the sample.
    """
    n_rows, n_features = features.shape
    prior = float(np.log((labels.sum() + 0.5) / (n_rows - labels.sum() + 0.5)))
    model = BoostedTrees(
        prior,
        np.zeros((n_trees, depth), int),
        np.zeros((n_trees, depth)),
        np.zeros((n_trees, 1 << depth)),
    )
    if n_rows == 0:
        return model
    edges = np.array([_bin_edges(values) for values in features.T])
    binned = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, features.T, strict=True)
        ]
    )

    margins = np.full(n_rows, prior)
    rng = np.random.default_rng(0)
    for tree in range(n_trees):
        predicted = sigmoid(margins)
        residual, hessian = labels - predicted, predicted * (1 - predicted)
        node = np.zeros(n_rows, int)
        for level in range(depth):
            candidates = rng.choice(
                n_features, math.ceil(feature_fraction * n_features), replace=False
            )
            best_index, split_bin = _best_split(
                node * _BINS + binned[candidates], 1 << level, residual, hessian, l2_reg
            )
            column = candidates[best_index]
            model.columns[tree, level], model.thresholds[tree, level] = (
                column,
                edges[column, split_bin],
            )
            node = 2 * node + (binned[column] > split_bin)
        residual_sum, hessian_sum = (
            np.bincount(node, values, 1 << depth) for values in (residual, hessian)
        )
        model.leaves[tree] = learning_rate * residual_sum / (hessian_sum + l2_reg)
        margins += model.leaves[tree, node]
    return model


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
    """Fit a least-squares isotonic regression by pooling adjacent violators. Empty input maps every margin to 0."""
    if len(margins) == 0:
        return IsotonicCalibrator(np.zeros(1), np.zeros(1))
    unique_margins, codes = np.unique(margins, return_inverse=True)
    pools: list[tuple[float, float, float, float]] = []
    for upper, positives, n_rows in zip(
        unique_margins, np.bincount(codes, labels), np.bincount(codes), strict=True
    ):
        lower = upper
        while pools and pools[-1][2] * n_rows >= positives * pools[-1][3]:
            lower, _, prev_positives, prev_n_rows = pools.pop()
            positives = positives + prev_positives
            n_rows = n_rows + prev_n_rows
        pools.append((lower, upper, positives, n_rows))
    pool_stats = np.array(pools)
    return IsotonicCalibrator(
        pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
    )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges midway between adjacent values, at quantiles that exclude the minimum, which is often 0."""
    distinct = np.unique(values)
    upper_values = distinct[1:]
    if len(upper_values) >= _BINS:
        upper_values = np.unique(
            np.quantile(
                values[values > distinct[0]],
                np.arange(_BINS - 1) / _BINS,
                method="lower",
            )
        )
    edges = (upper_values + distinct[np.searchsorted(distinct, upper_values) - 1]) / 2
    return np.concatenate([edges, np.full(_BINS - len(edges), np.inf)])


def _best_split(
    node_bins: np.ndarray,
    n_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
    l2_reg: float,
) -> tuple[int, int]:
    """Return the column and bin of the split with the highest total gain across all nodes of a level."""

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(feature_bins, values, n_nodes * _BINS)
                for feature_bins in node_bins
            ]
        )
        return histograms.reshape(len(node_bins), n_nodes, _BINS).cumsum(axis=2)

    residual_sum = build_cumulative_histograms(residual)
    hessian_sum = build_cumulative_histograms(hessian)
    gain = residual_sum**2 / (hessian_sum + l2_reg) + (
        residual_sum[..., -1:] - residual_sum
    ) ** 2 / (hessian_sum[..., -1:] - hessian_sum + l2_reg)
    return divmod(int(gain.sum(axis=1).round(9).argmax()), _BINS)
