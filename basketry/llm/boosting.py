"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. A split needs a log-likelihood gain above `min_gain` and `min_leaf_rows` rows in each child."""

    n_trees: int = 60
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_gain: float = 2.0
    min_leaf_rows: int = 3


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one tree per array row.

    Node n has children 2n + 1 and 2n + 2, and leaves are numbered after the internal nodes. A sample goes right
    if its feature value exceeds the threshold. Nodes without a split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorized over samples and trees, one level per step."""
        n_trees, n_nodes = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.prior + self.leaves[trees, nodes - n_nodes].sum(axis=1))


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edge of each quantile bin, midway between adjacent observed values and padded with infinity."""
    distinct, counts = np.unique(values.astype(float), return_counts=True)
    quantile = np.cumsum(counts) * (n_bins - 1) // max(len(values), 1)
    is_bin_end = np.diff(quantile, prepend=0)[:-1] > 0
    edges = ((distinct[:-1] + distinct[1:]) / 2)[is_bin_end]
    return np.append(edges, np.full(n_bins - len(edges), np.inf))


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and highest left-child bin for each node of a level. Bin `n_bins - 1` means no split."""
    n_bins = params.n_bins
    flat_bins = binned + nodes * n_bins

    def cumulative_histograms(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(bins, weights, n_nodes * n_bins).reshape(n_nodes, n_bins)
            for bins in flat_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def leaf_score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + params.l2) / 2

    left = np.stack(
        [
            cumulative_histograms(gradients),
            cumulative_histograms(hessians),
            cumulative_histograms(None),
        ]
    )
    parent = left[..., -1:]
    right = parent - left
    gains = leaf_score(*left[:2]) + leaf_score(*right[:2]) - leaf_score(*parent[:2])
    gains = np.where(
        np.minimum(left[2], right[2]) >= params.min_leaf_rows, gains, -np.inf
    ).reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), n_bins)
    return features, np.where(
        gains.max(axis=1) > params.min_gain, split_bins, n_bins - 1
    )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> BoostedTrees:
    """Fit trees level by level to minimize logistic loss. With no training samples, the model always predicts 0.5."""
    edges = np.stack(
        [_compute_bin_edges(values, params.n_bins) for values in samples.T]
    )
    binned = np.stack(
        [
            np.searchsorted(upper, values)
            for upper, values in zip(edges, samples.T, strict=True)
        ]
    )
    n_leaves = 1 << params.depth
    sample_indices = np.arange(len(labels))
    model = BoostedTrees(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.n_trees, n_leaves - 1), np.intp),
        thresholds=np.zeros((params.n_trees, n_leaves - 1)),
        leaves=np.zeros((params.n_trees, n_leaves)),
    )
    margins = np.full(len(labels), model.prior)
    for tree in range(params.n_trees):
        predicted = _sigmoid(margins)
        gradients = predicted - labels
        hessians = predicted * (1 - predicted)
        nodes = np.zeros(len(labels), np.intp)
        for width in (1 << level for level in range(params.depth)):
            features, split_bins = _find_best_splits(
                binned, nodes, width, gradients, hessians, params
            )
            model.features[tree, width - 1 : 2 * width - 1] = features
            model.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], sample_indices] > split_bins[nodes]
            )
        newton_steps = np.bincount(nodes, gradients, n_leaves) / (
            np.bincount(nodes, hessians, n_leaves) + params.l2
        )
        model.leaves[tree] = -params.learning_rate * newton_steps
        margins += model.leaves[tree, nodes]
    return model
