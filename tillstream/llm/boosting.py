"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Keeps the log-odds finite when all examples have the same label.
MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 160
    depth: int = 3
    bins: int = 64
    learning_rate: float = 0.2
    #: The L2 penalty on leaf values.
    shrinkage: float = 1.0
    #: The fraction of features sampled per tree, so that no single feature dominates the model.
    feature_share: float = 0.3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array; node ``i`` has children ``2i+1, 2i+2``.

    A sample goes right if its feature exceeds the threshold, which is infinite at unsplit nodes.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 per sample, traversing all trees level by level."""
        num_trees, num_internal = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - num_internal].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit trees to 0/1 labels by Newton steps on the logistic loss. Empty input predicts 1."""
    prior = np.clip(
        labels.mean() if len(labels) else 1, MIN_PROBABILITY, 1 - MIN_PROBABILITY
    )
    num_internal = 2**params.depth - 1
    num_features = samples.shape[1]
    model = BoostedTrees(
        base=float(np.log(prior / (1 - prior))),
        features=np.zeros((params.trees, num_internal), np.int64),
        thresholds=np.full((params.trees, num_internal), np.inf),
        leaves=np.zeros((params.trees, num_internal + 1)),
    )
    if len(np.unique(labels)) < 2:
        return model
    edges = np.array([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    log_odds = np.full(len(samples), model.base)
    rng = np.random.default_rng(0)
    for tree in range(params.trees):
        predicted = sigmoid(log_odds)
        grad_hess = np.array([labels - predicted, predicted * (1 - predicted)])
        feature_subset = rng.permutation(num_features)[
            : max(1, round(params.feature_share * num_features))
        ]
        split_features, split_bins, leaf_ids = _grow_tree(
            binned[feature_subset], grad_hess, params
        )
        gradient, hessian = (
            np.bincount(leaf_ids, weights, num_internal + 1) for weights in grad_hess
        )
        model.features[tree] = feature_subset[split_features]
        model.thresholds[tree] = edges[feature_subset[split_features], split_bins]
        model.leaves[tree] = (
            params.learning_rate * gradient / (hessian + params.shrinkage)
        )
        log_odds += model.leaves[tree, leaf_ids]
    return model


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute upper bin edges at midpoints between distinct values, padded with infinity.

    Most edges are quantiles. A quarter lie in the widest gaps, where classes tend to separate.
    """
    distinct = np.unique(values)
    num_quantile_bins = num_bins - num_bins // 4
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_quantile_bins) / num_quantile_bins, method="lower"
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[
        : num_bins - num_quantile_bins
    ]
    edges = midpoints[np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)]
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray, grad_hess: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each internal node's split feature and last left bin, and each sample's leaf index."""
    split_features, split_bins = [], []
    sample_indices = np.arange(binned.shape[1])
    node_ids = np.zeros_like(sample_indices)
    for level in range(params.depth):
        hist_indices, hist_size = node_ids * params.bins + binned, params.bins << level
        histograms = np.array(
            [
                [np.bincount(idx, weights, hist_size) for idx in hist_indices]
                for weights in grad_hess
            ]
        )
        left_sums = histograms.reshape(2, len(binned), -1, params.bins).cumsum(axis=3)
        child_sums = (left_sums, left_sums[..., -1:] - left_sums)
        scores = sum(
            gradient**2 / (hessian + params.shrinkage)
            for gradient, hessian in child_sums
        )
        best_split = scores.transpose(1, 0, 2).reshape(2**level, -1).argmax(axis=1)
        feature, split_bin = np.divmod(best_split, params.bins)
        goes_right = binned[feature[node_ids], sample_indices] > split_bin[node_ids]
        node_ids = 2 * node_ids + goes_right
        split_features.append(feature)
        split_bins.append(split_bin)
    return np.concatenate(split_features), np.concatenate(split_bins), node_ids
