"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingSpec:
    """Boosting hyperparameters. Each tree uses a seeded random `feature_share` of the features."""

    trees: int = 100
    depth: int = 4
    bins: int = 255
    learning_rate: float = 0.25
    l2: float = 1.0
    feature_share: float = 0.4
    seed: int = 42


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per array row, where node i has children 2i + 1 and 2i + 2.

    A node that does not split has an infinite threshold, which sends every sample to the left.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    training_rows: int

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of label 1, vectorised over samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return _sigmoid(
            self.prior
            + self.leaves[tree_ids, node_ids - num_internal_nodes].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, spec: BoostingSpec = BoostingSpec()
) -> BoostedTrees:
    """Fit trees by Newton steps on log loss. Labels are in [0, 1]; with no data, predict 0.5."""
    rng = np.random.default_rng(spec.seed)
    bin_edges = np.array(
        [_compute_bin_edges(column, spec.bins) for column in samples.T]
    )
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    margins = np.full(len(labels), prior)
    trees = []
    for _ in range(spec.trees):
        probs = _sigmoid(margins)
        gradients = probs - labels
        hessians = probs * (1 - probs)
        feature_subset = rng.permutation(len(bin_edges))[
            : max(1, round(spec.feature_share * len(bin_edges)))
        ]
        split_features, split_bins, leaf_ids = _grow_tree(
            binned[feature_subset], gradients, hessians, spec
        )
        grad_sums = np.bincount(leaf_ids, gradients, 2**spec.depth)
        hess_sums = np.bincount(leaf_ids, hessians, 2**spec.depth)
        leaf_values = -spec.learning_rate * grad_sums / (hess_sums + spec.l2)
        margins += leaf_values[leaf_ids]
        trees.append(
            (
                feature_subset[split_features],
                bin_edges[feature_subset[split_features], split_bins],
                leaf_values,
            )
        )
    return BoostedTrees(prior, *map(np.array, zip(*trees)), len(labels))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper quantile bin edges, midway between observed values. The last is infinite."""
    edges = np.full(num_bins, np.inf)
    distinct, counts = np.unique(values, return_counts=True)
    bin_ids = (np.cumsum(counts) - counts / 2) * num_bins // max(len(values), 1)
    bin_ends = np.flatnonzero(np.diff(bin_ids))
    edges[: len(bin_ends)] = (distinct[bin_ends] + distinct[bin_ends + 1]) / 2
    return edges


def _grow_tree(
    binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, spec: BoostingSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level.

    Return each node's split feature and highest left-child bin, and each sample's leaf index.
    """
    node_ids = np.zeros(len(gradients), np.intp)
    split_features, split_bins = [], []
    for level in range(spec.depth):
        hist_indices = node_ids * spec.bins + binned
        cum_grad, cum_hess = (
            _build_cumulative_histograms(hist_indices, x, 2**level, spec.bins)
            for x in (gradients, hessians)
        )
        scores = cum_grad**2 / (cum_hess + spec.l2)
        scores += (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + spec.l2
        )
        gains = (scores - scores[..., -1:]).reshape(2**level, -1)
        best_features, best_bins = np.divmod(gains.argmax(axis=1), spec.bins)
        best_bins[gains.max(axis=1) <= 1e-9] = spec.bins - 1
        goes_right = (
            binned[best_features[node_ids], np.arange(len(gradients))]
            > best_bins[node_ids]
        )
        node_ids = 2 * node_ids + goes_right
        split_features.append(best_features)
        split_bins.append(best_bins)
    return np.concatenate(split_features), np.concatenate(split_bins), node_ids


def _build_cumulative_histograms(
    hist_indices: np.ndarray, values: np.ndarray, num_nodes: int, num_bins: int
) -> np.ndarray:
    """Return cumulative histograms of `values`, indexed by (node, feature, bin)."""
    histograms = [
        np.bincount(indices, values, num_nodes * num_bins).reshape(num_nodes, num_bins)
        for indices in hist_indices
    ]
    return np.stack(histograms, axis=1).cumsum(axis=2)
