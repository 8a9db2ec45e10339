"""Gradient-boosted trees with logistic loss, stored as arrays so that tasks can run inference as they read pages."""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 32
_LEARNING_RATE = 0.3
_L2 = 2.0


class BoostedTrees(NamedTuple):
    """Complete binary trees in heap order: node ``i`` branches to ``2i + 2`` above its threshold, else ``2i + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample. ``inputs`` has shape (num_features, num_samples)."""
        num_samples = inputs.shape[1]
        values = inputs.ravel()
        sample_indices = np.arange(num_samples)
        total = np.zeros(num_samples)
        for features, thresholds, leaves in zip(*self, strict=True):
            node = np.zeros(num_samples, np.intp)
            offsets = features * num_samples
            for _ in range(len(features).bit_length()):
                node = (
                    2 * node
                    + 1
                    + (values[offsets[node] + sample_indices] > thresholds[node])
                )
            total += leaves[node - len(features)]
        return total


def fit_trees(
    inputs: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 80,
    depth: int = 5,
    seed: int = 0,
) -> BoostedTrees:
    """Fit histogram-based trees, using gradient-based sampling with inverse probability weights for each tree."""
    rng = np.random.default_rng(seed)
    bin_edges = [_cuts(values) for values in inputs]
    bins = np.array(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, inputs, strict=True)
        ],
        np.uint8,
    )
    thresholds = np.array(
        [
            np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)
            for edges in bin_edges
        ]
    )
    log_odds, trees = np.zeros(len(labels)), []
    for _ in range(num_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        sampling_probs = np.abs(probs - labels).clip(0.02, 1)
        sampled = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
        gradients = (probs - labels) / sampling_probs
        hessians = probs * (1 - probs) / sampling_probs
        features, split_bins, leaves = _grow_tree(
            bins[:, sampled], gradients[sampled], hessians[sampled], depth
        )
        trees.append((features, thresholds[features, split_bins], leaves))
        log_odds += BoostedTrees(*([part] for part in trees[-1])).log_odds(inputs)
    return BoostedTrees(*map(np.array, zip(*trees, strict=True)))


def _cuts(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    if len(distinct) < _NUM_BINS:
        return distinct
    return np.unique(
        np.quantile(values, np.linspace(0, 1, _NUM_BINS)[:-1], method="lower")
    )


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level and return each internal node's feature and split bin, and each leaf's value."""
    node, sample_indices, splits = (
        np.zeros(len(gradients), np.intp),
        np.arange(len(gradients)),
        [],
    )
    for width in 2 ** np.arange(depth):
        node_bins = bins + node * _NUM_BINS
        hists = [
            [np.bincount(ids, weights, width * _NUM_BINS) for ids in node_bins]
            for weights in (gradients, hessians)
        ]
        left = np.reshape(hists, (2, len(bins), width, _NUM_BINS)).cumsum(axis=3)
        right = left[..., -1:] - left
        gains = left[0] ** 2 / (left[1] + _L2) + right[0] ** 2 / (right[1] + _L2)
        features, split_bins = np.divmod(
            gains.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1), _NUM_BINS
        )
        splits.append((features, split_bins))
        node = 2 * node + (bins[features[node], sample_indices] > split_bins[node])
    gradient_sums, hessian_sums = (
        np.bincount(node, weights, 2**depth) for weights in (gradients, hessians)
    )
    return *map(
        np.concatenate, zip(*splits, strict=True)
    ), -_LEARNING_RATE * gradient_sums / (hessian_sums + _L2)
