"""Histogram-based gradient-boosted trees for binary classification, flattened into arrays.

Every tree is complete, so node ``i`` has the children ``2i + 1`` and ``2i + 2``. Inference is vectorised over all
rows and trees, one level per step.
"""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 64


@dataclass(frozen=True)
class Forest:
    """A fitted tree ensemble. Rows go right when a node's ``feature`` exceeds its ``threshold``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        num_trees, num_internal_nodes = self.feature.shape
        tree = np.arange(num_trees)
        row = np.arange(len(features))[:, None]
        node = np.zeros((len(features), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (features[row, self.feature[tree, node]] > self.threshold[tree, node])
            )
        return _sigmoid(
            self.prior + self.leaves[tree, node - num_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for Newton boosting on the logistic loss, with ``l2`` regularisation of the leaf values."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.1
    l2: float = 2.0
    min_leaf_rows: int = 3
    min_gain: float = 1.0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit an ensemble to 0/1 labels. With an empty training set, every predicted probability is 0.5."""
        feature = np.zeros((self.trees, 2**self.depth - 1), np.int64)
        threshold = np.full(feature.shape, np.inf)
        leaves = np.zeros((self.trees, 2**self.depth))
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        edges = np.stack([_compute_bin_edges(column) for column in features.T])
        bins = np.stack(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, features.T)
            ]
        )
        margins = np.full(len(labels), prior)
        row_indices = np.arange(len(labels))
        for tree in range(self.trees):
            predicted = _sigmoid(margins)
            gradient, hessian = predicted - labels, predicted * (1 - predicted)
            node = np.zeros(len(labels), np.int64)
            for num_nodes in 2 ** np.arange(self.depth):
                split_features, split_bins = self._best_splits(
                    bins, node, num_nodes, gradient, hessian
                )
                level = slice(num_nodes - 1, 2 * num_nodes - 1)
                feature[tree, level], threshold[tree, level] = (
                    split_features,
                    edges[split_features, split_bins],
                )
                node = 2 * node + (
                    bins[split_features[node], row_indices] > split_bins[node]
                )
            grad_sum, hess_sum = (
                np.bincount(node, values, 2**self.depth)
                for values in (gradient, hessian)
            )
            leaves[tree] = -self.learning_rate * grad_sum / (hess_sum + self.l2)
            margins += leaves[tree, node]
        return Forest(feature, threshold, leaves, prior)

    def _best_splits(
        self,
        bins: np.ndarray,
        node: np.ndarray,
        num_nodes: int,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's split feature and last left-hand bin. All rows go left if no gain exceeds ``min_gain``."""
        histograms = np.empty((3, num_nodes, len(bins), NUM_BINS))
        for index, column in enumerate(bins):
            node_bin = node * NUM_BINS + column
            for histogram, weights in zip(histograms, (gradient, hessian, None)):
                histogram[:, index] = np.bincount(
                    node_bin, weights, num_nodes * NUM_BINS
                ).reshape(num_nodes, NUM_BINS)
        left = histograms.cumsum(axis=3)
        total = left[..., -1:]
        left_score, right_score, parent_score = (
            x[0] ** 2 / (x[1] + self.l2) for x in (left, total - left, total)
        )
        is_valid_split = np.minimum(left[2], total[2] - left[2]) >= self.min_leaf_rows
        gains = np.where(
            is_valid_split, left_score + right_score - parent_score, 0
        ).reshape(num_nodes, -1)
        return np.divmod(
            np.where(
                gains.max(axis=1) > self.min_gain, gains.argmax(axis=1), NUM_BINS - 1
            ),
            NUM_BINS,
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, using midpoint interpolation. The last edge is infinite."""
    edges = np.full(NUM_BINS, np.inf)
    if len(values):
        edges[:-1] = np.quantile(
            values, np.arange(1, NUM_BINS) / NUM_BINS, method="midpoint"
        )
    return edges


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
