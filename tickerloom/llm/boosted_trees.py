"""Gradient-boosted trees with isotonic calibration, for a feature matrix of bounded size."""

from dataclasses import dataclass
from typing import Self

import numpy as np

ROUNDS = 50
TREE_DEPTH = 3
LEARNING_RATE = 0.2
N_BINS = 48
L2_REGULARIZATION = 1.0
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order.

    Node ``n`` routes a row to ``2n + 1`` if its value exceeds the threshold, otherwise to ``2n``.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, matrix: np.ndarray, labels: np.ndarray, monotone_mask: np.ndarray
    ) -> Self:
        """Fit by Newton boosting on the log loss.

        Splits on features in ``monotone_mask`` must not score larger values lower.
        """
        edges = np.array([_compute_bin_edges(column) for column in matrix.T])
        bins = np.array(
            [np.searchsorted(cuts, column) for cuts, column in zip(edges, matrix.T)]
        )
        base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        shape = (ROUNDS, 1 << TREE_DEPTH)
        model = cls(base, np.zeros(shape, int), np.zeros(shape), np.zeros(shape))
        margins = np.full(len(labels), base)
        row_idx = np.arange(len(labels))
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            probs = _sigmoid(margins)
            gradients, hessians = labels - probs, probs * (1 - probs)
            nodes = np.zeros(len(labels), int)
            for width in 2 ** np.arange(TREE_DEPTH):
                sums = [
                    _histograms(bins, nodes, width, weights)
                    for weights in (gradients, hessians)
                ]
                feature, cut = _find_best_splits(*sums, monotone_mask)
                features[width : 2 * width] = feature
                thresholds[width : 2 * width] = edges[feature, cut]
                nodes = 2 * nodes + (bins[feature[nodes], row_idx] > cut[nodes])
            grad_sums, hess_sums = (
                np.bincount(nodes, weights, len(leaves))
                for weights in (gradients, hessians)
            )
            leaves[:] = LEARNING_RATE * grad_sums / (hess_sums + L2_REGULARIZATION)
            margins += leaves[nodes]
        return model

    def chances(self, matrix: np.ndarray) -> np.ndarray:
        """Return the uncalibrated positive-class probability for each row."""
        margins = np.full(len(matrix), self.base)
        row_idx = np.arange(len(matrix))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(matrix), int)
            for _ in range(TREE_DEPTH):
                nodes = 2 * nodes + (
                    matrix[row_idx, features[nodes]] > thresholds[nodes]
                )
            margins += leaves[nodes - len(leaves)]
        return _sigmoid(margins)


@dataclass(frozen=True)
class CalibratedTrees:
    """Boosted trees with an isotonic curve that maps their output to observed frequencies."""

    trees: BoostedTrees
    knots: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def fit(
        cls, matrix: np.ndarray, labels: np.ndarray, monotone_mask: np.ndarray
    ) -> Self:
        """Fit the trees and calibrate on out-of-fold predictions. Both classes must be present."""
        folds = np.argsort(np.argsort(labels, kind="stable")) % CALIBRATION_FOLDS
        oof_probs = np.zeros(len(labels))
        for holdout in (folds == fold for fold in range(CALIBRATION_FOLDS)):
            trees = BoostedTrees.fit(matrix[~holdout], labels[~holdout], monotone_mask)
            oof_probs[holdout] = trees.chances(matrix[holdout])
        return cls(
            BoostedTrees.fit(matrix, labels, monotone_mask),
            *fit_isotonic_curve(oof_probs, labels)
        )

    def chances(self, matrix: np.ndarray) -> np.ndarray:
        """Return the calibrated positive-class probability for each row."""
        return np.interp(self.trees.chances(matrix), self.knots, self.frequencies)


def fit_isotonic_curve(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators; return each pool's mean score and label, both increasing."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    pools = []
    for score, size, positives in zip(
        unique_scores, np.bincount(inverse), np.bincount(inverse, labels)
    ):
        pool = np.array([size, positives, score * size])
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool += pools.pop()
        pools.append(pool)
    sizes, positives, score_sums = np.array(pools).T
    return score_sums / sizes, positives / sizes


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints spread over the distinct values, since sparse features are mostly zero."""
    values = np.unique(column)
    midpoints = np.r_[(values[:-1] + values[1:]) / 2, np.inf]
    return midpoints[np.linspace(0, len(values) - 1, N_BINS).astype(int)]


def _histograms(
    bins: np.ndarray, nodes: np.ndarray, width: int, weights: np.ndarray
) -> np.ndarray:
    """Return cumulative histograms of ``weights`` with shape (nodes, features, bins)."""
    sums = [
        np.bincount(nodes * N_BINS + column, weights, width * N_BINS) for column in bins
    ]
    return np.reshape(sums, (len(bins), width, N_BINS)).swapaxes(0, 1).cumsum(axis=2)


def _find_best_splits(
    cum_gradients: np.ndarray, cum_hessians: np.ndarray, monotone_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and bin. The last bin (no split) is always allowed."""
    right_gradients = cum_gradients[..., -1:] - cum_gradients
    left_values = cum_gradients / (cum_hessians + L2_REGULARIZATION)
    right_values = right_gradients / (
        cum_hessians[..., -1:] - cum_hessians + L2_REGULARIZATION
    )
    gains = cum_gradients * left_values + right_gradients * right_values
    gains[
        monotone_mask[:, None]
        & (right_values < left_values)
        & (np.arange(N_BINS) < N_BINS - 1)
    ] = -np.inf
    return np.divmod(gains.reshape(len(gains), -1).argmax(axis=1), N_BINS)
