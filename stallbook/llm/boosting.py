"""Gradient-boosted trees with isotonic calibration, for a small number of dense features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES, DEPTH, BINS = 40, 3, 64
_LEARNING_RATE, _PENALTY = 0.25, 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of full binary trees, one per row. Node `i` has children `2i + 1`, `2i + 2`."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Minimize the logistic loss using Newton steps and histogram-based splits.

        Splits have a monotonic constraint: larger feature values must not get lower odds. This
        limits overfitting on small samples.
        """
        edges = np.stack([_bin_edges(column) for column in samples.T])
        bins = np.stack(
            [cuts.searchsorted(column) for cuts, column in zip(edges, samples.T)],
            axis=1,
        )
        prior = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
        shape = (TREES, 2**DEPTH)
        model = cls(prior, np.zeros(shape, np.intp), np.zeros(shape), np.zeros(shape))
        margins = np.full(len(labels), prior)
        rows = np.arange(len(labels))
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            probs = 1 / (1 + np.exp(-margins))
            residuals, hessians = labels - probs, probs * (1 - probs)
            node = np.zeros(len(labels), np.intp)
            for width in 2 ** np.arange(DEPTH):
                feature, split_bin = _find_best_splits(
                    bins, node, width, residuals, hessians
                )
                level = slice(width - 1, 2 * width - 1)
                features[level], thresholds[level] = feature, edges[feature, split_bin]
                node = 2 * node + (bins[rows, feature[node]] > split_bin[node])
            residual, hessian = (
                np.bincount(node, terms, len(leaves)) for terms in (residuals, hessians)
            )
            leaves[:] = _LEARNING_RATE * residual / (hessian + _PENALTY)
            margins += leaves[node]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        margins = np.full(len(samples), self.prior)
        rows = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(samples), np.intp)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (samples[rows, features[node]] > thresholds[node])
            margins += leaves[node + 1 - len(leaves)]
        return margins


@dataclass(frozen=True)
class CalibratedTrees:
    """One ensemble per fold, with an isotonic curve that maps their margins to probabilities."""

    ensembles: list[BoostedTrees]
    curve: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> CalibratedTrees:
        """Train one ensemble per fold and fit the calibration curve on out-of-fold margins."""
        ensembles, margins = [], np.zeros(len(labels))
        for held_out in (folds == fold for fold in np.unique(folds)):
            ensembles.append(BoostedTrees.fit(samples[~held_out], labels[~held_out]))
            margins[held_out] = ensembles[-1].margins(samples[held_out])
        return cls(ensembles, fit_isotonic_curve(margins, labels))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1, or 0 if there was no training data."""
        if not self.ensembles:
            return np.zeros(len(samples))
        margins = np.mean([trees.margins(samples) for trees in self.ensembles], axis=0)
        return np.interp(margins, *self.curve)


def fit_isotonic_curve(
    values: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators and return its breakpoints."""
    distinct, inverse, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for value, total, count in zip(distinct, np.bincount(inverse, labels), counts):
        pool_min = value
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            pool_min, _, prev_total, prev_count = pools.pop()
            total = total + prev_total
            count = count + prev_count
        pools.append((pool_min, value, total, count))
    pool_stats = np.array(pools).reshape(-1, 4)
    return pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return `BINS` upper bin edges, midway between distinct values. The last is infinite."""
    distinct = np.unique(column)
    midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, BINS).round().astype(np.intp)]


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and its last left-side bin for each node in a level."""
    n_features = bins.shape[1]
    flat_bins = (
        bins + (node[:, None] * n_features + np.arange(n_features)) * BINS
    ).ravel()

    def build_cumulative_histogram(terms: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            flat_bins, terms.repeat(n_features), width * n_features * BINS
        )
        return sums.reshape(width, n_features, BINS).cumsum(axis=2)

    left_resid = build_cumulative_histogram(residuals)
    left_hess = build_cumulative_histogram(hessians)
    right_resid = left_resid[..., -1:] - left_resid
    right_hess = left_hess[..., -1:] - left_hess
    left_value = left_resid / (left_hess + _PENALTY)
    right_value = right_resid / (right_hess + _PENALTY)
    is_allowed = (left_value <= right_value) | (np.arange(BINS) == BINS - 1)
    gains = np.where(
        is_allowed, left_resid * left_value + right_resid * right_value, -1
    )
    return np.divmod(gains.reshape(width, -1).argmax(axis=1), BINS)
