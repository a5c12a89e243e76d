"""A generalised additive model with pairwise interactions, fitted by cyclic boosting of shallow trees.

See "Accurate Intelligible Models with Pairwise Interactions" (Lou, Caruana, Gehrke and Hooker, 2013). Each tree
splits on one feature or feature pair, so its leaf values can be added directly to that term's lookup table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

Term = tuple[int, ...]

_L2_PENALTY = 1.0
_MAX_LEAVES = 3


@dataclass(frozen=True)
class AdditiveModel:
    """Models log-odds as ``intercept`` plus one table lookup per term. Each table has one bin axis per term feature."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Map an ``(n_samples, n_features)`` matrix to bin indices of shape ``(n_features, n_samples)``."""
        return np.stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T, strict=True)
            ]
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        bin_indices = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bin_indices[list(term)])]
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Combine quantile edges with equal-width edges (for sparse tails), each midway between two observed values."""
    unique_values = np.unique(values)
    if len(unique_values) < 2:
        return np.zeros(0)
    fractions = np.linspace(0, 1, num_bins // 2, endpoint=False)
    candidates = np.concatenate(
        [
            np.quantile(values, fractions),
            unique_values[0] + fractions * (unique_values[-1] - unique_values[0]),
        ]
    )
    upper_indices = np.unique(
        np.searchsorted(unique_values, candidates, "right").clip(
            1, len(unique_values) - 1
        )
    )
    return (unique_values[upper_indices - 1] + unique_values[upper_indices]) / 2


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Compute a leaf's loss reduction from its residual and Hessian sums, stacked along the first axis."""
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _fit_univariate_tree(sums: np.ndarray, leaves: int = _MAX_LEAVES) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    prefix_sums = np.concatenate([np.zeros((2, 1)), sums.cumsum(1)], axis=1)
    splits = [0, sums.shape[1]]
    for _ in range(min(leaves, sums.shape[1]) - 1):
        gains = np.full(prefix_sums.shape[1], -np.inf)
        for low, high in pairwise(splits):
            left = prefix_sums[:, low + 1 : high] - prefix_sums[:, [low]]
            parent = prefix_sums[:, [high]] - prefix_sums[:, [low]]
            gains[low + 1 : high] = (
                _leaf_gain(left) + _leaf_gain(parent - left) - _leaf_gain(parent)
            )
        splits = sorted([*splits, int(gains.argmax())])
    residuals, hessians = np.diff(prefix_sums[:, splits])
    return np.repeat(residuals / (hessians + _L2_PENALTY), np.diff(splits))


def _quadrant_gains(sums: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting a feature pair's histogram into four quadrants after each cell."""
    top_left = sums.cumsum(1).cumsum(2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return (
        _leaf_gain(top_left)
        + _leaf_gain(top - top_left)
        + _leaf_gain(left - top_left)
        + _leaf_gain(total - top - left + top_left)
    )


def _fit_pairwise_tree(sums: np.ndarray) -> np.ndarray:
    """Return per-cell leaf values of a tree that splits on the first feature, then on the second in each branch."""
    split = _quadrant_gains(sums).max(1).argmax() + 1
    values = np.empty(sums.shape[1:])
    values[:split], values[split:] = _fit_univariate_tree(
        sums[:, :split].sum(1), 2
    ), _fit_univariate_tree(sums[:, split:].sum(1), 2)
    return values


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    num_bins: int = 32,
    num_rounds: int = 60,
    pairs: int = 4,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit a main effect per feature, then the top ``pairs`` pairwise interactions ranked by gain on the residuals.

    Each boosting round applies one small update per term, so correlated features share the effect. With no samples
    the model predicts 0.5; with a single class it predicts a constant close to that label.
    """
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    model = AdditiveModel(
        [_compute_bin_edges(values, num_bins) for values in features.T], intercept, {}
    )
    bin_indices = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def build_histogram(term: Term) -> tuple[np.ndarray, np.ndarray]:
        shape = [len(model.edges[feature]) + 1 for feature in term]
        cell_indices = np.ravel_multi_index(bin_indices[list(term)], shape)
        probs = _sigmoid(log_odds)
        sums = [
            np.bincount(cell_indices, weights, np.prod(shape))
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return cell_indices, np.reshape(sums, (2, *shape)).astype(float)

    def boost(
        terms: list[Term], fit_tree: Callable[[np.ndarray], np.ndarray], rounds: int
    ) -> None:
        for term in terms * rounds:
            cell_indices, sums = build_histogram(term)
            update = learning_rate * fit_tree(sums)
            model.tables[term] = model.tables.get(term, 0) + update
            log_odds[:] += update.ravel()[cell_indices]

    nonconstant_features = [
        feature for feature, edges in enumerate(model.edges) if len(edges)
    ]
    boost(
        [(feature,) for feature in nonconstant_features],
        _fit_univariate_tree,
        num_rounds,
    )
    ranked_pairs = sorted(
        combinations(nonconstant_features, 2),
        key=lambda pair: -_quadrant_gains(build_histogram(pair)[1]).max(),
    )
    boost(ranked_pairs[:pairs], _fit_pairwise_tree, num_rounds // 2)
    return model
