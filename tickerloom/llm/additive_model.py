"""A generalised additive model with pairwise interactions (Lou et al., 2013).

The log-odds are a sum of table lookups, one per feature and one per selected feature pair. The
tables are fitted by cyclic boosting: each term in turn takes a small Newton step, computed by a
shallow tree that splits only on that term's features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from tickerloom.llm.batches import sigmoid

# L2 regularisation added to each leaf's Hessian, which shrinks leaves with few samples.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for boosting cycles, learning rate, tree size, binning and interactions."""

    cycles: int = 100
    pair_cycles: int = 40
    learning_rate: float = 0.05
    leaves: int = 3
    bins: int = 128
    pair_bins: int = 16
    pairs: int = 8


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def flat(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
        """Create a zero-initialised term, given the bin edges of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bin_indices = [
            np.searchsorted(bin_edges, samples[:, feature])
            for feature, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus a sum of terms."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each sample."""
        logits = np.full(len(samples), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(samples))
        return sigmoid(logits)


def fit(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit one main effect per feature, then the interactions that best explain the residuals.

    If either class is absent, return an intercept-only model of the smoothed positive rate.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept)
    logits = np.full(len(samples), intercept)
    features = range(samples.shape[1])

    def boost(terms: list[Term], cycles: int) -> None:
        cells_by_term = [term.cells(samples) for term in terms]
        for _ in range(cycles):
            for term, cell_indices in zip(terms, cells_by_term):
                sums = _gradient_sums(term, cell_indices, labels, sigmoid(logits))
                tree = (
                    _fit_univariate_tree(sums, config.leaves)
                    if sums.ndim == 2
                    else _fit_interaction_tree(sums)
                )
                term.table[...] += config.learning_rate * tree
                logits[...] += config.learning_rate * tree.take(cell_indices)

    main_edges = [_bin_edges(column, config.bins) for column in samples.T]
    main_effects = [Term.flat((feature,), main_edges) for feature in features]
    boost(main_effects, config.cycles)

    def compute_gain(term: Term) -> float:
        sums = _gradient_sums(term, term.cells(samples), labels, sigmoid(logits))
        return (sums[0] * _fit_interaction_tree(sums)).sum()

    interaction_edges = [_bin_edges(column, config.pair_bins) for column in samples.T]
    candidates = [
        Term.flat(pair, interaction_edges) for pair in combinations(features, 2)
    ]
    interactions = sorted(candidates, key=compute_gain, reverse=True)[: config.pairs]
    boost(interactions, config.pair_cycles)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges midway between each quantile and the next larger distinct value."""
    unique_values = np.unique(values)
    quantiles = np.quantile(values, np.arange(num_bins) / num_bins, method="lower")
    lower_indices = np.unique(np.searchsorted(unique_values, quantiles))
    lower_indices = lower_indices[lower_indices + 1 < len(unique_values)]
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2


def _gradient_sums(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    """Sum the log-loss residuals (negative gradients) and Hessians per lookup table cell."""
    derivatives = labels - probabilities, probabilities * (1 - probabilities)
    sums = [
        np.bincount(cell_indices, derivative, term.table.size)
        for derivative in derivatives
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return twice the loss reduction of a Newton step, from a leaf's residual and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _split_gains(sums: np.ndarray) -> np.ndarray:
    """Return the combined gain of both leaves for a split after each bin of the last axis.

    The final entry corresponds to no split.
    """
    left_sums = sums.cumsum(axis=-1)
    return _leaf_gain(left_sums) + _leaf_gain(left_sums[..., -1:] - left_sums)


def _fit_univariate_tree(sums: np.ndarray, max_leaves: int) -> np.ndarray:
    """Grow a single-feature tree by greedy best-first splitting and return the update per bin."""
    edges = {0, sums.shape[1]}
    for _ in range(max_leaves - 1):
        gains_by_leaf = [
            _split_gains(sums[:, low:high]) for low, high in pairwise(sorted(edges))
        ]
        edges.add(
            int(np.concatenate([gains - gains[-1] for gains in gains_by_leaf]).argmax())
            + 1
        )
    residuals, hessians = np.add.reduceat(sums, sorted(edges)[:-1], axis=1)
    return np.repeat(residuals / (hessians + _L2_PENALTY), np.diff(sorted(edges)))


def _fit_interaction_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best depth-2 tree on a feature pair and return the update per cell.

    The root splits on one feature and each child splits on the other.
    """

    def fit_rows_first(histogram: np.ndarray) -> np.ndarray:
        left_sums = histogram.cumsum(axis=1)
        children = left_sums, left_sums[:, -1:] - left_sums
        best_split = int(
            sum(_split_gains(child).max(axis=-1) for child in children).argmax()
        )
        updates = [_fit_univariate_tree(child[:, best_split], 2) for child in children]
        return np.repeat(
            updates, [best_split + 1, histogram.shape[1] - best_split - 1], axis=0
        )

    trees = fit_rows_first(sums), fit_rows_first(sums.transpose(0, 2, 1)).T
    return max(trees, key=lambda tree: (sums[0] * tree).sum())
