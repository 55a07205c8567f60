"""Solver for the minimum-norm convex combination of a set of points."""

from __future__ import annotations

import numpy as np

from tickerloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MIN_GAIN = 1e-11
_RIDGE = 1e-13


def solve_min_norm_weights(points: np.ndarray) -> np.ndarray:
    """Return non-negative row weights that sum to 1 and minimise the norm of ``weights @ points``.

    Adding the sum-to-one constraint as an extra least-squares equation only rescales the optimal
    weights, so non-negative least squares finds them. Points are normalised first, so that a bad
    price in one cannot cause a loss of precision in the others.
    """
    norms = np.linalg.norm(points, axis=1)
    if not norms.all():
        return np.eye(1, len(points), norms.argmin())[0]
    augmented = np.column_stack([points, np.full(len(points), norms.min())])
    scales = np.linalg.norm(augmented, axis=1)
    augmented /= scales[:, None]
    weights = _solve_nnls(augmented @ augmented.T, augmented[:, -1]) / scales
    return weights / weights.sum()


def _solve_nnls(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve NNLS on the normal equations with the Lawson-Hanson active-set method."""
    gram, weights = gram + _RIDGE * np.eye(len(gram)), np.zeros(len(gram))
    while True:
        neg_gradient = np.where(weights > 0, 0, rhs - gram @ weights)
        if neg_gradient.max() <= _MIN_GAIN:
            return weights
        candidate = _add_to_active_set(neg_gradient.argmax(), weights, gram, rhs)
        if not rhs @ candidate > rhs @ weights:
            return weights
        weights = candidate


def _add_to_active_set(
    new_index: int, weights: np.ndarray, gram: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Add a point and step towards the unconstrained solution, dropping weights that reach zero."""
    weights, active = weights.copy(), np.append(np.flatnonzero(weights), new_index)
    while (
        solution := np.linalg.solve(gram[np.ix_(active, active)], rhs[active])
    ).min() < 0:
        negative = np.flatnonzero(solution < 0)
        step_sizes = weights[active[negative]] / (
            weights[active[negative]] - solution[negative]
        )
        weights[active] = np.maximum(
            weights[active] + step_sizes.min() * (solution - weights[active]), 0
        )
        weights[active[negative[step_sizes.argmin()]]] = 0
        active = np.delete(active, negative[step_sizes.argmin()])
    weights[active] = solution
    return weights
