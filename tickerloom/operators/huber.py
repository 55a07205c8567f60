"""Per-group linear regression with Huber loss, which is quadratic near zero and linear beyond."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickerloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_ITERATIONS = 200

# Outliers have zero curvature. A small epsilon keeps the Newton step defined with few inliers.
_OUTLIER_CURVATURE = 1e-8


def fit_huber_regressions(
    df: DataFrame,
    group: Sequence[str],
    x_col: str,
    y_col: str,
    threshold: float,
    max_iter: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a Huber regression per group, returning ``pairs``, ``alpha``, ``beta`` and ``loss``.

    Groups with a constant ``x_col`` are omitted. The fit is iterative, so each group runs in a
    single task: use it for series whose length is bounded by the calendar.
    ``converged`` is false if the loss was still decreasing after ``max_iter`` iterations.
    """

    def fit_group(table: pa.Table) -> pa.Table:
        xs = table[x_col].to_numpy()
        ys = table[y_col].to_numpy()
        fits = np.reshape(
            [_fit_line(xs, ys, threshold, max_iter)] if np.ptp(xs) else [], (-1, 4)
        )
        keys = {name: table[name].slice(0, len(fits)) for name in group}
        values = dict(zip(("alpha", "beta", "loss"), fits.T), converged=fits[:, 3] == 1)
        return pa.table({**keys, "pairs": np.full(len(fits), len(xs)), **values})

    fit_schema = StructType.fromDDL(
        "pairs bigint, alpha double, beta double, loss double, converged boolean"
    )
    schema = StructType([*df.select(*group).schema, *fit_schema])
    return (
        df.select(*group, x_col, y_col).groupBy(*group).applyInArrow(fit_group, schema)
    )


def _fit_line(
    x: np.ndarray, y: np.ndarray, threshold: float, max_iter: int
) -> tuple[float, float, float, bool]:
    """Fit by Newton's method with exact line search, which needs few iterations on Huber loss."""
    design = np.column_stack([np.ones(len(x)), (x - x.mean()) / x.std()])
    coefs = np.array([np.median(y), 0.0])
    loss = _mean_loss(y - design @ coefs, threshold)
    converged = False
    for _ in range(max_iter):
        residuals = y - design @ coefs
        weights = threshold / np.maximum(np.abs(residuals), threshold)
        curvature = np.where(weights == 1, 1.0, _OUTLIER_CURVATURE * weights)
        neg_gradient = design.T @ np.clip(residuals, -threshold, threshold)
        direction = np.linalg.lstsq(
            (design.T * curvature) @ design, neg_gradient, rcond=None
        )[0]
        new_coefs = coefs + direction * _exact_line_search(
            residuals, design @ direction, threshold
        )
        new_loss = _mean_loss(y - design @ new_coefs, threshold)
        if converged := not new_loss < loss:
            break
        coefs, loss = new_coefs, new_loss
    beta = coefs[1] / x.std()
    return coefs[0] - beta * x.mean(), beta, loss, converged


def _exact_line_search(
    residuals: np.ndarray, direction: np.ndarray, threshold: float
) -> float:
    """Return the step size that minimises the loss of ``residuals - step * direction``.

    The derivative is non-decreasing and piecewise linear, with a breakpoint wherever a residual
    crosses the threshold.
    """

    def derivative(step: float) -> float:
        return -direction @ np.clip(residuals - step * direction, -threshold, threshold)

    nonzero = direction != 0
    steps = [
        (residuals[nonzero] + bound) / direction[nonzero]
        for bound in (-threshold, threshold)
    ]
    breakpoints = np.unique(np.maximum(np.concatenate([[0.0], *steps]), 0))
    upper_idx = bisect_left(breakpoints, 0.0, hi=len(breakpoints) - 1, key=derivative)
    bracket = breakpoints[max(upper_idx - 1, 0) : upper_idx + 1]
    return np.interp(0.0, [derivative(step) for step in bracket], bracket)


def _mean_loss(residuals: np.ndarray, threshold: float) -> float:
    abs_residuals = np.abs(residuals)
    clipped = np.minimum(abs_residuals, threshold)
    return float(np.mean(clipped * (abs_residuals - clipped / 2)))
