"""Test per-stock regressions against NumPy and on rank-deficient inputs."""

from __future__ import annotations

import numpy as np
import pytest

from tests.frames import to_sorted_pandas, collect_sorted_rows
from tickerloom.models.per_stock import (
    REGRESSORS,
    fit_return_regressions,
    fit_robust_betas,
)
from tickerloom.operators.least_squares import fit_least_squares
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import checkpointed, create_literal_df


def assert_huber_optimal(pairs_df) -> set[str]:
    """Assert that each fit minimizes the Huber loss, and return the fitted tickers.

    The loss is convex and differentiable, so a zero gradient implies a global minimum.
    """
    by_ticker = to_sorted_pandas(pairs_df, "ticker").groupby("ticker")
    fits = fit_robust_betas(pairs_df).collect()
    for fit in fits:
        group = by_ticker.get_group(fit.ticker)
        residuals = group.stock_return - fit.alpha - fit.beta * group.index_return
        losses = np.where(
            residuals.abs() <= 0.02, residuals**2 / 2, 0.02 * (residuals.abs() - 0.01)
        )
        clipped_residuals = residuals.clip(-0.02, 0.02)
        assert (fit.pairs, fit.loss) == (
            len(group),
            pytest.approx(losses.mean(), rel=1e-9, abs=1e-18),
        )
        assert abs(clipped_residuals.mean()) < 1e-7
        assert (
            abs((clipped_residuals * group.index_return).mean())
            < 1e-7 * group.index_return.std()
        )
    return {fit.ticker for fit in fits}


def test_regressions_match_numpy(spark, medium_dir):
    labelled_df = checkpointed(
        MarketPlanBuilder.at(spark, medium_dir).labelled_examples()
    )
    expected = []
    for ticker, group in to_sorted_pandas(labelled_df, "ticker").groupby("ticker"):
        if len(group) >= 100:
            design = np.column_stack([np.ones(len(group)), group[list(REGRESSORS)]])
            coefficients, (rss,), *_ = np.linalg.lstsq(
                design, group.future_return_5d, rcond=None
            )
            r_squared = 1 - rss / (group.future_return_5d.var(ddof=0) * len(group))
            estimates = [
                pytest.approx(value, abs=1e-9) for value in (*coefficients, r_squared)
            ]
            expected.append((ticker, len(group), *estimates))
    assert collect_sorted_rows(fit_return_regressions(labelled_df)) == expected


def test_least_squares_handles_collinear_features_and_constant_target(spark):
    samples = np.random.default_rng(1).normal(0, 1, 50).tolist()
    rows = [("constant input", x, 0.1, x) for x in samples]
    rows += [("redundant input", x, 0.3 * x + 7, x * x) for x in samples]
    rows += [("constant outcome", x, x * x, 0.1) for x in samples]
    df = create_literal_df(spark, rows, "kind string, a double, b double, y double")
    zero = pytest.approx(0, abs=1e-12)
    assert collect_sorted_rows(fit_least_squares(df, ["kind"], ["a", "b"], "y")) == [
        ("constant input", 50, None, None, None, None),
        ("constant outcome", 50, pytest.approx(0.1), zero, zero, None),
        ("redundant input", 50, None, None, None, None),
    ]


@pytest.mark.parametrize("market", ["medium_dir", "awkward_dir"])
def test_robust_betas_minimize_huber_loss_for_eligible_tickers(spark, request, market):
    pairs_df = checkpointed(
        MarketPlanBuilder.at(spark, request.getfixturevalue(market)).paired_returns()
    )
    index_returns = to_sorted_pandas(pairs_df, "ticker").groupby("ticker").index_return
    is_eligible = (index_returns.size() >= 60) & (index_returns.nunique() > 1)
    assert assert_huber_optimal(pairs_df) == set(is_eligible.index[is_eligible])


def test_robust_betas_when_nearly_every_pair_is_an_outlier(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(0, 0.01, 61)
    series = {
        f"wild{n}": (x, 10.0 ** (n % 3) * rng.standard_cauchy(61)) for n in range(30)
    }
    series["exact"] = (x, 0.5 + 30 * x)
    series["bad index print"] = (np.append(x[:60], 900), x)
    rows = [
        (name, "^I", *pair) for name, (xs, ys) in series.items() for pair in zip(ys, xs)
    ]
    rows += [("frozen index", "^I", y, 0.1) for y in x] + [
        ("brief", "^I", y, y) for y in x[:59]
    ]
    schema = (
        "ticker string, market_index string, stock_return double, index_return double"
    )
    assert assert_huber_optimal(create_literal_df(spark, rows, schema)) == set(series)
