"""Test correlations, connected components and factor loadings against dense brute-force results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tests.frames import closes, to_sorted_pandas, collect_sorted_rows
from tickerloom.analytics.comovement import (
    find_top_correlated_peers,
    compute_factor_loadings,
    find_correlation_components,
)
from tickerloom.definitions import definition
from tickerloom.operators.correlation import TilingConfig
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import create_literal_df


def make_returns_df(spark, **returns_by_ticker):
    return (
        closes(spark, **returns_by_ticker)
        .dropna()
        .withColumnRenamed("close", "day_return")
    )


def make_single_industry_df(spark, tickers):
    rows = [(ticker, "Flour") for ticker in tickers]
    return create_literal_df(spark, rows, "ticker string, industry string")


def assert_first_component_matches_svd(returns) -> None:
    """Assert that the loadings and explained variance ratio match a full SVD."""
    wide = to_sorted_pandas(returns, "date").pivot(
        index="date", columns="ticker", values="day_return"
    )
    wide = wide.loc[:, (wide.count() >= 60) & (wide.nunique() > 1)]
    _, singular_values, components = np.linalg.svd(
        ((wide - wide.mean()) / wide.std()).fillna(0)
    )
    expected = pd.DataFrame(
        {
            "ticker": wide.columns,
            "sessions": wide.count().to_numpy(),
            "loading": components[0] * np.sign(components[0].sum()),
            "explained_share": singular_values[0] ** 2 / (singular_values**2).sum(),
        }
    )
    actual = to_sorted_pandas(compute_factor_loadings(returns), "ticker")
    pd.testing.assert_frame_equal(actual, expected, rtol=0, atol=1e-8)


def test_correlation_uses_only_overlapping_dates(spark):
    noise = np.random.default_rng(1).normal(0, 0.01, 200)
    low_variance_returns = 0.5 + noise[:70] * 1e-5
    returns = make_returns_df(
        spark,
        early=noise[:70],
        frozen_early=[0.3] * 70 + list(noise[70:]),
        faint_early=[*low_variance_returns, *noise[70:]],
        brief=noise[:59],
    )
    companies = make_single_industry_df(
        spark, ["early", "frozen_early", "faint_early", "brief"]
    )
    peers = find_top_correlated_peers(returns, companies).where("ticker = 'early'")
    assert collect_sorted_rows(peers.select("peer", "common_days", "correlation")) == [
        ("faint_early", 70, pytest.approx(1, abs=1e-10))
    ]


def test_correlation_ties_are_broken_by_peer_name(spark):
    noise = np.random.default_rng(2).normal(0, 0.01, 60)
    tickers = [f"T{i:02d}" for i in range(20)]
    returns = make_returns_df(spark, **dict.fromkeys(tickers, noise))
    companies = make_single_industry_df(spark, tickers)
    top_peers = find_top_correlated_peers(
        returns, companies, TilingConfig(400, 3)
    ).where("ticker = 'T02'")
    assert [row.peer for row in top_peers.orderBy("peer_rank").collect()] == tickers[
        :2
    ] + tickers[3:6]
    components = find_correlation_components(returns, companies, TilingConfig(400, 3))
    assert collect_sorted_rows(components) == [
        (ticker, "T00", 20, 19) for ticker in tickers
    ]


def test_loadings_match_svd_on_market_data(spark, medium_dir):
    returns = MarketPlanBuilder.at(spark, medium_dir).daily_returns()
    assert_first_component_matches_svd(returns)


def test_loadings_match_svd_without_dominant_factor(spark):
    noise = np.random.default_rng(3).normal(0, 0.01, (150, 130))
    series = {f"T{i:03d}": values[: 50 + i] for i, values in enumerate(noise)}
    returns = make_returns_df(spark, frozen=[0.01] * 90, **series)
    assert_first_component_matches_svd(returns)
