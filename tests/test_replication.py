"""Fund replication finds optimal portfolio weights regardless of the per-task working set size."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from tests.frames import DAYS, closes, to_sorted_pandas
from tests.scans import counted_scans
from tickerloom.definitions import definition
from tickerloom.models.replication import replicate_funds
from tickerloom.operators.simplex import solve_min_norm_weights
from tickerloom.session import create_literal_df


def brute_force_min_norm(points: np.ndarray) -> float:
    """Return the minimum norm over all subsets of points whose optimal weights are non-negative."""
    norms = []
    for size in range(1, len(points) + 1):
        for first, *others in combinations(points, size):
            directions = np.reshape(others, (-1, len(first))) - first
            weights = np.linalg.lstsq(directions.T, -first)[0]
            if (weights >= 0).all() and weights.sum() <= 1:
                norms.append(np.linalg.norm(first + weights @ directions))
    return min(norms)


def rms(values: np.ndarray) -> float:
    return np.sqrt(np.mean(values**2))


@pytest.mark.parametrize("seed", range(30))
def test_min_norm_solver_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    points = rng.normal(seed % 3 / 2, 1, (7, 1 + seed % 9))
    points[1], points[2, 0] = points[0], [1, 1e6][seed % 2]
    points[3] *= seed != 5
    weights = solve_min_norm_weights(points)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert np.linalg.norm(weights @ points) == pytest.approx(
        brute_force_min_norm(points), abs=1e-5
    )


def test_small_working_sets_converge_to_optimum_without_lookahead(spark):
    rng = np.random.default_rng(0)
    stock_returns = rng.normal(0, 0.02, (24, 100))
    fund_returns = stock_returns[:6].mean(axis=0) + rng.normal(0, 0.002, 100)
    stock_returns[:6, 80:] += 5
    tickers = [f"S{i:02d}" for i in range(24)]
    returns_df, proxies_df = (
        closes(spark, **series).withColumnRenamed("close", "day_return")
        for series in (
            dict(zip(tickers, stock_returns), GONE=fund_returns[:30]),
            {"F": fund_returns, "NEW": fund_returns[:59]},
        )
    )
    links = [
        ("sector", symbol, ticker)
        for symbol in ("F", "NEW")
        for ticker in [*tickers, "GONE"]
    ]
    links = create_literal_df(spark, links, "kind string, symbol string, ticker string")
    actual = to_sorted_pandas(
        replicate_funds(links, returns_df, proxies_df, DAYS[80], entrants=5), "ticker"
    )
    assert list(actual.ticker) == tickers and set(actual.symbol) == {"F"}
    residuals = actual.weight.to_numpy() @ stock_returns - fund_returns
    excess_returns = (stock_returns - fund_returns)[:, :80]
    assert (
        rms(residuals[:80])
        <= 1.001 * rms(solve_min_norm_weights(excess_returns) @ excess_returns) + 1e-6
    )
    expected = [80, 20, rms(residuals[:80]), rms(residuals[80:])]
    np.testing.assert_allclose(actual.iloc[:, 4:], [expected] * 24)


def test_replication_does_not_shuffle_all_returns_on_each_iteration(spark, tmp_path):
    session, row_count = spark.newSession(), 200_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    returns_df = session.range(row_count).selectExpr(
        "string(id % 1000) AS ticker",
        f"date_add('{DAYS[0]}', int(id DIV 1000)) AS date",
        "hash(id) / 1e11 AS day_return",
    )
    links = [("sector", "0", ticker) for ticker in "123"]
    links = create_literal_df(
        session, links, "kind string, symbol string, ticker string"
    )
    with counted_scans(session, tmp_path / "log") as metrics:
        actual = replicate_funds(
            links, returns_df, returns_df.where("ticker = '0'"), DAYS[80]
        ).collect()
    assert sum(row.weight for row in actual) == pytest.approx(1)
    assert metrics.shuffled < row_count / 2
