"""Replicate a fund or index with a long-only portfolio of the stocks it is a proxy for.

A fund may have any number of candidates, but over n days its optimal portfolio needs at most n + 1
of them. This allows column generation: each task fits only a bounded working set, and Spark then
scores every candidate against the residuals. That either proves the portfolio optimal within
tolerance or identifies the stocks that enter the next working set.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tickerloom.operators.simplex import solve_min_norm_weights
from tickerloom.operators.skew import broadcast_if_small
from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.bars import filter_by_symbols
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.plans.proxies import PROXY_KINDS, unpivot_proxy_mappings
from tickerloom.session import checkpointed, register_pickle_by_value, create_literal_df

register_pickle_by_value(__name__)

MIN_TRAINING_DAYS = 60

# Maximum number of stocks added to a fund's working set per iteration.
MAX_ENTERING_CANDIDATES = 500

# A portfolio has converged once its error is provably at most ERROR_FACTOR * optimum + ERROR_SLACK.
ERROR_FACTOR, ERROR_SLACK = 1.001, 1e-6

_FUND_KEY = ["kind", "symbol"]
_WEIGHTS_SCHEMA = "kind string, symbol string, ticker string, weight double"


def replicate_funds(
    proxy_mappings: DataFrame,
    returns: DataFrame,
    proxy_returns: DataFrame,
    cutoff: date,
    entrants: int = MAX_ENTERING_CANDIDATES,
) -> DataFrame:
    """Return each candidate's portfolio ``weight`` with its fund's day counts and tracking errors.

    Candidates are the mapped stocks with a return in the last month before ``cutoff``. Weights are
    fitted on the fund's days before the cutoff and tested on the rest. Missing returns count as 0.
    """
    returns = checkpointed(returns.select("ticker", "date", "day_return"))
    last_day = cutoff - timedelta(days=1)
    is_training = col("date") < cutoff
    recent_returns = returns.filter(
        col("date").between(last_day.replace(day=1), last_day)
    )
    candidates = checkpointed(
        filter_by_symbols(
            proxy_mappings.select(*_FUND_KEY, "ticker").dropna(), recent_returns
        )
    )
    fund_returns = proxy_returns.selectExpr(
        "ticker AS symbol", "date", "day_return AS fund_return"
    )
    days = checkpointed(
        fund_returns.join(candidates.select(_FUND_KEY).distinct(), "symbol")
    )
    eligible_funds = (
        days.filter(is_training)
        .groupBy(_FUND_KEY)
        .count()
        .filter(f"count >= {MIN_TRAINING_DAYS}")
    )
    days = days.join(eligible_funds, _FUND_KEY, "left_semi")

    training_data = returns.filter(is_training), days.filter(is_training)
    weights = _optimise_weights(candidates, *training_data, entrants)
    squared_error = col("gap") * col("gap")
    errors = (
        _compute_residuals(weights, returns, days)
        .groupBy(_FUND_KEY)
        .agg(
            count_if(is_training).alias("train_days"),
            count_if(~is_training).alias("test_days"),
            sqrt(avg(when(is_training, squared_error))).alias("train_error"),
            sqrt(avg(when(~is_training, squared_error))).alias("test_error"),
        )
    )
    holdings = candidates.join(weights, [*_FUND_KEY, "ticker"], "left").fillna(
        0.0, "weight"
    )
    return holdings.join(errors, _FUND_KEY)


def fund_replication(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Fit the watchlist portfolio that best tracks each fund and index, and test it out of sample."""
    market = MarketPlanBuilder.at(spark, data_dir, dates)
    return replicate_funds(
        unpivot_proxy_mappings(market.proxies(*PROXY_KINDS), "ticker"),
        market.daily_returns(),
        market.daily_returns("proxy_bars"),
        dates.holdout_start,
    )


def _optimise_weights(
    candidates: DataFrame, returns: DataFrame, days: DataFrame, entrants: int
) -> DataFrame:
    """Optimise the portfolio of every fund in ``days`` and return the positive weights."""
    weights, converged_weights = (
        create_literal_df(days.sparkSession, [], _WEIGHTS_SCHEMA),
        [],
    )
    active_funds = days.select(
        *_FUND_KEY, lit(float("inf")).alias("last_error")
    ).distinct()
    entering = _select_entering_candidates(
        candidates, returns, _compute_residuals(weights, returns, days), entrants
    )
    while True:
        weights = checkpointed(
            _refit_weights(entering.drop("slope"), weights, returns, days)
        )
        residuals = checkpointed(
            _compute_residuals(
                weights, returns, days.join(active_funds, _FUND_KEY, "left_semi")
            )
        )
        entering = _select_entering_candidates(candidates, returns, residuals, entrants)
        active_funds = checkpointed(
            _filter_unconverged_funds(active_funds, residuals, entering)
        )
        converged_weights.append(weights.join(active_funds, _FUND_KEY, "left_anti"))
        if active_funds.isEmpty():
            return reduce(DataFrame.union, converged_weights)
        weights, entering = (
            df.join(active_funds, _FUND_KEY, "left_semi") for df in (weights, entering)
        )


def _join_returns(stocks: DataFrame, returns: DataFrame) -> DataFrame:
    """Join ``stocks`` to their returns, broadcasting it when small to avoid shuffling ``returns``."""
    return returns.join(broadcast_if_small(checkpointed(stocks)), "ticker")


def _compute_residuals(
    weights: DataFrame, returns: DataFrame, days: DataFrame
) -> DataFrame:
    """Add the residual ``gap`` (portfolio return minus fund return) for each fund and date."""
    portfolio_return = F.sum(col("weight") * col("day_return")).alias("mix_return")
    portfolio_daily = (
        _join_returns(weights, returns)
        .groupBy(*_FUND_KEY, "date")
        .agg(portfolio_return)
    )
    residual = zeroifnull("mix_return") - col("fund_return")
    return days.join(portfolio_daily, [*_FUND_KEY, "date"], "left").withColumn(
        "gap", residual
    )


def _select_entering_candidates(
    candidates: DataFrame, returns: DataFrame, residuals: DataFrame, entrants: int
) -> DataFrame:
    """Select each fund's candidates with the lowest ``slope`` (dot product of returns and residuals)."""
    candidates = candidates.join(residuals.select(_FUND_KEY).distinct(), _FUND_KEY)
    daily_residuals = broadcast_if_small(
        checkpointed(residuals.select(*_FUND_KEY, "date", "gap"))
    )
    joined = _join_returns(candidates, returns).join(
        daily_residuals, [*_FUND_KEY, "date"]
    )
    terms = joined.select(
        *_FUND_KEY, "ticker", (col("day_return") * col("gap")).alias("slope")
    )
    # A candidate with no dates in common with its fund gets a slope of 0.
    terms = terms.unionByName(candidates.withColumn("slope", lit(0.0)))
    slopes = terms.groupBy(*_FUND_KEY, "ticker").agg(F.sum("slope").alias("slope"))
    rank = row_number().over(Window.partitionBy(_FUND_KEY).orderBy("slope", "ticker"))
    top_candidates = slopes.withColumn("place", rank).filter(col("place") <= entrants)
    return checkpointed(top_candidates.drop("place"))


def _filter_unconverged_funds(
    funds: DataFrame, residuals: DataFrame, entering: DataFrame
) -> DataFrame:
    """Return funds whose error is still decreasing and not yet provably close to the optimum.

    The norm of any portfolio's residuals is at least their projection onto the current residuals.
    The single candidate with the lowest slope minimises that projection, giving a lower bound.
    """
    residual = col("gap")
    residual_stats = residuals.groupBy(_FUND_KEY).agg(
        count("*").alias("days"),
        sqrt(avg(residual * residual)).alias("error"),
        F.sum(residual * col("fund_return")).alias("fund_slope"),
    )
    fund_stats = funds.join(residual_stats, _FUND_KEY).join(
        entering.groupBy(_FUND_KEY).min("slope"), _FUND_KEY
    )
    error = col("error")
    projection = col("min(slope)") - col("fund_slope")
    lower_bound = greatest(try_divide(projection, error * col("days")), lit(0.0))
    is_unconverged = (error > ERROR_FACTOR * lower_bound + ERROR_SLACK) & (
        error < col("last_error")
    )
    return fund_stats.filter(is_unconverged).select(
        *_FUND_KEY, error.alias("last_error")
    )


def _refit_weights(
    entering: DataFrame, holdings: DataFrame, returns: DataFrame, days: DataFrame
) -> DataFrame:
    working_set = _join_returns(
        entering.unionByName(holdings.drop("weight")).distinct(), returns
    )
    # Both sides share lineage with the candidates, so re-alias one to avoid ambiguous columns.
    fund_days = days.toDF(*days.columns).groupBy(_FUND_KEY)
    return (
        working_set.groupBy(_FUND_KEY)
        .cogroup(fund_days)
        .applyInArrow(_fit_portfolio, _WEIGHTS_SCHEMA)
    )


def _fit_portfolio(stocks: pa.Table, days: pa.Table) -> pa.Table:
    if not len(stocks):
        return stocks.select([*_FUND_KEY, "ticker"]).append_column(
            "weight", pa.array([], "double")
        )
    days = days.sort_by("date")
    tickers, dates, values = (
        stocks[name].to_numpy() for name in ("ticker", "date", "day_return")
    )
    _, first_indices, ticker_indices = np.unique(
        tickers, return_index=True, return_inverse=True
    )
    calendar = days["date"].to_numpy()
    in_calendar = np.isin(dates, calendar)
    returns = np.zeros((len(first_indices), len(calendar)))
    returns[ticker_indices[in_calendar], calendar.searchsorted(dates[in_calendar])] = (
        values[in_calendar]
    )
    weights = solve_min_norm_weights(returns - days["fund_return"].to_numpy())
    holdings = stocks.select([*_FUND_KEY, "ticker"]).take(first_indices[weights > 0])
    return holdings.append_column("weight", pa.array(weights[weights > 0]))
