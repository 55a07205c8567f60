"""Per-stock regression models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickerloom.operators.huber import MAX_ITERATIONS, fit_huber_regressions
from tickerloom.operators.least_squares import fit_least_squares
from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import checkpointed

log = logging.getLogger(__name__)

REGRESSORS = ("bb_position", "rsi_14", "return", "volatility")
MIN_REGRESSION_ROWS = 100

MIN_PAIRS = 60

# Huber threshold: larger daily residuals are penalised linearly instead of quadratically.
OUTLIER_RESIDUAL = 0.02


def fit_return_regressions(labelled: DataFrame) -> DataFrame:
    """Fit a least-squares model of the five-session return for each ticker with enough rows."""
    fits = fit_least_squares(labelled, ["ticker"], REGRESSORS, "future_return_5d")
    return fits.filter(col("row_count") >= MIN_REGRESSION_ROWS)


def fit_robust_betas(
    paired_returns: DataFrame, max_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit a Huber regression of stock returns on index returns for each ticker with enough pairs.

    Fits that do not converge within ``max_steps`` keep their best estimate and trigger a warning.
    """
    group_cols = ["ticker", "market_index"]
    xy_cols = ("index_return", "stock_return")
    fits = fit_huber_regressions(
        paired_returns, group_cols, *xy_cols, OUTLIER_RESIDUAL, max_steps
    )
    fits = checkpointed(fits.filter(col("pairs") >= MIN_PAIRS))
    unconverged_count, example_ticker = (
        fits.filter("NOT converged").select(count("*"), F.min("ticker")).first()
    )
    if unconverged_count:
        log.warning(
            "%d fits, such as %s, reached the limit of %d steps",
            unconverged_count,
            example_ticker,
            max_steps,
        )
    return fits.drop("converged")


def ticker_return_regression(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Fit a linear regression of each stock's five-session return on four of its indicators."""
    return fit_return_regressions(
        MarketPlanBuilder.at(spark, data_dir, dates).labelled_examples()
    )


def robust_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's beta to its country index, robust to price spikes and bad ticks."""
    return fit_robust_betas(MarketPlanBuilder.at(spark, data_dir).paired_returns())
