"""Benchmark stocks against their sector ETF, industry ETF and country index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    rank,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tickerloom.functions.numbers import clip, growth
from tickerloom.operators.rolling import Covariance, variance, with_rolling
from tickerloom.operators.skew import broadcast_if_small
from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.bars import BAR_KEY, ticker_date_window, current_bars
from tickerloom.plans.indicators import features
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.plans.proxies import (
    PROXY_KINDS,
    forward_fill_daily,
    unpivot_proxy_mappings,
    join_proxy_values,
)
from tickerloom.session import checkpointed

PROXY_INDICATORS = ("return", "volatility", "rsi_14", "bb_position")
STRENGTH_SESSIONS = 20
BETA_SESSIONS = 60

# Below this rank correlation, a proxy explains less than 10% of a stock's variance.
GOOD_FIT_THRESHOLD = 0.3

# Approximate number of raw feed rows per task when ranking returns.
RANKED_PER_TASK = 250_000


def compute_excess_returns(
    closes: DataFrame,
    assets: DataFrame,
    proxy_closes: DataFrame,
    sessions: int = STRENGTH_SESSIONS,
) -> DataFrame:
    """Compute each stock's trailing return minus each proxy's return between the same dates."""
    joined_df = join_proxy_values(
        closes, assets, forward_fill_daily(proxy_closes), how="inner"
    )

    def trailing_return(col_name: str) -> Column:
        return growth(col_name, lag(col_name, sessions).over(ticker_date_window()))

    # Lagging the proxy closes along with the stock close avoids three joins on the start date.
    returns = joined_df.select(
        *BAR_KEY,
        lag("date", sessions).over(ticker_date_window()).alias("start_date"),
        trailing_return("close").alias("stock_return"),
        *[
            trailing_return(f"{kind.name}_close").alias(kind.name)
            for kind in PROXY_KINDS
        ],
    )
    excess_cols = [
        (col("stock_return") - col(kind.name)).alias(f"{kind.name}_excess")
        for kind in PROXY_KINDS
    ]
    full_window_df = returns.filter(col("start_date").isNotNull())
    return full_window_df.select(*BAR_KEY, "start_date", "stock_return", *excess_cols)


def compute_rolling_betas(pairs: DataFrame, sessions: int = BETA_SESSIONS) -> DataFrame:
    """Compute beta and correlation over each full window of paired stock and index returns."""
    rolling_stats = with_rolling(
        pairs,
        {
            "covariance": Covariance("stock_return", "index_return", sessions),
            "stock_variance": variance("stock_return", sessions),
            "index_variance": variance("index_return", sessions),
        },
    )
    stddev_product = sqrt(col("stock_variance") * col("index_variance"))
    return rolling_stats.filter(col("covariance").isNotNull()).select(
        *BAR_KEY,
        "market_index",
        try_divide("covariance", "index_variance").alias("beta"),
        clip(try_divide("covariance", stddev_product), -1, 1).alias("correlation"),
    )


def compute_tracking_metrics(
    returns: DataFrame, assets: DataFrame, proxy_returns: DataFrame
) -> DataFrame:
    """Compute daily return correlation and tracking error for each company-to-proxy mapping.

    A single outlier can dominate ``correlation`` and ``tracking_error``, so ``status`` is based on
    the more robust ``rank_correlation``. The status is ``good``, ``poor``, or the reason the
    mapping cannot be evaluated.
    """
    stock_return = col("day_return")
    proxy_return = col("proxy_return")
    mapping_key = ["ticker", "kind"]
    mappings = checkpointed(
        unpivot_proxy_mappings(assets, "ticker").drop("name").dropna()
    )
    proxies = proxy_returns.selectExpr(
        "ticker AS symbol", "date", "day_return AS proxy_return"
    )
    proxies = checkpointed(proxies)

    def mean_rank(value: Column) -> Column:
        rank_window = Window.partitionBy(*mapping_key).orderBy(value)
        return (rank().over(rank_window) + count("*").over(rank_window)) / 2

    def correlation(x: Column | str, y: Column | str) -> Column:
        return try_divide(regr_sxy(x, y), sqrt(regr_sxx(x, y) * regr_syy(x, y)))

    metrics = (
        returns.join(broadcast_if_small(mappings), "ticker")
        .join(broadcast_if_small(proxies), ["symbol", "date"])
        .withColumns(
            {"own_rank": mean_rank(stock_return), "their_rank": mean_rank(proxy_return)}
        )
        .groupBy(*mapping_key)
        .agg(
            count("*").alias("common_days"),
            correlation(stock_return, proxy_return).alias("correlation"),
            correlation("own_rank", "their_rank").alias("rank_correlation"),
            stddev_samp(stock_return - proxy_return).alias("tracking_error"),
        )
    )
    traded_symbols = proxies.select("symbol", lit(True).alias("is_traded")).distinct()
    status = (
        when(col("is_traded").isNull(), "no_proxy_returns")
        .when(col("common_days") < BETA_SESSIONS, "few_common_days")
        .when(col("rank_correlation").isNull(), "constant_returns")
        .when(col("rank_correlation") < GOOD_FIT_THRESHOLD, "poor")
        .otherwise("good")
    )
    mapping_metrics = mappings.join(metrics, mapping_key, "left").fillna(
        0, "common_days"
    )
    return mapping_metrics.join(traded_symbols, "symbol", "left").select(
        *mapping_metrics.columns, status.alias("status")
    )


def features_with_proxies(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Join each stock's features with the indicators of its sector ETF, industry ETF and index."""
    market = MarketPlanBuilder.at(spark, data_dir, dates)
    proxy_bars = current_bars(
        market.landing.read("proxy_bars").filter(dates.proxies.holds())
    )
    proxy_features = features(proxy_bars).select(*BAR_KEY, *PROXY_INDICATORS)
    return join_proxy_values(
        market.features(), market.proxies(*PROXY_KINDS), proxy_features
    )


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's 20-session excess return over its sector, industry and country."""
    market = MarketPlanBuilder.at(spark, data_dir)
    return compute_excess_returns(
        market.traded_closes(),
        market.proxies(*PROXY_KINDS),
        market.traded_closes("proxy_bars"),
    )


def rolling_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's rolling 60-session beta against its country index."""
    return compute_rolling_betas(MarketPlanBuilder.at(spark, data_dir).paired_returns())


def proxy_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each stock tracks its three proxies to identify poor lookup mappings."""
    market = MarketPlanBuilder.at(spark, data_dir)
    # After the last shuffle, each return fans out to three rows that are sorted twice. Adaptive
    # query execution cannot predict that cost from the shuffle size.
    returns = market.daily_returns(rows_per_task=RANKED_PER_TASK)
    return compute_tracking_metrics(
        returns, market.proxies(*PROXY_KINDS), market.daily_returns("proxy_bars")
    )
