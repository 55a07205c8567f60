"""Exploratory indicators and forward returns, alongside price bars or by window length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lag,
    lit,
    row_number,
    sqrt,
    struct,
)

from tickerloom.functions.numbers import growth
from tickerloom.operators.rolling import Mean, Statistic, variance, with_rolling
from tickerloom.periods import DEFAULT_DATES, Period, RunDates
from tickerloom.plans.bars import BAR_KEY, get_current_bars, ticker_date_window
from tickerloom.plans.indicators import (
    get_complete_bars_with_indicators,
    bollinger_bands,
    split_gain_and_loss,
    relative_strength_index,
)
from tickerloom.plans.labels import direction, forward_date, forward_return
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.sources.landing import LandingReader

BAND_LENGTHS = (20, 50, 200)
RSI_LENGTHS = (7, 14, 28)
MOMENTUM_LENGTHS = (5, 10, 60)
HORIZONS = (2, 5, 20, 252)
RECENT_ROWS = 10


def compute_bollinger_bands(
    bars: DataFrame, lengths: Sequence[int] = BAND_LENGTHS
) -> DataFrame:
    """Compute rolling mean, stddev and Bollinger bands per bar and length; null during warm-up."""
    statistics = {
        n: {"ma": Mean("close", n), "variance": variance("close", n)} for n in lengths
    }
    rolling_df = _explode_by_window_length(bars, statistics).withColumn(
        "sd", sqrt("variance")
    )
    derived_cols = {
        **bollinger_bands(col("ma"), col("sd")),
        "ma_diff": col("close") - col("ma"),
    }
    return rolling_df.withColumns(derived_cols).select(
        *BAR_KEY, "window_rows", "ma", "sd", *derived_cols
    )


def rsi(bars: DataFrame, lengths: Sequence[int] = RSI_LENGTHS) -> DataFrame:
    """Compute simple average gain, average loss and RSI per bar and length; null during warm-up."""
    changes = bars.withColumn(
        "change", col("close") - lag("close").over(ticker_date_window())
    )
    statistics = {
        n: {"avg_gain": Mean("gain", n), "avg_loss": Mean("loss", n)} for n in lengths
    }
    rolling_df = _explode_by_window_length(
        changes.withColumns(split_gain_and_loss(col("change"))), statistics
    )
    rsi_col = relative_strength_index(col("avg_gain"), col("avg_loss"))
    return rolling_df.select(
        *BAR_KEY, "window_rows", "avg_gain", "avg_loss", rsi_col.alias("rsi")
    )


def momentum(bars: DataFrame, lengths: Sequence[int] = MOMENTUM_LENGTHS) -> DataFrame:
    """Compute lagged close, momentum, period return and volatility per bar and window length."""
    returns = bars.withColumn(
        "return", growth("close", lag("close").over(ticker_date_window()))
    )
    rolling_df = with_rolling(
        returns, {f"variance_{n}": variance("return", n) for n in lengths}
    )
    window_structs = [
        struct(
            lit(n).alias("window_rows"),
            lag("close", n).over(ticker_date_window()).alias("close_lag"),
            sqrt(f"variance_{n}").alias("volatility"),
        )
        for n in lengths
    ]
    return (
        rolling_df.withColumn("windows", array(*window_structs))
        .select(*BAR_KEY, "close", inline("windows"))
        .withColumn("momentum", col("close") - col("close_lag"))
        .withColumn("period_return", growth("close", "close_lag"))
        .drop("close")
    )


def compute_forward_returns(
    bars: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute forward return, end date and direction per bar and horizon, dropping null returns."""
    horizon_structs = [
        struct(
            lit(horizon).alias("horizon"),
            forward_date(horizon).alias("end_date"),
            forward_return(horizon).alias("future_return"),
        )
        for horizon in horizons
    ]
    return (
        bars.withColumn("outcomes", array(*horizon_structs))
        .select(*BAR_KEY, inline("outcomes"))
        .filter(col("future_return").isNotNull())
        .withColumn("target", direction(col("future_return")))
    )


def get_latest_rows(df: DataFrame, num_rows: int = RECENT_ROWS) -> DataFrame:
    """Return the latest ``num_rows`` rows per ticker, ranked by ``recency`` (1 is the latest)."""
    recency_window = Window.partitionBy("ticker").orderBy(desc("date"))
    recency = row_number().over(recency_window).alias("recency")
    ranked_df = df.select(*BAR_KEY, recency, *df.drop(*BAR_KEY).columns)
    return ranked_df.filter(col("recency") <= num_rows)


def stock_analysis(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Show watchlist bars and indicators for the first year of the study period, for charting."""
    read = LandingReader(spark, data_dir).read
    year = Period.year(dates.start.year)
    return get_complete_bars_with_indicators(
        get_current_bars(read("price_bars"), read("watchlist"), year)
    )


def latest_analysis_rows(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Show each watchlist stock's last ten analysed sessions in the study period's first year."""
    return get_latest_rows(stock_analysis(spark, data_dir, dates))


def bands_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and Bollinger bands over 20, 50 and 200 sessions for every bar."""
    return compute_bollinger_bands(
        MarketPlanBuilder.at(spark, data_dir).current_bars(("close",))
    )


def rsi_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index over 7, 14 and 28 sessions for every bar."""
    return rsi(MarketPlanBuilder.at(spark, data_dir).current_bars(("close",)))


def momentum_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged close, momentum, return and volatility over 5, 10 and 60 sessions."""
    return momentum(MarketPlanBuilder.at(spark, data_dir).current_bars(("close",)))


def forward_returns_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's forward return and direction for horizons from two sessions to a year."""
    return compute_forward_returns(
        MarketPlanBuilder.at(spark, data_dir).current_bars(("close",))
    )


def _explode_by_window_length(
    bars: DataFrame, stats_by_length: dict[int, dict[str, Statistic]]
) -> DataFrame:
    """Compute all rolling statistics with a single sort, then explode to one row per length."""
    flat_stats = {
        f"{name}_{n}": stat
        for n, stats in stats_by_length.items()
        for name, stat in stats.items()
    }

    def build_struct(length: int) -> Column:
        stat_cols = [
            col(f"{name}_{length}").alias(name) for name in stats_by_length[length]
        ]
        return struct(lit(length).alias("window_rows"), *stat_cols)

    return with_rolling(bars, flat_stats).select(
        *bars.columns, inline(array(*map(build_struct, stats_by_length)))
    )
