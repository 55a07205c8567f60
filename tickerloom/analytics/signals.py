"""Trading signals and their predictive power for forward returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    floor,
    lag,
    least,
    lit,
    when,
    year,
)

from tickerloom.functions.numbers import round_half_away_from_zero
from tickerloom.operators.asof import asof_join
from tickerloom.operators.runs import with_run_id
from tickerloom.operators.skew import CROWDED_ROWS, is_broadcastable
from tickerloom.operators.spearman import spearman
from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.bars import (
    BAR_KEY,
    ticker_date_window,
    daily_returns,
    is_surge,
    filter_by_symbols,
    traded_closes,
)
from tickerloom.plans.companies import is_small_cap
from tickerloom.plans.indicators import INDICATORS, PRICE_NOISE
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import checkpointed

# Floating-point tolerance: a close must cross a band by more than this to count as a breakout.
BAND_TOLERANCE = 1e-9

RSI_BUCKET_WIDTH = 10
MIN_RANKED_STOCKS = 3

# Values that agree to this many decimals are ranked as a tie.
RANK_DECIMALS = 8


def detect_crossovers(examples: DataFrame) -> DataFrame:
    """Return the rows where ``ma20`` crosses ``ma50``, ignoring days when the two are equal."""
    ma_spread = col("ma20") - col("ma50")
    return (
        examples.filter(F.abs(ma_spread) > PRICE_NOISE)
        .withColumn("direction", when(ma_spread > 0, "up").otherwise("down"))
        .withColumn(
            "crossed", col("direction") != lag("direction").over(ticker_date_window())
        )
        .filter("crossed")
        .select(*BAR_KEY, "direction", "ma20", "ma50", "future_return_20d")
    )


def detect_breakouts(features: DataFrame) -> DataFrame:
    """Return one row per run of consecutive closes outside the same Bollinger band."""
    position = col("bb_position")
    side = when(position - 1 > BAND_TOLERANCE, "above").when(
        position < -BAND_TOLERANCE, "below"
    )
    extreme = when(col("side") == "above", F.max(position)).otherwise(F.min(position))
    return (
        with_run_id(features.withColumn("side", side), ["side"], ticker_date_window())
        .filter(col("side").isNotNull())
        .groupBy("ticker", "run", "side")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("sessions"),
            extreme.alias("extreme_position"),
        )
        .select(
            "ticker", "start_date", "end_date", "side", "sessions", "extreme_position"
        )
    )


def aggregate_outcomes_by_rsi(labelled_df: DataFrame) -> DataFrame:
    """Compute the share of price rises and mean forward return by year and 10-point RSI bucket."""
    bucket = (
        floor(round_half_away_from_zero("rsi_14", 6) / RSI_BUCKET_WIDTH)
        * RSI_BUCKET_WIDTH
    )
    rsi_from = least(bucket, lit(100 - RSI_BUCKET_WIDTH)).cast("int")
    return labelled_df.groupBy(
        year("date").alias("year"), rsi_from.alias("rsi_from")
    ).agg(
        count("*").alias("row_count"),
        avg("target_5d").alias("up_share_5d"),
        avg("target_20d").alias("up_share_20d"),
        avg("future_return_5d").alias("mean_return_5d"),
        avg("future_return_20d").alias("mean_return_20d"),
    )


def compute_rank_correlations(
    labelled_df: DataFrame, skew_threshold: int = CROWDED_ROWS
) -> DataFrame:
    """Compute each indicator's daily cross-sectional Spearman correlation with ``future_return_5d``."""
    target_col = "future_return_5d"
    rounded_cols = {
        name: round_half_away_from_zero(name, RANK_DECIMALS)
        for name in (*INDICATORS, target_col)
    }
    return (
        spearman(
            labelled_df.withColumns(rounded_cols),
            "date",
            INDICATORS,
            target_col,
            skew_threshold,
        )
        .toDF("date", "indicator", "stocks", "rank_correlation")
        .filter(col("stocks") >= MIN_RANKED_STOCKS)
    )


def detect_small_cap_surges(returns: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Return price surges of companies that were small caps in their latest prior snapshot."""
    surges = returns.filter(is_surge("day_return"))
    enriched_df = asof_join(
        surges, fundamentals.select(*BAR_KEY, "market_cap"), strict=True
    )
    return enriched_df.filter(is_small_cap()).select(
        *BAR_KEY, "previous_close", "close", "day_return", "market_cap"
    )


def ma_crossovers(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """List each stock's 20/50-session moving average crossovers with their forward returns."""
    return detect_crossovers(MarketPlanBuilder.at(spark, data_dir, dates).examples())


def band_breakouts(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Find the periods in which a stock closes outside its Bollinger bands."""
    return detect_breakouts(MarketPlanBuilder.at(spark, data_dir, dates).features())


def rsi_hit_rates(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Report the share of positive forward returns by year and RSI bucket."""
    return aggregate_outcomes_by_rsi(
        MarketPlanBuilder.at(spark, data_dir, dates).labelled_examples()
    )


def indicator_rank_correlation(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Compute each indicator's daily rank correlation with five-session forward returns."""
    return compute_rank_correlations(
        MarketPlanBuilder.at(spark, data_dir, dates).labelled_examples()
    )


def small_cap_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily gains of at least 25 percent for stocks with a market cap under three billion."""
    market = MarketPlanBuilder.at(spark, data_dir)
    raw_bars = market.landing.read("price_bars")
    fundamentals = checkpointed(market.fundamentals())
    small_cap_tickers = fundamentals.filter(is_small_cap()).select("ticker").distinct()
    # Tickers that were never small caps cannot match, so drop their bars before the sort. This is
    # only worthwhile as a broadcast: a shuffle join would skew on frequently polled tickers.
    if is_broadcastable(small_cap_tickers):
        raw_bars = filter_by_symbols(raw_bars, broadcast(small_cap_tickers))
    return detect_small_cap_surges(daily_returns(traded_closes(raw_bars)), fundamentals)
