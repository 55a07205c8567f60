"""Macroeconomic series and sector returns by macro regime."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans import macro
from tickerloom.plans.companies import join_sectors
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.sources.landing import LandingReader


def aggregate_returns_by_regime(
    targets: DataFrame, companies: DataFrame, macro_by_day: DataFrame
) -> DataFrame:
    """Aggregate 20-session forward returns by sector, volatility band and real interest rate sign.

    Rows are pre-aggregated by sector and date before joining the daily macro values.
    """
    daily_sector_totals = (
        join_sectors(targets, companies)
        .groupBy("market_sector", "date")
        .agg(
            count("*").alias("stocks"),
            F.sum("future_return_20d").alias("returns"),
            F.sum("target_20d").alias("rises"),
        )
    )
    return (
        macro.add_regime(macro.join_macro(daily_sector_totals, macro_by_day))
        .groupBy("market_sector", *macro.REGIME_COLUMNS)
        .agg(
            F.sum("stocks").alias("row_count"),
            count("*").alias("days"),
            (F.sum("returns") / F.sum("stocks")).alias("mean_return_20d"),
            (F.sum("rises") / F.sum("stocks")).alias("up_share_20d"),
        )
    )


def inflation_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-on-year inflation in percent from the full monthly price index history."""
    return macro.inflation(
        macro.get_latest_observations(
            LandingReader(spark, data_dir).read("macro_series")
        )
    )


def align_macro_series(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Align inflation, interest rate and volatility index by date, keeping all dates."""
    return MarketPlanBuilder.at(spark, data_dir, dates).macro_series()


def daily_macro(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return the latest published macro values as of each calendar day."""
    return MarketPlanBuilder.at(spark, data_dir, dates).daily_macro()


def macro_regime_returns(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Compare each sector's forward returns across volatility and real interest rate regimes."""
    market = MarketPlanBuilder.at(spark, data_dir, dates)
    return aggregate_returns_by_regime(
        market.targets(), market.companies("market_sector"), market.daily_macro()
    )
