"""Sector net earnings implied by company market caps and P/E ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, log, when, year, zeroifnull

from tickerloom.functions.numbers import clip, growth
from tickerloom.functions.text import has_text
from tickerloom.operators.versions import latest
from tickerloom.plans.companies import FUNDAMENTALS
from tickerloom.plans.market import MarketPlanBuilder

GROUP_KEYS = ("market_sector", "financial_currency")

# The forecast carries forward a fraction of the mean company log growth. For stability, the mean
# is shrunk using a prior of zero-growth companies, and each company's log growth is clipped.
GROWTH_PERSISTENCE = 0.5
SHRINKAGE_PRIOR_COMPANIES = 10
MAX_LOG_GROWTH = 0.5


def compute_yearly_earnings(snapshots: DataFrame) -> DataFrame:
    """Compute earnings, growth and a next-year growth forecast per sector, currency and year.

    Uses each company's latest snapshot of the year. Growth covers only companies also present in
    the prior year (``matched``). There is no look-ahead: no row depends on data from later years.
    """
    latest_snapshots = latest(
        snapshots.withColumn("year", year("date")), ["ticker", "year"], ["date"]
    )
    valid_snapshots = latest_snapshots.filter(
        has_text(GROUP_KEYS[0]) & has_text(GROUP_KEYS[1])
    ).filter("market_cap > 0 AND pe_ratio > 0")
    earnings = col("market_cap") / col("pe_ratio")
    prior_earnings = col("before")
    prior_year_window = (
        Window.partitionBy("ticker", *GROUP_KEYS).orderBy("year").rangeBetween(-1, -1)
    )
    total_log_growth = F.sum(
        clip(log(earnings) - log(prior_earnings), -MAX_LOG_GROWTH, MAX_LOG_GROWTH)
    )
    shrunk_log_growth = zeroifnull(total_log_growth) / (
        count(prior_earnings) + SHRINKAGE_PRIOR_COMPANIES
    )
    return (
        valid_snapshots.withColumn("before", F.max(earnings).over(prior_year_window))
        .groupBy(*GROUP_KEYS, "year")
        .agg(
            count("*").alias("companies"),
            F.sum(earnings).alias("earnings"),
            count(prior_earnings).alias("matched"),
            growth(
                F.sum(when(prior_earnings.isNotNull(), earnings)), F.sum(prior_earnings)
            ).alias("growth"),
            expm1(GROWTH_PERSISTENCE * shrunk_log_growth).alias("next_growth"),
        )
    )


def sector_earnings_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly growth in each sector's implied earnings and forecast next year's growth."""
    return compute_yearly_earnings(
        MarketPlanBuilder.at(spark, data_dir).profile_history(
            (*GROUP_KEYS, *FUNDAMENTALS)
        )
    )
