"""Price history analytics: monthly resampling, maximum drawdowns and an indexed price panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    first,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)

from tickerloom.functions.numbers import growth
from tickerloom.operators.ranking import with_position
from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.bars import ticker_date_window
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.plans.proxies import PROXY_KINDS, proxy_prices, union_proxy_kinds
from tickerloom.session import checkpointed

# Drawdowns within this tolerance are treated as tied, and the earliest one is the trough.
DRAWDOWN_TOLERANCE = 1e-12


def resample_monthly(bars: DataFrame) -> DataFrame:
    """Aggregate bars by ticker and calendar month, ignoring nulls, and add the monthly return."""

    def date_if_not_null(col_name: str) -> Column:
        return when(col(col_name).isNotNull(), col("date"))

    monthly_df = bars.groupBy("ticker", trunc("date", "month").alias("month")).agg(
        count("*").alias("sessions"),
        min_by("open", date_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", date_if_not_null("close")).alias("close"),
        F.sum("volume").alias("volume"),
    )
    month_window = Window.partitionBy("ticker").orderBy("month")
    is_consecutive = lag("month").over(month_window) == add_months("month", -1)
    month_return = when(
        is_consecutive, growth("close", lag("close").over(month_window))
    )
    return monthly_df.withColumn("month_return", month_return)


def compute_max_drawdowns(closes: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    running_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = ticker_date_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    close, day = col("close"), col("date")
    drawdown = 1 - close / col("peak")
    drawdowns_df = closes.withColumn(
        "peak", F.max(close).over(running_window)
    ).withColumns(
        {
            "peak_date": F.max(when(close == col("peak"), day)).over(preceding_window),
            "deepest": F.max(drawdown).over(full_window),
        }
    )
    is_trough = (col("deepest") > 0) & (col("deepest") - drawdown <= DRAWDOWN_TOLERANCE)
    trough = when(is_trough, struct("date", "peak", "peak_date"))
    is_recovered = (day > col("trough.date")) & (close >= col("trough.peak"))
    return (
        drawdowns_df.withColumn(
            "trough", first(trough, ignorenulls=True).over(full_window)
        )
        .groupBy("ticker")
        .agg(
            F.max("deepest").alias("max_drawdown"),
            F.max("trough.peak_date").alias("peak_date"),
            F.max("trough.date").alias("trough_date"),
            F.min(when(is_recovered, day)).alias("recovery_date"),
        )
    )


def build_indexed_panel(stocks: DataFrame, proxies: DataFrame) -> DataFrame:
    """Union stock and proxy bars and add a gapless ``position`` ordered by ticker, date and kind."""
    panel = proxies.unionByName(stocks.withColumn("kind", lit("stock")))
    return with_position(panel, ["ticker", "date", "kind"])


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to monthly to match the grain of the macro series."""
    return resample_monthly(MarketPlanBuilder.at(spark, data_dir).current_bars())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's maximum drawdown and recovery date."""
    return compute_max_drawdowns(MarketPlanBuilder.at(spark, data_dir).traded_closes())


def stacked_price_panel(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Union stock, sector, industry and market prices into one indexed panel for pagination."""
    market = MarketPlanBuilder.at(spark, data_dir, dates)
    raw_proxy_bars = market.landing.read("proxy_bars")
    assets = checkpointed(market.proxies(*PROXY_KINDS))
    proxies = union_proxy_kinds(
        lambda kind: proxy_prices(raw_proxy_bars, assets, kind, dates.proxies)
    )
    return build_indexed_panel(market.prices(("close", "volume")), proxies)
