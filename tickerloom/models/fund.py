"""Simulate a fund that places every suggested order and compare it with its return target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    product,
    when,
    zeroifnull,
)

from tickerloom.models.growth import GROWTH_SESSIONS
from tickerloom.models.orders import SLEEVES, forecasts_and_orders
from tickerloom.models.records import report_metrics
from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import checkpointed
from tickerloom.warehouse.store import Warehouse

INITIAL_FUND_LEVEL = 100.0
DAILY_RETURN_TARGET = 0.01
FUND_METRICS = ("fund_return", "fund_level", "drawdown", "goal_gap")


def build_positions(forecasts: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join forecasts to orders; ``stock_return`` is null unless both closes are positive."""
    allocations = orders.select("date", "ticker", "sleeve", "fund_share")
    stock_return = expr(
        "if(close > 0 AND actual_return > -1, actual_return, NULL) AS stock_return"
    )
    joined = forecasts.join(allocations, ["date", "ticker"], "left")
    return joined.select(*allocations.columns, stock_return).fillna(0.0, "fund_share")


def compute_fund_history(positions: DataFrame) -> DataFrame:
    """Compute each sleeve's contribution and the ``FUND_METRICS`` per date, before costs.

    Each position is held for two sessions, so a day is credited with half of its orders' returns.
    """
    contribution = col("fund_share") * zeroifnull("stock_return") / GROWTH_SESSIONS
    sleeve_contributions = [
        F.sum(when(col("sleeve") == name, contribution).otherwise(0.0)).alias(name)
        for name in SLEEVES
    ]
    daily = positions.groupBy("date").agg(
        *sleeve_contributions, F.sum(contribution).alias("fund_return")
    )
    # An unpartitioned window is safe here because there is only one row per day.
    running_window = Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    level = INITIAL_FUND_LEVEL * product(1 + col("fund_return")).over(running_window)
    peak = greatest(F.max("fund_level").over(running_window), lit(INITIAL_FUND_LEVEL))
    return daily.withColumn("fund_level", level).withColumns(
        {
            "drawdown": 1 - col("fund_level") / peak,
            "goal_gap": avg("fund_return").over(running_window) - DAILY_RETURN_TARGET,
        }
    )


def fund_performance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
    favoured_sectors: Sequence[str] = (),
) -> DataFrame:
    """Track fund performance under the suggested orders against the one percent daily target."""
    market = MarketPlanBuilder.at(spark, data_dir, dates)
    positions = checkpointed(
        build_positions(*forecasts_and_orders(market, favoured_sectors))
    )
    history = checkpointed(compute_fund_history(positions))
    report_metrics(Warehouse(spark, warehouse_dir), "fund", history)
    return positions.join(broadcast(history.select("date", *FUND_METRICS)), "date")
