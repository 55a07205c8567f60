"""Generate up to thirty buy orders a day from growth forecasts, and backtest them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lit,
    map_from_arrays,
    row_number,
    trunc,
    when,
)

from tickerloom.functions.text import has_text
from tickerloom.models.growth import forecast_growth
from tickerloom.operators.asof import asof_join
from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.companies import is_small_cap
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import checkpointed


class Sleeve(NamedTuple):
    """A sub-portfolio whose share of the fund's capital is split evenly across its daily orders."""

    share: float
    orders: int


# The growth sleeve buys in the favoured sectors.
SLEEVES = {
    "trading": Sleeve(share=0.6, orders=18),
    "growth": Sleeve(share=0.3, orders=9),
    "small_cap": Sleeve(share=0.1, orders=3),
}
LEADING_SECTORS = 3


def suggest_orders(
    forecasts: DataFrame, snapshots: DataFrame, favoured_sectors: Sequence[str] = ()
) -> DataFrame:
    """Create orders for the top forecasts per day and sleeve; unallocated capital stays in cash.

    Only stocks with a positive predicted return are bought. Each stock is assigned to one sleeve
    using its company snapshot as of the previous day. If ``favoured_sectors`` is empty, the
    sectors with the highest mean forecast on each day are used.
    """
    profiles = snapshots.select("ticker", "date", "market_sector", "market_cap")
    candidates = checkpointed(asof_join(forecasts, profiles, strict=True))
    if favoured_sectors:
        candidates = candidates.withColumn(
            "is_favoured", col("market_sector").isin(*favoured_sectors)
        )
    else:
        candidates = candidates.join(
            _find_leading_sectors(candidates), ["date", "market_sector"], "left"
        )
    sleeve_name = (
        when(is_small_cap(), "small_cap")
        .when(col("is_favoured"), "growth")
        .otherwise("trading")
    )
    rank_window = Window.partitionBy("date", "sleeve").orderBy(
        desc("predicted_return"), "ticker"
    )
    return (
        candidates.filter((col("predicted_return") > 0) & (col("close") > 0))
        .withColumn("sleeve", sleeve_name)
        .withColumn("sleeve_rank", row_number().over(rank_window))
        # A constant rank limit lets each task keep only its local top rows before the shuffle.
        .filter(col("sleeve_rank") <= max(sleeve.orders for sleeve in SLEEVES.values()))
        .filter(col("sleeve_rank") <= _lookup_sleeve_field("orders"))
        .select(
            "date",
            "sleeve",
            "sleeve_rank",
            "ticker",
            "market_sector",
            col("close").alias("limit_price"),
            (_lookup_sleeve_field("share") / _lookup_sleeve_field("orders")).alias(
                "fund_share"
            ),
            "predicted_return",
            "actual_return",
        )
    )


def order_outcomes(orders: DataFrame) -> DataFrame:
    """Aggregate order counts and the two-session returns of settled orders by month and sleeve.

    ``worst_return`` helps detect a monthly mean distorted by a bad close price.
    """
    actual_return = col("actual_return")
    return orders.groupBy(trunc("date", "month").alias("month"), "sleeve").agg(
        count("*").alias("orders"),
        count(actual_return).alias("settled"),
        avg((actual_return > 0).cast("int")).alias("hit_rate"),
        avg("predicted_return").alias("mean_forecast"),
        avg(actual_return).alias("mean_return"),
        F.min(actual_return).alias("worst_return"),
    )


def forecasts_and_orders(
    market: MarketPlanBuilder, favoured_sectors: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the growth forecasts for the study's last year and the orders derived from them."""
    _, forecasts = forecast_growth(market.prices(), market.dates.holdout_start)
    snapshots = market.profile_history(("market_sector", "market_cap"))
    return forecasts, suggest_orders(forecasts, snapshots, favoured_sectors)


def daily_order_suggestions(
    spark: SparkSession,
    data_dir: str,
    dates: RunDates = DEFAULT_DATES,
    favoured_sectors: Sequence[str] = (),
) -> DataFrame:
    """Suggest up to 30 buys a day, allocated 60% to trading, 30% to favoured sectors, 10% to small caps."""
    _, orders = forecasts_and_orders(
        MarketPlanBuilder.at(spark, data_dir, dates), favoured_sectors
    )
    return orders.drop("actual_return")


def order_backtest(
    spark: SparkSession,
    data_dir: str,
    dates: RunDates = DEFAULT_DATES,
    favoured_sectors: Sequence[str] = (),
) -> DataFrame:
    """Backtest the suggested orders by month and sleeve, before costs."""
    _, orders = forecasts_and_orders(
        MarketPlanBuilder.at(spark, data_dir, dates), favoured_sectors
    )
    return order_outcomes(orders)


def _find_leading_sectors(forecasts: DataFrame) -> DataFrame:
    sector_forecasts = (
        forecasts.filter(has_text("market_sector"))
        .groupBy("date", "market_sector")
        .agg(avg("predicted_return").alias("outlook"))
    )
    rank_window = Window.partitionBy("date").orderBy(desc("outlook"), "market_sector")
    return (
        sector_forecasts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= LEADING_SECTORS)
        .select("date", "market_sector", lit(True).alias("is_favoured"))
    )


def _lookup_sleeve_field(field: str) -> Column:
    values = [getattr(sleeve, field) for sleeve in SLEEVES.values()]
    return map_from_arrays(lit(list(SLEEVES)), lit(values))[col("sleeve")]
