"""Evaluate analyst price targets against realised returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    year,
)

from tickerloom.functions.numbers import growth
from tickerloom.plans.bars import BAR_KEY
from tickerloom.plans.market import MarketPlanBuilder

TARGET_INPUTS = (
    "current_price",
    "target_low_price",
    "target_mean_price",
    "target_high_price",
)
TARGET_HORIZON_DAYS = 365

# Maximum age of an as-of close in calendar days, and the tolerance for comparing returns.
MAX_CLOSE_AGE_DAYS = 7
RETURN_TOLERANCE = 1e-9


def evaluate_price_targets(snapshots: DataFrame, closes: DataFrame) -> DataFrame:
    """Evaluate each target that has a close as of both its snapshot date and one year later.

    Targets and closes are compared as returns, since closes are split-adjusted and targets are
    not. Each snapshot joins to a single row holding an array of all closes needed for its year.
    """
    snapshot_years = sequence(
        year(date_sub("date", TARGET_HORIZON_DAYS)),
        year(date_add("date", MAX_CLOSE_AGE_DAYS)),
    )
    bars_by_year = (
        closes.withColumn("year", explode(snapshot_years))
        .groupBy("ticker", "year")
        .agg(sort_array(collect_list(struct("date", "close"))).alias("bars"))
    )

    def bars_between(start_offset: int, end_offset: int) -> Column:
        return F.filter(
            "bars",
            lambda bar: datediff(bar["date"], "date").between(start_offset, end_offset),
        )

    def close_as_of(offset_days: int) -> Column:
        return try_element_at(
            bars_between(offset_days - MAX_CLOSE_AGE_DAYS, offset_days), lit(-1)
        )["close"]

    low_return, implied_return, high_return = (
        growth(target, "current_price") for target in TARGET_INPUTS[1:]
    )
    actual_return = growth("later", "base")
    in_range = actual_return.between(
        low_return - RETURN_TOLERANCE, high_return + RETURN_TOLERANCE
    )
    direction = expr("if(target_mean_price < current_price, -1, 1)")

    def reaches_target(bar: Column) -> Column:
        return (
            direction * (growth(bar["close"], "base") - implied_return)
            >= -RETURN_TOLERANCE
        )

    return (
        snapshots.filter("current_price > 0 AND target_mean_price > 0")
        .withColumn("year", year("date"))
        .join(bars_by_year, ["ticker", "year"])
        .withColumns(
            {"base": close_as_of(0), "later": close_as_of(TARGET_HORIZON_DAYS)}
        )
        .dropna(subset=["base", "later"])
        .select(
            *BAR_KEY,
            implied_return.alias("implied_return"),
            actual_return.alias("actual_return"),
            when((low_return + high_return).isNotNull(), in_range).alias("in_range"),
            get(F.filter(bars_between(1, TARGET_HORIZON_DAYS), reaches_target), 0)[
                "date"
            ].alias("reached_on"),
        )
    )


def analyst_target_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each analyst price target against the stock's returns over the next 12 months."""
    market = MarketPlanBuilder.at(spark, data_dir)
    return evaluate_price_targets(
        market.profile_history(TARGET_INPUTS), market.traded_closes()
    )
