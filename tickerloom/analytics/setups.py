"""Nearest-neighbour search for historical setups in other stocks similar to a stock's latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lead

from tickerloom.operators.neighbours import (
    AXES,
    CELL_ROWS,
    find_nearest_earlier_neighbours,
)
from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.bars import BAR_KEY, ticker_date_window
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import checkpointed

NUM_NEIGHBOURS = 10

# Features that define a setup, each scaled to approximately unit range.
SETUP_FEATURE_EXPRS = (
    "bb_position",
    "rsi_14 / 100",
    "10 * `return`",
    "10 * volatility",
)


def find_similar_setups(
    examples: DataFrame,
    num_neighbours: int = NUM_NEIGHBOURS,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Find the nearest earlier labelled rows of other tickers for each ticker's latest features."""
    points = checkpointed(
        examples.select(
            *BAR_KEY,
            *[
                expr(feature_expr).alias(axis)
                for axis, feature_expr in zip(AXES, SETUP_FEATURE_EXPRS)
            ],
            col("future_return_20d").alias("outcome"),
            lead("date").over(ticker_date_window()).isNull().alias("is_latest"),
        )
    )
    candidates = points.filter(col("outcome").isNotNull()).drop("is_latest")
    return find_nearest_earlier_neighbours(
        points.filter("is_latest"), candidates, num_neighbours, cell_rows
    ).select(
        *BAR_KEY,
        "match_rank",
        "match_ticker",
        "match_date",
        "distance",
        col("outcome").alias("future_return_20d"),
    )


def approx_similar_setups(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Find ten past setups in other stocks similar to each stock's latest, with forward returns."""
    return find_similar_setups(MarketPlanBuilder.at(spark, data_dir, dates).examples())
