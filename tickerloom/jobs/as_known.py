"""Point-in-time snapshots of the feature table, to reproduce the data available to a model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.bars import get_current_bars
from tickerloom.plans.indicators import features
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import run_concurrently
from tickerloom.warehouse import specs
from tickerloom.warehouse.store import Warehouse

# One intraday timestamp, when bars are incomplete, and one after a quarter's last close.
DEFAULT_AS_OF_TIMESTAMPS = (datetime(2022, 6, 15, 18), datetime(2023, 9, 29, 22))


def compute_features_as_of(market: MarketPlanBuilder, as_of: datetime) -> DataFrame:
    """Compute features using only the bar versions fetched at or before ``as_of``."""
    available_bars = market.landing.read("price_bars").filter(
        col("fetched_at") <= _to_timestamp_ntz_literal(as_of)
    )
    return features(
        get_current_bars(
            available_bars, market.landing.read("watchlist"), market.dates.study
        )
    )


def features_as_known(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
    instants: Sequence[datetime] = DEFAULT_AS_OF_TIMESTAMPS,
) -> DataFrame:
    """Rebuild the feature table as of past timestamps, writing each snapshot to its own table."""
    market = MarketPlanBuilder.at(spark, data_dir, dates)
    warehouse = Warehouse(spark, warehouse_dir)

    def rebuild_snapshot(as_of: datetime) -> DataFrame:
        name = f"features_as_of_{as_of:%Y%m%d_%H%M%S_%f}"
        table = warehouse.table(replace(specs.FEATURES, name=name))
        table.replace(compute_features_as_of(market, as_of))
        return table.read().select(_to_timestamp_ntz_literal(as_of).alias("as_of"), "*")

    steps = [partial(rebuild_snapshot, as_of) for as_of in dict.fromkeys(instants)]
    return reduce(DataFrame.union, run_concurrently(spark, steps))


def _to_timestamp_ntz_literal(timestamp: datetime) -> Column:
    if timestamp.utcoffset():
        raise ValueError(f"give {timestamp} in UTC")
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
