"""Streaming jobs that maintain prices, features and labels from the live bar feed."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.increments import apply_increment
from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.bars import (
    BAR_KEY,
    DELIVERY_ORDER,
    has_key,
    get_latest_deliveries,
    filter_by_symbols,
)
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.plans.repairs import FEATURE_ROWS, TARGET_ROWS, Derivation
from tickerloom.session import run_concurrently
from tickerloom.sources.landing import BAR_SCHEMA
from tickerloom.streaming.runner import StreamJob
from tickerloom.warehouse import specs
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import TableSpec

LIVE_PRICES = TableSpec(
    "live_prices",
    f"{BAR_SCHEMA}, fetched_at timestamp_ntz, bar_id bigint",
    BAR_KEY,
    precedence=DELIVERY_ORDER,
    ordered_by="date",
    history=True,
)
LIVE_KEYLESS_BARS = replace(specs.KEYLESS_BARS, name="quarantined_live_bars")


class PriceStream(StreamJob):
    """Upserts the latest delivery per ticker and date, and quarantines rows with a missing key."""

    output = LIVE_PRICES

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        latest_bars = get_latest_deliveries(batch.filter(has_key()))
        keyless_bars = batch.filter(~has_key())
        run_concurrently(
            self.warehouse.spark,
            [
                partial(self.table.upsert, latest_bars),
                partial(
                    self.warehouse.quarantine,
                    LIVE_KEYLESS_BARS,
                    keyless_bars.distinct(),
                ),
            ],
        )


class DerivedStream(StreamJob):
    """Maintains a table derived from watchlist bars, recomputing the rows each batch affects."""

    derivation: ClassVar[Derivation]

    def __init__(self, market: MarketPlanBuilder, warehouse: Warehouse) -> None:
        super().__init__(market, warehouse)
        self._bars = self.own_table(
            replace(LIVE_PRICES, name=f"{self.output.name}_bars")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        study_bars = get_latest_deliveries(
            batch.filter(has_key() & self.market.dates.study.holds())
        )
        watchlist_bars = filter_by_symbols(
            study_bars, self.market.landing.read("watchlist")
        )
        apply_increment(self._bars, self.table, self.derivation, watchlist_bars)


class FeatureStream(DerivedStream):
    """Maintains the twelve technical indicators."""

    output = replace(specs.FEATURES, name="live_features")
    derivation = FEATURE_ROWS


class TargetStream(DerivedStream):
    """Maintains the labels, emitting each once twenty subsequent bars have arrived."""

    output = replace(specs.TARGETS, name="live_targets", mirrored=False)
    derivation = TARGET_ROWS


def stream_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert partial, corrected and late bars from the feed into a keyed prices table."""
    return PriceStream(
        MarketPlanBuilder.at(spark, data_dir), Warehouse(spark, warehouse_dir)
    ).run()


def stream_features(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
) -> DataFrame:
    """Maintain the indicators as bars arrive, recomputing them after late or restated bars."""
    market = MarketPlanBuilder.at(spark, data_dir, dates)
    return FeatureStream(market, Warehouse(spark, warehouse_dir)).run()


def stream_targets(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
) -> DataFrame:
    """Emit each day's labels after twenty more trading days, and update them when bars change."""
    market = MarketPlanBuilder.at(spark, data_dir, dates)
    return TargetStream(market, Warehouse(spark, warehouse_dir)).run()
