"""Streaming job that maintains the company table from the profile feed."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans.companies import versioned_assets
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import run_concurrently
from tickerloom.sources.profiles import (
    PROFILE_ORDER,
    parse_valid_profiles,
    unreadable_profiles,
)
from tickerloom.streaming.runner import StreamJob
from tickerloom.warehouse import specs
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import TableSpec

LIVE_UNREADABLE_PROFILES = replace(
    specs.UNREADABLE_PROFILES, name="quarantined_live_profiles"
)


class AssetStream(StreamJob):
    """Upserts the latest valid profile of each watchlist company, with its delivery metadata."""

    feeds = ("company_profiles",)
    output = TableSpec(
        "live_assets",
        f"{specs.ASSETS.schema}, fetched_at timestamp_ntz, profile_id bigint",
        specs.ASSETS.key,
        precedence=PROFILE_ORDER,
    )
    bookkeeping = PROFILE_ORDER

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        watchlist = self.market.landing.read("watchlist")
        assets = versioned_assets(
            parse_valid_profiles(batch), watchlist, self.market.lookups()
        )
        malformed_profiles = unreadable_profiles(batch)
        run_concurrently(
            self.warehouse.spark,
            [
                partial(self.table.upsert, assets),
                partial(
                    self.warehouse.quarantine,
                    LIVE_UNREADABLE_PROFILES,
                    malformed_profiles,
                ),
            ],
        )


def stream_assets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the company table and its proxy symbols as profile documents arrive."""
    return AssetStream(
        MarketPlanBuilder.at(spark, data_dir), Warehouse(spark, warehouse_dir)
    ).run()
