"""Idempotent jobs that each load one table and return its stored contents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.loader import Loader
from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.proxies import (
    INDUSTRY,
    MARKET,
    PROXY_KINDS,
    SECTOR,
    ProxyKind,
    get_proxy_kind,
    union_proxy_kinds,
)
from tickerloom.warehouse import specs


def load_prices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
) -> DataFrame:
    """Load the latest version of each watchlist ticker's daily bars in the study period.

    NaN and infinite values become null. Records with a missing ticker or date are quarantined.
    """
    loader = Loader.at(spark, data_dir, warehouse_dir, dates)
    loader.run(loader.prices, loader.keyless_bars)
    return loader.warehouse.read(specs.PRICES)


def stock_features(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
) -> DataFrame:
    """Compute and store twelve technical indicators per watchlist ticker and trading day.

    The period filter is applied before the window functions, so each ticker's first 49 bars in
    the period are used only for warm-up.
    """
    loader = Loader.at(spark, data_dir, warehouse_dir, dates)
    loader.features(loader.market.prices())
    return loader.warehouse.read(specs.FEATURES)


def stock_targets(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
) -> DataFrame:
    """Store 5- and 20-trading-day forward returns and directions per watchlist ticker and day.

    Both returns are required, so each ticker's last 20 bars in the period produce no rows.
    """
    loader = Loader.at(spark, data_dir, warehouse_dir, dates)
    loader.targets(loader.market.prices(("close",)))
    return loader.warehouse.read(specs.TARGETS)


def load_fundamentals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load market capitalisation and price-earnings ratio per watchlist ticker and fetch date."""
    loader = Loader.at(spark, data_dir, warehouse_dir)
    loader.run(loader.fundamentals, loader.unreadable_profiles)
    return loader.warehouse.read(specs.FUNDAMENTALS)


def profile_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all profile fields per watchlist ticker and fetch date to preserve rating history."""
    loader = Loader.at(spark, data_dir, warehouse_dir)
    loader.run(loader.profile_history, loader.unreadable_profiles)
    return loader.warehouse.read(specs.PROFILE_HISTORY)


def load_assets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each watchlist company's latest parseable profile with its three proxy symbols."""
    loader = Loader.at(spark, data_dir, warehouse_dir)
    loader.run(loader.assets, loader.unreadable_profiles)
    return loader.warehouse.read(specs.ASSETS)


def macro_dataset(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
) -> DataFrame:
    """Load inflation, interest rate and volatility index for the dates that have all three.

    The monthly series are dated the 1st, so only months that start on a trading day appear.
    """
    loader = Loader.at(spark, data_dir, warehouse_dir, dates)
    loader.run(loader.macro, loader.undated_observations)
    return loader.warehouse.read(specs.MACRO)


def load_sector_prices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
) -> DataFrame:
    """Load the trailing three years of close and volume for the sector funds in use."""
    return _load_proxy_prices(Loader.at(spark, data_dir, warehouse_dir, dates), SECTOR)


def load_industry_prices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
) -> DataFrame:
    """Load the trailing three years of close and volume for the industry funds in use."""
    return _load_proxy_prices(
        Loader.at(spark, data_dir, warehouse_dir, dates), INDUSTRY
    )


def load_market_prices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
) -> DataFrame:
    """Load the trailing three years of close and volume for the country indices in use."""
    return _load_proxy_prices(Loader.at(spark, data_dir, warehouse_dir, dates), MARKET)


def proxy_features(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
    kinds: Sequence[str] = ("sector", "industry", "market"),
) -> DataFrame:
    """Store the twelve indicators for the funds and indices in use, in one table per proxy kind."""
    selected_kinds = [get_proxy_kind(name) for name in dict.fromkeys(kinds)]
    loader = Loader.at(spark, data_dir, warehouse_dir, dates)
    loader.assets()
    loader.run(*[partial(loader.proxy_features, kind) for kind in selected_kinds])
    return union_proxy_kinds(
        lambda kind: loader.warehouse.read(specs.PROXY_FEATURES[kind]), selected_kinds
    )


def _load_proxy_prices(loader: Loader, kind: ProxyKind) -> DataFrame:
    if all(loader.market.landing.has(proxy_kind.lookup) for proxy_kind in PROXY_KINDS):
        loader.assets()
    else:
        # Later loads skip existing companies, so keep rows with missing symbols out of ``assets``.
        loader = replace(loader, companies=specs.ASSETS_BY_KIND[kind])
        loader.warehouse.append(loader.companies, loader.market.proxies(kind))
    loader.proxy_prices(kind)
    return loader.warehouse.read(specs.PROXY_PRICES[kind])
