"""Company tables: the latest profile of each company, and one snapshot per fetch day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickerloom.functions.numbers import positive_or_null
from tickerloom.functions.text import has_text
from tickerloom.operators.versions import earliest, latest
from tickerloom.plans.bars import filter_by_symbols
from tickerloom.plans.proxies import ProxyKind, add_proxy_symbol
from tickerloom.sources.profiles import PROFILE_ORDER

FUNDAMENTALS = ("market_cap", "pe_ratio")
SMALL_CAP_LIMIT = 3_000_000_000


def is_small_cap() -> Column:
    """Return whether ``market_cap`` is under three billion, or null if missing or non-positive."""
    return positive_or_null("market_cap") < SMALL_CAP_LIMIT


def daily_snapshots(profiles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the first parseable profile per day for each company on the watchlist.

    Keeping the first ensures that a later fetch never changes a snapshot that is already stored.
    """
    dated_profiles = profiles.withColumn("date", col("fetched_at").cast("date"))
    snapshots = filter_by_symbols(
        earliest(dated_profiles, ("ticker", "date"), PROFILE_ORDER), watchlist
    )
    return snapshots.select(
        "ticker", "date", *profiles.drop("ticker", *PROFILE_ORDER).columns
    )


def fundamentals(snapshots: DataFrame) -> DataFrame:
    """Select each snapshot's market capitalisation and price-earnings ratio, both as doubles."""
    return snapshots.select(
        "ticker", "date", col("market_cap").cast("double"), "pe_ratio"
    )


def versioned_assets(
    profiles: DataFrame, watchlist: DataFrame, lookups: Mapping[ProxyKind, DataFrame]
) -> DataFrame:
    """Return the latest parseable profile for each company on the watchlist.

    Each row includes the full profile, its proxy symbols and its delivery metadata.
    """
    companies = filter_by_symbols(
        latest(profiles, ("ticker",), PROFILE_ORDER), watchlist
    )
    for kind, lookup in lookups.items():
        companies = add_proxy_symbol(companies, kind, lookup)
    return companies.withColumn("updated_at", col("fetched_at").cast("date"))


def assets(
    profiles: DataFrame, watchlist: DataFrame, lookups: Mapping[ProxyKind, DataFrame]
) -> DataFrame:
    """Build the company table: ticker, profile columns, proxy symbols and ``updated_at``."""
    return versioned_assets(profiles, watchlist, lookups).drop(*PROFILE_ORDER)


def join_sectors(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add each ticker's ``market_sector``, dropping rows for companies without one."""
    sectors = companies.filter(has_text("market_sector")).select(
        "ticker", "market_sector"
    )
    return df.join(sectors, "ticker")
