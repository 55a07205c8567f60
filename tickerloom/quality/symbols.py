"""Symbol coverage checks: which symbols a refresh requires and which of them are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, count, lit, when

from tickerloom.periods import DEFAULT_DATES, Period, RunDates
from tickerloom.plans.bars import has_key
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.plans.proxies import (
    PROXY_KINDS,
    unpivot_proxy_mappings,
    resolve_lookup,
    union_proxy_kinds,
)


def count_symbol_usage(assets: DataFrame) -> DataFrame:
    """Count the companies per kind and proxy symbol, and the symbols in use per kind."""
    mappings = unpivot_proxy_mappings(assets).filter(col("symbol").isNotNull())
    usage = mappings.groupBy("kind", "symbol").agg(count("*").alias("companies"))
    # Window partitions stay small: at most one symbol per row of a manually maintained lookup.
    return usage.withColumn("kind_symbols", count("*").over(Window.partitionBy("kind")))


def find_symbols_without_bars(
    required_symbols: DataFrame, deliveries: DataFrame, period: Period
) -> DataFrame:
    """Return the required (``kind``, ``symbol``) pairs with no bars in the period, and why."""
    feed_symbols = (
        deliveries.filter(has_key())
        .groupBy(col("ticker").alias("symbol"))
        .agg(bool_or(period.holds()).alias("in_period"))
    )
    in_period = col("in_period")
    reason = when(in_period.isNull(), "no_bars").when(~in_period, "outside_period")
    joined = required_symbols.join(feed_symbols, "symbol", "left")
    return joined.select("kind", "symbol", reason.alias("reason")).dropna()


def find_unmapped_names(assets: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the names with no proxy, and whether their lookup entry is missing or blank."""
    unmapped = (
        unpivot_proxy_mappings(assets)
        .filter(col("name").isNotNull() & col("symbol").isNull())
        .groupBy("kind", "name")
        .agg(count("*").alias("companies"))
    )
    lookup_names = lookups.select("kind", "name", lit("blank_symbol").alias("reason"))
    return unmapped.join(lookup_names, ["kind", "name"], "left").fillna(
        "no_line", "reason"
    )


def proxy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ETFs and indices in use, with the number of companies mapped to each."""
    return count_symbol_usage(
        MarketPlanBuilder.at(spark, data_dir).proxies(*PROXY_KINDS)
    )


def skipped_symbols(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """List the stocks and proxies that a refresh skips because they have no bars in its period."""
    market = MarketPlanBuilder.at(spark, data_dir, dates)
    read = market.landing.read
    stocks = (
        read("watchlist")
        .dropna()
        .distinct()
        .selectExpr("'stock' AS kind", "ticker AS symbol")
    )
    proxies = count_symbol_usage(market.proxies(*PROXY_KINDS))
    return find_symbols_without_bars(stocks, read("price_bars"), dates.study).union(
        find_symbols_without_bars(proxies, read("proxy_bars"), dates.proxies)
    )


def unmapped_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sectors, industries and countries without a proxy, to help fill lookup gaps."""
    market = MarketPlanBuilder.at(spark, data_dir)
    lookups = union_proxy_kinds(
        lambda kind: resolve_lookup(market.landing.read(kind.lookup))
    )
    return find_unmapped_names(market.proxies(*PROXY_KINDS), lookups)
