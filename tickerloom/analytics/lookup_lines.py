"""Evaluate how well each manually maintained lookup entry fits the companies mapped to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
)

from tickerloom.functions.numbers import round_half_away_from_zero
from tickerloom.functions.text import trim_to_null
from tickerloom.operators.skew import broadcast_if_small
from tickerloom.plans.bars import filter_by_symbols
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.plans.proxies import (
    PROXY_KINDS,
    unpivot_proxy_mappings,
    union_proxy_kinds,
)
from tickerloom.session import checkpointed

MIN_OVERLAP_DAYS = 60

_LOOKUP_KEY = ["kind", "name"]


def compute_lookup_fit_metrics(
    entries: DataFrame, members: DataFrame, returns: DataFrame, proxy_returns: DataFrame
) -> DataFrame:
    """Compute mean company fit per entry, for its own symbol and the best one in its lookup table.

    ``members`` holds each company's ``name`` per ``kind``. If a name has duplicate entries, its
    companies are assigned only to the first.
    """
    symbols = broadcast_if_small(
        checkpointed(entries.select("kind", "symbol").dropna().distinct())
    )
    candidate_returns = filter_by_symbols(
        proxy_returns, symbols.withColumnRenamed("symbol", "ticker")
    )
    fit_metrics = checkpointed(
        compute_company_fit_metrics(
            filter_by_symbols(returns, members), candidate_returns
        )
        .join(symbols, "symbol")
        .join(members, ["ticker", "kind"])
        .groupBy(*_LOOKUP_KEY, "symbol")
        .agg(
            count("*").alias("measured"),
            avg("correlation").alias("correlation"),
            avg("tracking_error").alias("tracking_error"),
        )
    )
    best_fit = F.min(
        struct(-round_half_away_from_zero("correlation", 9), "symbol", "correlation")
    )
    best_symbols = fit_metrics.groupBy(*_LOOKUP_KEY).agg(
        best_fit["symbol"].alias("best_symbol"),
        best_fit["correlation"].alias("best_correlation"),
    )
    first_entry = F.min(struct("line_no", "symbol")).alias("first")
    entry_metrics = (
        entries.groupBy(*_LOOKUP_KEY)
        .agg(first_entry)
        .select(*_LOOKUP_KEY, "first.*")
        .join(
            members.groupBy(*_LOOKUP_KEY).agg(count("*").alias("companies")),
            _LOOKUP_KEY,
        )
        .join(fit_metrics, [*_LOOKUP_KEY, "symbol"], "left")
        .join(best_symbols, _LOOKUP_KEY, "left")
    )
    result_df = entries.join(
        entry_metrics.drop("name", "symbol"), ["kind", "line_no"], "left"
    )
    return result_df.fillna(0, ["companies", "measured"])


def compute_company_fit_metrics(
    returns: DataFrame, proxy_returns: DataFrame
) -> DataFrame:
    """Compute ``correlation`` and ``tracking_error`` for each comparable stock and ``symbol`` pair.

    Returns are already partitioned by ticker, so as long as the proxies can be broadcast, the
    joined rows are aggregated within each partition without a shuffle.
    """
    stock_return = col("day_return")
    proxy_return = col("proxy_return")
    proxies = proxy_returns.selectExpr(
        "ticker AS symbol", "date", "day_return AS proxy_return"
    )
    both_vary = (F.min(stock_return) < F.max(stock_return)) & (
        F.min(proxy_return) < F.max(proxy_return)
    )
    stddev_product = stddev_pop(stock_return) * stddev_pop(proxy_return)
    return (
        returns.join(broadcast_if_small(checkpointed(proxies)), "date")
        .groupBy("ticker", "symbol")
        .agg(
            try_divide(covar_pop(stock_return, proxy_return), stddev_product).alias(
                "correlation"
            ),
            stddev_samp(stock_return - proxy_return).alias("tracking_error"),
            (both_vary & (count("*") >= MIN_OVERLAP_DAYS)).alias("is_comparable"),
        )
        .filter("is_comparable")
        .drop("is_comparable")
    )


def lookup_line_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each lookup entry by how well its proxy tracks its companies' daily returns."""
    market = MarketPlanBuilder.at(spark, data_dir)
    lookups = market.lookups()
    entries = union_proxy_kinds(
        lambda kind: lookups[kind].toDF("line_no", "name", "symbol")
    )
    return compute_lookup_fit_metrics(
        entries.withColumn("symbol", trim_to_null("symbol")),
        checkpointed(
            unpivot_proxy_mappings(market.proxies(*PROXY_KINDS), "ticker").drop(
                "symbol"
            )
        ),
        market.daily_returns(),
        market.daily_returns("proxy_bars"),
    )
