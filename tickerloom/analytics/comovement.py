"""Stock co-movement: correlated peers, connected components and market factor loadings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    stddev_samp,
    transform,
    try_divide,
    zeroifnull,
)

from tickerloom.functions.text import has_text
from tickerloom.operators.components import component_roots
from tickerloom.operators.correlation import (
    TilingConfig,
    best_partners,
    grouped_series,
    find_correlation_edges,
)
from tickerloom.operators.series import pack_series
from tickerloom.operators.spectrum import leading_loadings
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import checkpointed

MIN_RETURNS = 60
NUM_PEERS = 5
LINK_CORRELATION_THRESHOLD = 0.6


def find_top_correlated_peers(
    returns: DataFrame, companies: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return each company's five most correlated peers within its industry."""
    top_peers = best_partners(
        _group_returns_by_industry(returns, companies), NUM_PEERS, MIN_RETURNS, tiling
    )
    return top_peers.withColumnRenamed("group", "industry")


def find_correlation_components(
    returns: DataFrame, companies: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Assign each company to a connected component of strongly correlated industry peers."""
    series = _group_returns_by_industry(returns, companies)
    edges = checkpointed(
        find_correlation_edges(series, LINK_CORRELATION_THRESHOLD, MIN_RETURNS, tiling)
    )
    roots = component_roots(edges.select("ticker", "root")).toDF("ticker", "group_id")
    non_root_counts = roots.groupBy("group_id").agg(count("*").alias("followers"))
    degrees = edges.groupBy("ticker").agg(F.sum("links").alias("links"))
    return (
        companies.join(roots, "ticker", "left")
        .join(degrees, "ticker", "left")
        .withColumn("group_id", coalesce("group_id", "ticker"))
        .join(non_root_counts, "group_id", "left")
        .select(
            "ticker",
            "group_id",
            (zeroifnull("followers") + 1).alias("group_size"),
            zeroifnull("links").alias("links"),
        )
    )


def compute_factor_loadings(returns: DataFrame) -> DataFrame:
    """Compute each stock's loading on the first principal component of standardised returns."""
    day_return = col("day_return")
    series = pack_series(
        returns,
        "day_return",
        avg(day_return).alias("mean"),
        stddev_samp(day_return).alias("deviation"),
        ((count("*") >= MIN_RETURNS) & (F.min(day_return) < F.max(day_return))).alias(
            "is_usable"
        ),
    ).filter("is_usable")
    z_scores = transform("values", lambda x: try_divide(x - col("mean"), "deviation"))
    return leading_loadings(series.withColumn("values", z_scores))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's top five industry peers by daily return correlation."""
    market = MarketPlanBuilder.at(spark, data_dir)
    return find_top_correlated_peers(
        market.daily_returns(), checkpointed(market.companies("industry"))
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks into connected components linked by strongly correlated returns."""
    market = MarketPlanBuilder.at(spark, data_dir)
    return find_correlation_components(
        market.daily_returns(), checkpointed(market.companies("industry"))
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's loading on the dominant common factor of daily returns."""
    return compute_factor_loadings(
        MarketPlanBuilder.at(spark, data_dir).daily_returns()
    )


def _group_returns_by_industry(returns: DataFrame, companies: DataFrame) -> DataFrame:
    groups = companies.filter(has_text("industry")).selectExpr(
        "ticker", "industry AS group"
    )
    return grouped_series(returns, "day_return", groups)
