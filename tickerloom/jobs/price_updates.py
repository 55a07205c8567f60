"""Write strategies for an existing prices table: append-or-reject, insert-only and upsert.

All three process the entire feed, with no watchlist or period filter.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tickerloom.jobs.loader import Loader
from tickerloom.plans.bars import BAR_KEY, get_latest_deliveries, with_finite_values
from tickerloom.session import checkpointed
from tickerloom.sources.landing import BAR_VALUES, LandingReader
from tickerloom.warehouse import specs
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import Table

log = logging.getLogger(__name__)


def bootstrap_prices_table(landing: LandingReader, warehouse: Warehouse) -> Table:
    """Return the prices table, seeding it from any landed ``stored_prices`` if never written."""
    prices = warehouse.table(specs.PRICES)
    prices.create()
    if not prices.batches() and landing.has("stored_prices"):
        prices.append(with_finite_values(landing.read("stored_prices")))
    return prices


def append_atomic_ticker_batches(prices: Table, incoming_df: DataFrame) -> DataFrame:
    """Append each ticker's bars atomically and return the status of every ticker.

    A null date or an existing key rejects that ticker's batch without affecting other tickers.
    """
    existing_keys = prices.read().select(*BAR_KEY, lit(True).alias("stored"))
    joined_df = checkpointed(
        incoming_df.withColumn("offered", lit(True)).join(
            existing_keys, list(BAR_KEY), "full"
        )
    )
    counts = joined_df.groupBy("ticker").agg(
        count("stored").alias("stored_rows"),
        count("offered").alias("batch_rows"),
        count_if(col("date").isNull()).alias("null_keys"),
        count_if(col("stored") & col("offered")).alias("clashes"),
    )
    status_df = counts.withColumn(
        "status",
        when(col("batch_rows") == 0, "no_batch")
        .when(col("null_keys") + col("clashes") > 0, "rejected")
        .otherwise("appended"),
    )
    prices.append(
        joined_df.join(status_df.filter("status = 'appended'"), "ticker", "left_semi")
    )
    return status_df


def merge_bars(prices: Table, bars: DataFrame) -> DataFrame:
    """Upsert new or changed bars and return the ``action`` for each incoming key."""
    existing_df = prices.read().select(*BAR_KEY, struct(*BAR_VALUES).alias("stored"))
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored").eqNullSafe(struct(*BAR_VALUES)), "unchanged")
        .otherwise("updated")
    )
    diff_df = bars.join(existing_df, list(BAR_KEY), "left").withColumn("action", action)
    diff_df = checkpointed(diff_df.drop("stored"))
    prices.upsert(diff_df.filter("action != 'unchanged'"))
    return diff_df.select(*BAR_KEY, "action")


def append_prices_or_reject(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each ticker's batch unless it has a null or existing key; report status per ticker."""
    landing = LandingReader(spark, data_dir)
    prices = bootstrap_prices_table(landing, Warehouse(spark, warehouse_dir))
    incoming_df = get_latest_deliveries(
        landing.read("price_bars").filter(col("ticker").isNotNull())
    )
    status_df = append_atomic_ticker_batches(
        prices, incoming_df.select(*BAR_KEY, *BAR_VALUES)
    )
    final_counts = prices.read().groupBy("ticker").agg(count("*").alias("final_rows"))
    return status_df.join(final_counts, "ticker", "left").fillna(0, "final_rows")


def append_new_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append bars with new keys to the prices table, leaving existing rows unchanged.

    Returns the table, with the ``origin`` of each row.
    """
    loader = Loader.at(spark, data_dir, warehouse_dir)
    prices = bootstrap_prices_table(loader.market.landing, loader.warehouse)
    existing_df = prices.read()
    existing_batches = prices.batches()
    bars = checkpointed(loader.market.current_bars())
    num_appended, num_incoming, num_rejected = loader.run(
        lambda: prices.append(bars), bars.count, loader.keyless_bars
    )
    log.info(
        "prices: %d appended, %d skipped, %d refused",
        num_appended,
        num_incoming - num_appended,
        num_rejected,
    )
    appended_df = prices.read_batches(prices.batches()[len(existing_batches) :])
    return existing_df.withColumn("origin", lit("stored")).unionByName(
        appended_df.withColumn("origin", lit("appended"))
    )


def upsert_restated_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert corrected and restated bars into the prices table, writing only new or changed rows.

    Returns the table, with the ``action`` taken on each row.
    """
    loader = Loader.at(spark, data_dir, warehouse_dir)
    prices = bootstrap_prices_table(loader.market.landing, loader.warehouse)
    actions = merge_bars(prices, loader.market.current_bars())
    return (
        prices.read().join(actions, list(BAR_KEY), "left").fillna("retained", "action")
    )
