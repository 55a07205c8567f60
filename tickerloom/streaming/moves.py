"""Streaming jobs for intraday moves: surge alerts and returns relative to each country's index."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickerloom.functions.numbers import growth, positive_or_null
from tickerloom.operators.pruning import not_before, within_days_of
from tickerloom.operators.skew import broadcast_if_small
from tickerloom.operators.versions import earliest, latest
from tickerloom.plans.bars import BAR_KEY, DELIVERY_ORDER, has_key, is_surge
from tickerloom.plans.companies import is_small_cap
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.plans.proxies import MARKET, join_market_index
from tickerloom.session import checkpointed, run_concurrently
from tickerloom.streaming.runner import StreamJob
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import Table, TableSpec

STOCK_MOVES = TableSpec(
    "live_stock_moves",
    "ticker string, date date, move double, fetched_at timestamp_ntz, bar_id bigint",
    BAR_KEY,
    precedence=DELIVERY_ORDER,
    ordered_by="date",
)
INDEX_MOVES = replace(STOCK_MOVES, name="live_index_moves")


def intraday_move() -> Column:
    """Compute the open-to-close return; null unless both prices are positive numbers."""
    return growth(positive_or_null("close"), positive_or_null("open"))


class SurgeAlertStream(StreamJob):
    """Records the first surge per ticker and date. Corrections never retract an alert."""

    output = TableSpec(
        "surge_alerts",
        "ticker string, date date, alerted_at timestamp_ntz, open double, close double, "
        "gain double, small_cap boolean, bar_id bigint",
        BAR_KEY,
        precedence=("alerted_at", "bar_id"),
        keep_earliest=True,
    )
    bookkeeping = ("bar_id",)

    def __init__(self, market: MarketPlanBuilder, warehouse: Warehouse) -> None:
        super().__init__(market, warehouse)
        small_cap_flags = market.companies("market_cap").select(
            "ticker", is_small_cap().alias("small_cap")
        )
        self._sizes = checkpointed(small_cap_flags)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        gains = batch.withColumns(
            {"gain": intraday_move(), "alerted_at": col("fetched_at")}
        )
        first_surges = earliest(
            gains.filter(has_key() & is_surge("gain")), BAR_KEY, self.output.precedence
        )
        self.table.upsert(first_surges.join(self._sizes, "ticker", "left"))


class MarketRelativeStream(StreamJob):
    """Joins stock moves to index moves. Either side may arrive first or be corrected later."""

    feeds = ("price_bars", "proxy_bars")
    output = TableSpec(
        "market_relative_moves",
        "ticker string, date date, market_index string, "
        "stock_move double, market_move double, excess_move double",
        BAR_KEY,
    )

    def __init__(self, market: MarketPlanBuilder, warehouse: Warehouse) -> None:
        super().__init__(market, warehouse)
        index_lookup = market.proxies(MARKET).select("ticker", "market_index").dropna()
        self._assets = broadcast_if_small(checkpointed(index_lookup))
        self._stocks, self._indices = self.own_table(STOCK_MOVES), self.own_table(
            INDEX_MOVES
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        stock_keys, index_keys = run_concurrently(
            self.warehouse.spark,
            [
                partial(_upsert_moves, table, batch.filter(col("feed") == feed))
                for table, feed in zip((self._stocks, self._indices), self.feeds)
            ],
        )

        start_dates = stock_keys.groupBy("ticker").agg(F.min("date").alias("since"))
        prune_by_start_date, index_date_filter, batch_date_filter = run_concurrently(
            self.warehouse.spark,
            [
                partial(not_before, start_dates),
                partial(within_days_of, index_keys),
                partial(within_days_of, stock_keys.union(index_keys)),
            ],
        )

        def filter_affected_moves(stock_moves: DataFrame) -> DataFrame:
            index_join_key = ["market_index", "date"]
            updated_indices = index_keys.toDF(*index_join_key).withColumn(
                "by_index", lit(True)
            )
            return (
                stock_moves.filter(index_date_filter)
                .union(prune_by_start_date(stock_moves.filter(~index_date_filter)))
                .join(self._assets, "ticker")
                .join(
                    stock_keys.withColumn("by_stock", lit(True)), list(BAR_KEY), "left"
                )
                .join(updated_indices, index_join_key, "left")
                .filter("by_stock OR by_index")
                .select(*stock_moves.columns)
            )

        # Re-read both sides from their tables, as a batch row may be older than the stored version.
        index_moves = self._indices.read(lambda moves: moves.filter(batch_date_filter))
        joined_moves = join_market_index(
            self._stocks.read(filter_affected_moves).selectExpr(
                *BAR_KEY, "move AS stock_move"
            ),
            index_moves.selectExpr(*BAR_KEY, "move AS market_move"),
            self._assets,
        )
        excess_move = col("stock_move") - col("market_move")
        self.table.upsert(
            joined_moves.withColumn("excess_move", excess_move),
            deleted=excess_move.isNull(),
        )


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Emit one alert per ticker and date when the live price is 25 percent above the open."""
    return SurgeAlertStream(
        MarketPlanBuilder.at(spark, data_dir), Warehouse(spark, warehouse_dir)
    ).run()


def stream_market_relative(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the live stock and index feeds to compute each stock's excess return over its market."""
    return MarketRelativeStream(
        MarketPlanBuilder.at(spark, data_dir), Warehouse(spark, warehouse_dir)
    ).run()


def _upsert_moves(table: Table, deliveries: DataFrame) -> DataFrame:
    """Upsert the move of each bar's latest delivery, and return the keys of those bars."""
    valid_deliveries = deliveries.filter(has_key())
    moves = valid_deliveries.select(
        *BAR_KEY, intraday_move().alias("move"), *DELIVERY_ORDER
    )
    return table.upsert(latest(moves, BAR_KEY, DELIVERY_ORDER)).select(*BAR_KEY)
