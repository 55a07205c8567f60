"""Hourly health metrics for the bar feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    lit,
    timestamp_add,
)

from tickerloom.operators.pruning import within_days_of
from tickerloom.plans.bars import has_key
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.streaming.runner import StreamJob
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import TableSpec

FEED_LEDGER = TableSpec(
    "feed_ledger",
    "batch_id bigint, bar_id bigint, fetch_day date, hour_start timestamp_ntz, ticker string, "
    "is_late boolean, is_keyless boolean, copies bigint",
    ("batch_id", "bar_id"),
    ordered_by="fetch_day",
)


def build_ledger_entries(deliveries: DataFrame) -> DataFrame:
    """Return each distinct delivery with its fetch hour, quality flags and occurrence count."""
    fetch_day = col("fetched_at").cast("date")
    # date_trunc would convert through the session time zone and lose the hour that DST skips.
    hour_start = timestamp_add(
        "HOUR", hour("fetched_at"), fetch_day.cast("timestamp_ntz")
    )
    return deliveries.groupBy(
        "bar_id",
        fetch_day.alias("fetch_day"),
        hour_start.alias("hour_start"),
        "ticker",
        (fetch_day > col("date")).alias("is_late"),
        (~has_key()).alias("is_keyless"),
    ).agg(count("*").alias("copies"))


def compute_hourly_counts(ledger: DataFrame) -> DataFrame:
    """Compute exact hourly counts. All except ``deliveries`` are deduplicated across batches."""
    bars = ledger.groupBy(
        "hour_start", "ticker", "bar_id", "is_late", "is_keyless"
    ).agg(F.sum("copies").alias("copies"))
    return bars.groupBy("hour_start").agg(
        F.sum("copies").alias("deliveries"),
        count("*").alias("bars"),
        count_distinct("ticker").alias("tickers"),
        count_if("is_late").alias("late_bars"),
        count_if("is_keyless").alias("null_keys"),
    )


class FeedMonitor(StreamJob):
    """Appends each batch to a ledger idempotently and recomputes counts for the affected hours."""

    output = TableSpec(
        "feed_hours",
        "hour_start timestamp_ntz, deliveries bigint, bars bigint, tickers bigint, "
        "late_bars bigint, null_keys bigint",
        ("hour_start",),
    )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        ledger = self.own_table(FEED_LEDGER)
        ledger.compact_if_due()
        is_current_batch = col("batch_id") == batch_id
        batch_entries = build_ledger_entries(batch).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        ledger.append(batch_entries, within=is_current_batch)
        entries = ledger.read()
        # A year has only 8,760 hours. Broadcasting them avoids join skew from a busy hour.
        affected_hours = (
            entries.filter(is_current_batch).select("hour_start").distinct()
        )
        candidate_entries = entries.filter(
            within_days_of(entries.filter(is_current_batch), "fetch_day")
        )
        affected_entries = candidate_entries.join(
            broadcast(affected_hours), "hour_start", "left_semi"
        )
        self.table.upsert(compute_hourly_counts(affected_entries))


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Monitor the bar feed's hourly volume, duplicates, late bars and missing keys."""
    return FeedMonitor(
        MarketPlanBuilder.at(spark, data_dir), Warehouse(spark, warehouse_dir)
    ).run()
