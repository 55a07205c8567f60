"""Command-line entry point for long-running streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.streaming.bars import FeatureStream, PriceStream, TargetStream
from tickerloom.streaming.companies import AssetStream
from tickerloom.streaming.monitor import FeedMonitor
from tickerloom.streaming.moves import MarketRelativeStream, SurgeAlertStream
from tickerloom.warehouse.store import Warehouse

# Stream classes, keyed by the name of the corresponding run-once job.
STREAMS = {
    "stream_prices": PriceStream,
    "stream_features": FeatureStream,
    "stream_targets": TargetStream,
    "stream_assets": AssetStream,
    "stream_feed_monitor": FeedMonitor,
    "stream_surge_alerts": SurgeAlertStream,
    "stream_market_relative": MarketRelativeStream,
}


def run_continuous_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    stream: str,
    interval: str = "1 minute",
    dates: RunDates = DEFAULT_DATES,
) -> DataFrame:
    """Run a stream until it is stopped, polling for new files at each interval.

    It shares a checkpoint with the run-once job of the same name, so either resumes from the other.
    """
    if stream not in STREAMS:
        raise ValueError(f"unknown stream {stream!r}; choose from {', '.join(STREAMS)}")
    job = STREAMS[stream](
        MarketPlanBuilder.at(spark, data_dir, dates), Warehouse(spark, warehouse_dir)
    )
    return job.run(interval)
