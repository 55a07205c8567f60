"""Test that streaming output is independent of arrival order, batching and interruptions."""

from __future__ import annotations

import os
import time
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_sql
from tickerloom.definitions import definition
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.sources.landing import LandingReader
from tickerloom.streaming import runner
from tickerloom.streaming.bars import LIVE_KEYLESS_BARS, PriceStream
from tickerloom.streaming.companies import LIVE_UNREADABLE_PROFILES
from tickerloom.streaming.monitor import FEED_LEDGER, FeedMonitor

NUM_FEED_BATCHES = 3
QUARANTINED = {
    "stream_prices": (LIVE_KEYLESS_BARS, 4),
    "stream_assets": (LIVE_UNREADABLE_PROFILES, 8),
}


def land_feed_batches(
    market: MarketPlanBuilder, source_dir: str, batch_ids: Iterable[int]
) -> None:
    """Land the given batches of each feed, split round-robin so versions arrive out of order."""
    for feed, landing_dir in market.landing.elsewhere.items():
        rows = pq.read_table(f"{source_dir}/{feed}.parquet")
        Path(landing_dir).mkdir(exist_ok=True)
        for batch_id in batch_ids:
            staging_path = Path(landing_dir, f"_{batch_id}")
            pq.write_table(
                rows.take(list(range(batch_id, len(rows), NUM_FEED_BATCHES))),
                staging_path,
            )
            # Give later files earlier modification times, as when a backlog is copied in.
            os.utime(staging_path, (10**9 - batch_id * 10**7,) * 2)
            staging_path.rename(f"{landing_dir}/{batch_id}.parquet")


def make_streaming_market(
    spark, source_dir: str, landing_dir: Path, feeds: Iterable[str]
) -> MarketPlanBuilder:
    """Create a plan builder that reads ``feeds`` from ``landing_dir``, to be populated later."""
    return MarketPlanBuilder(
        LandingReader(
            spark, source_dir, {feed: str(landing_dir / feed) for feed in feeds}
        )
    )


def inject_crash_after_batch(job, last_batch_id: int):
    """Patch the job to fail after writing the given batch but before Spark commits it."""
    original_apply = job.apply

    def apply_then_fail(batch, batch_id):
        original_apply(batch, batch_id)
        if batch_id == last_batch_id:
            raise ConnectionError("staged outage")

    job.apply = apply_then_fail
    return job


def test_backlog_is_batched_by_size_and_not_reprocessed(
    spark, awkward_dir, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", 1)
    market = make_streaming_market(spark, awkward_dir, tmp_path, FeedMonitor.feeds)
    land_feed_batches(market, awkward_dir, range(NUM_FEED_BATCHES))
    expected = run_sql(awkward_dir, definition("stream_feed_monitor"))
    for _ in range(2):
        assert_same_rows(FeedMonitor(market, warehouse).run(), expected)
        assert len(warehouse.table(FEED_LEDGER).batches()) == NUM_FEED_BATCHES


def test_missing_feed_raises_file_not_found(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="price_bars"):
        PriceStream(MarketPlanBuilder.at(spark, str(tmp_path)), warehouse).run()
