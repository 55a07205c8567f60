"""A single-day batch does not scan the full history of the stored tables."""

from __future__ import annotations

import re
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from tests.frames import DAYS, closes, collect_sorted_rows
from tests.markets import BarFeedBuilder
from tickerloom.operators.pruning import not_before
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import create_literal_df
from tickerloom.sources.landing import DELIVERY_SCHEMA
from tickerloom.streaming.live import STREAMS
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import KeyViolation, Table, TableSpec

TODAY = DAYS[400]
CLOSES = TableSpec(
    "closes",
    "ticker string, date date, close double",
    ("ticker", "date"),
    ordered_by="date",
)


@pytest.fixture
def session(spark):
    """Return a session that prints query plans without truncating scan metadata."""
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return verbose_session


@pytest.fixture
def scans_of(monkeypatch, capsys):
    """Return a helper that runs a step and lists a table's pushed filters per scan in its writes."""
    original_publish = Table._publish

    def explain_and_publish(table, kind, df):
        df.explain()
        return original_publish(table, kind, df)

    def capture_pushed_filters(table_name: str, step) -> list[str]:
        monkeypatch.setattr(Table, "_publish", explain_and_publish)
        step()
        pattern = rf"tables/{table_name}/00000001.*PushedFilters: \[(.*)\], ReadSchema"
        return re.findall(pattern, capsys.readouterr().out)

    return capture_pushed_filters


@pytest.mark.parametrize(
    ("stream", "stored", "bound"),
    [
        ("stream_features", "live_features_bars", f"date,{TODAY - timedelta(98)}"),
        ("stream_targets", "live_targets_bars", f"date,{TODAY - timedelta(40)}"),
        ("stream_market_relative", "live_stock_moves", f"date,{TODAY}"),
        ("stream_feed_monitor", "feed_ledger", f"fetch_day,{TODAY}"),
    ],
)
def test_stream_scans_push_down_date_lower_bound(
    session, awkward_dir, scans_of, stream, stored, bound
):
    feed = BarFeedBuilder()
    for ticker in ("LONG0", "^IDX"):
        feed.series(ticker, DAYS, [10.0 + i * i % 7 for i in range(401)])
    source = expr("if(ticker = '^IDX', 'proxy_bars', 'price_bars')")
    bars_df = create_literal_df(session, feed.rows, DELIVERY_SCHEMA).withColumn(
        "feed", source
    )
    job = STREAMS[stream](
        MarketPlanBuilder.at(session, awkward_dir), Warehouse(session)
    )
    job.apply(bars_df.filter(col("date") < TODAY), 0)
    filters = scans_of(
        stored, lambda: job.apply(bars_df.filter(col("date") == TODAY), 1)
    )
    history_filters = [
        pushed for pushed in filters if "EqualTo(batch_id,1)" not in pushed
    ]
    assert history_filters and all(
        f"GreaterThanOrEqual({bound})" in pushed for pushed in history_filters
    )


def test_append_pushes_within_predicate_into_duplicate_key_check(session, scans_of):
    table = Warehouse(session).table(CLOSES)
    bars_df = closes(session, A=range(402), B=range(402))
    is_today = col("date") == TODAY
    table.append(bars_df.filter("ticker = 'A'"))
    (pushed,) = scans_of(
        "closes", lambda: table.append(bars_df.filter(is_today), within=is_today)
    )
    assert f"EqualTo(date,{TODAY})" in pushed
    with pytest.raises(KeyViolation):
        table.append(bars_df, within=is_today)
    assert table.read().count() == 403


def test_compaction_writes_files_in_date_order(session, tmp_path):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = Warehouse(session, str(tmp_path)).table(CLOSES)
    table.append(closes(session, A=range(400), B=range(400)))
    table.compact()
    parts = sorted(Path(table.folder.path, *table.batches()).glob("*.parquet"))
    days = [day for part in parts for day in pq.read_table(part)["date"].to_pylist()]
    assert len(parts) > 1 and len(days) == 800
    assert all(earlier <= later for earlier, later in pairwise(days))


@pytest.mark.parametrize(
    ("named_tickers", "firsts"),
    [(5, [0, 0, 8, 8]), (1, [0, 2, 2, 2]), (0, [0, 0, 0, 0])],
)
def test_long_lookback_tickers_are_exempted_or_widen_date_filter(
    spark, named_tickers, firsts
):
    start_dates = [("A", None), ("B", DAYS[2]), ("C", DAYS[8])]
    prune_history = not_before(
        create_literal_df(spark, start_dates, "ticker string, since date"),
        named_tickers,
    )
    pruned_df = closes(spark, **dict.fromkeys("ABCD", range(10))).transform(
        prune_history
    )
    assert collect_sorted_rows(pruned_df.groupBy("ticker").min("close")) == list(
        zip("ABCD", firsts)
    )
