"""Test that daily incremental runs scan roughly the rows they need, regardless of history size."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_sub,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from tests.comparison import assert_same_rows
from tests.frames import collect_sorted_rows
from tests.markets import write_landing
from tickerloom.operators import shelves
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.sources.landing import BAR_VALUES, LandingReader, get_column_names
from tickerloom.warehouse import specs
from tickerloom.warehouse import table as table_module
from tickerloom.warehouse.store import Warehouse

TODAY = date(2023, 12, 29)
OLD_TICKERS, OLD_DAYS = 160, 10_000


def bars(spark, ticker_suffix: str, num_tickers: int, num_days: int) -> DataFrame:
    """Generate synthetic bars for each calendar day up to ``TODAY``, fetched at 22:00 that day."""
    day = date_sub(lit(TODAY), expr(f"int(id DIV {num_tickers})"))
    columns = {
        "bar_id": xxhash64(lit(ticker_suffix), "id"),
        "ticker": concat(F.hex(F.hash(col("id") % num_tickers)), lit(ticker_suffix)),
        "date": day,
        **dict.fromkeys(BAR_VALUES, 10.0 + pmod(F.hash("id"), lit(7))),
        "fetched_at": day.cast("timestamp_ntz") + timedelta(hours=22),
    }
    return spark.range(num_tickers * num_days).withColumns(columns)[
        get_column_names("price_bars")
    ]


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that logs scan paths without truncation."""
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return verbose_session


@pytest.fixture(scope="module", params=[0, 4], ids=["plain", "bucketed"])
def prices(session, request):
    """Return a compacted price table of tickers with long, short and medium histories."""
    cohorts = [
        ("OLD", OLD_TICKERS, OLD_DAYS),
        ("YOUNG", 1000, 10),
        ("MIDDLE", 1000, 110),
    ]
    long_history, short_history, medium_history = (
        bars(session, *cohort) for cohort in cohorts
    )
    table = Warehouse(session).table(specs.PRICES)
    table.append(long_history.union(short_history).union(medium_history))
    table.compact(buckets=request.param)
    return table


def test_upserts_and_deletes_override_compacted_rows(session):
    table = Warehouse(session).table(specs.PRICES)
    history = bars(session, "A", 3, 150)
    table.append(history)
    table.compact()
    is_first_day, is_boundary_day = (
        col("date") == TODAY - timedelta(days) for days in (149, shelves.RECENT_ROWS)
    )
    table.upsert(
        history.filter(is_first_day | is_boundary_day).withColumn("close", lit(1.0)),
        deleted=is_boundary_day,
    )
    expected = history.filter(~is_boundary_day).withColumn(
        "close", coalesce(when(is_first_day, 1.0), "close")
    )
    assert_same_rows(table.around(history), expected[table.read().columns])
    table.compact()
    assert_same_rows(table.read(), expected[table.read().columns])


@pytest.fixture
def market(session, tmp_path, monkeypatch) -> tuple[MarketPlanBuilder, DataFrame]:
    """Return a plan builder and its unwritten stock feed, including 300 newly listed tickers."""
    monkeypatch.setattr(table_module, "SHELVING_BYTES", 100_000)
    feed = bars(session, "OLD", 100, 1450).union(bars(session, "YOUNG", 300, 5))
    folder = write_landing(
        tmp_path, watchlist=collect_sorted_rows(feed.select("ticker").distinct())
    )
    return (
        MarketPlanBuilder(
            LandingReader(session, folder, {"price_bars": f"{folder}/feed"})
        ),
        feed,
    )
