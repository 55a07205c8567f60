"""Test batch job side effects: idempotency, recovery, quarantine tables and file handling.

All malformed files and documents are synthetic.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import day

from tests.comparison import assert_same_rows
from tests.frames import collect_sorted_rows
from tickerloom.definitions import definition
from tickerloom.jobs import ingest, loads, price_updates
from tickerloom.jobs.loader import Loader
from tickerloom.periods import RunDates
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.quality.deliveries import (
    ACCEPTED_BARS,
    QUARANTINED_BARS,
    bar_quarantine,
)
from tickerloom.sources.landing import LandingReader
from tickerloom.warehouse import specs


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing ``except Exception`` handlers."""


def stop(*_, **__):
    raise SimulatedCrash


def make_loader_without_proxy_bars(spark, data_dir, warehouse) -> Loader:
    return Loader(
        MarketPlanBuilder(
            LandingReader(spark, data_dir, {"proxy_bars": f"{data_dir}/none"})
        ),
        warehouse,
    )


@pytest.mark.parametrize(
    ("job", "quarantine", "rows"),
    [
        (loads.load_prices, specs.KEYLESS_BARS, 4),
        (loads.load_fundamentals, specs.UNREADABLE_PROFILES, 8),
        (loads.macro_dataset, specs.UNDATED_OBSERVATIONS, 8),
    ],
)
def test_invalid_rows_are_quarantined_and_logged_once(
    spark, awkward_dir, warehouse, caplog, job, quarantine, rows
):
    first_result, second_result = (
        job(spark, awkward_dir, warehouse.root.path) for _ in range(2)
    )
    assert_same_rows(second_result, first_result)
    assert warehouse.read(quarantine).count() == rows
    assert caplog.messages.count(f"{quarantine.name}: {rows} rows set aside") == 1


def test_load_prices_respects_custom_run_dates(spark, awkward_dir):
    dates = RunDates(date(2021, 3, 1), date(2021, 3, 5))
    days = (
        loads.load_prices(spark, awkward_dir, dates=dates)
        .select(day("date"))
        .distinct()
    )
    assert collect_sorted_rows(days) == [(1,), (2,), (3,), (4,)]


def test_rejects_unknown_proxy_kind(spark, empty_dir):
    with pytest.raises(ValueError, match="unknown proxy kind 'region'"):
        loads.proxy_features(spark, empty_dir, kinds=["sector", "region"])


@pytest.mark.parametrize(
    "job",
    [
        price_updates.append_prices_or_reject,
        price_updates.append_new_prices,
        price_updates.upsert_restated_prices,
    ],
)
def test_price_updates_are_idempotent(spark, awkward_dir, warehouse, job):
    job(spark, awkward_dir, warehouse.root.path)
    batches = warehouse.table(specs.PRICES).batches()
    job(spark, awkward_dir, warehouse.root.path)
    assert warehouse.table(specs.PRICES).batches() == batches


def test_every_bar_is_either_accepted_or_quarantined(spark, awkward_dir, warehouse):
    bar_quarantine(spark, awkward_dir, warehouse.root.path)
    all_bars = warehouse.read(ACCEPTED_BARS).union(
        warehouse.read(QUARANTINED_BARS).drop("reasons")
    )
    assert_same_rows(
        all_bars, LandingReader(spark, awkward_dir).read("price_bars").distinct()
    )


def test_malformed_lines_are_quarantined_with_raw_text(spark, awkward_dir, warehouse):
    ingest.parse_bar_files(spark, awkward_dir, warehouse.root.path)
    lines = collect_sorted_rows(warehouse.read(ingest.QUARANTINED_FILE_LINES))
    assert (0, 6, "A", "bad_fields", "2021-01-05,2,3") in lines
    assert (3, 2, "A", "bad_date", "Try again later") in lines


def test_macro_file_columns_are_read_by_position(spark, tmp_path, warehouse):
    folder = tmp_path / "series"
    folder.mkdir()
    (folder / "CPI 1+1.csv").write_bytes(
        b'value,date\r\n2020-01-01, 1.5\r\n2020-02-01,"1,5"\r\n'
    )
    (folder / "007.csv").write_bytes(
        b"2019-01-01,3\n2020-01-01,2\n2020-01-01,2\n2020-02-30,4"
    )
    (folder / "notes.txt").write_bytes(b"a,b\n2020-01-01,9\n")
    for _ in range(2):
        records = ingest.read_macro_files(spark, str(folder), warehouse.root.path)
    assert collect_sorted_rows(records) == [
        *[("007", date(2020, 1, 1), 2.0)] * 2,
        ("CPI 1+1", date(2020, 1, 1), 1.5),
        ("CPI 1+1", date(2020, 2, 1), None),
    ]
    assert collect_sorted_rows(warehouse.read(ingest.QUARANTINED_SERIES_RECORDS)) == [
        ("007", "2020-02-30", "4")
    ]


def test_reads_lookup_files_exported_from_spreadsheets(spark, tmp_path):
    files = {
        "sector_dim": '\ufeffsector;etf\r\nMills; A \r\n"x;""y""";"B;"\r\n'
        "Mills;C\r\n;D\r\n mills;007",
        "industry_dim": "industry;etf\nRopes;\nRopes;E\n",
        "market_dim": "\ufeffmarket;ticker",
    }
    for name, text in files.items():
        Path(tmp_path, f"{name}.csv").write_bytes(text.encode())
    assert collect_sorted_rows(ingest.read_lookup_files(spark, str(tmp_path))) == [
        ("industry", "Ropes", None, 2),
        ("sector", " mills", "007", 1),
        ("sector", "Mills", "A", 2),
        ("sector", 'x;"y"', "B;", 1),
    ]
