"""Test the pipeline from provider downloads to the training table, using synthetic files."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from tests.frames import DAYS, collect_sorted_rows
from tests.markets import EDGE_CASE_TICKERS
from tests.scans import counted_scans
from tickerloom.folders import Folder
from tickerloom.jobs.downloads import land_downloads, read_feed_with_lineage
from tickerloom.sources.downloads import needs_ticker_file, format_download_name
from tickerloom.sources.landing import LandingReader

DAY = date(2021, 4, 1)
HEADER = "Date,Open,High,Low,Close,Volume"


def save(path: Path, text: str, hour: int = 1) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    mtime = datetime(
        DAY.year, DAY.month, DAY.day, hour, tzinfo=timezone.utc
    ).timestamp()
    os.utime(path, (mtime, mtime))


@pytest.fixture
def downloads(tmp_path) -> str:
    folder = tmp_path / "downloads"
    for hour, scale in [(2, 1), (1, 4)]:
        bars = [
            f"{day},1,1,1,{scale * close},9" for close, day in enumerate(DAYS[:90], 1)
        ]
        text = "\n".join([HEADER, *bars, "cut,off"])
        save(folder / f"price_bars/download{scale}/0042.OZ.csv", text, hour)
    save(
        folder / "proxy_bars/^VIX.csv",
        f"Price,Close\nTicker,^VIX\nDate,\n{DAY} 00:00:00,17.5",
    )
    save(
        folder / "company_profiles/0042.OZ.json",
        '{\n"sector": "Mills",\n"marketCap": 5000\n}',
    )
    cpi_lines = [f"{2020 + n // 12}-{n % 12 + 1:02d}-01,{97 + n}" for n in range(3, 16)]
    save(folder / "macro_series/CPIAUCSL.csv", "\n".join(["day,index", *cpi_lines]))
    save(folder / "macro_series/FEDFUNDS.csv", f"day,rate\n{DAY},0.25")
    save(folder / "sector_dim.csv", "\ufeffsector;etf\r\nMills; SEC1")
    save(folder / "industry_dim.csv", "industry;etf")
    save(folder / "market_dim.csv", "market;ticker")
    save(folder / "watchlist.txt", "0042.OZ\r\nOTHER\r\n")
    return str(folder)


def test_reruns_ingest_new_files_exactly_once_after_failure(
    spark, downloads, tmp_path, monkeypatch
):
    landing = LandingReader(spark, str(tmp_path / "landing"))
    original_move_to = Folder.move_to
    initial_counts = dict(
        collect_sorted_rows(land_downloads(spark, downloads, landing.folder))
    )
    fetched_at = datetime(2021, 3, 14, 2, 30, 0, 5)
    tickers = [*EDGE_CASE_TICKERS, "_a/+%", "@1", "株" * 26, "株" * 5000]
    new_rows = [
        (-file_id, 2, ticker, fetched_at) for file_id, ticker in enumerate(tickers)
    ]
    for file_id, _, ticker, _ in new_rows:
        name = format_download_name(file_id, fetched_at, ticker)
        save(Path(downloads, f"price_bars/{name}.csv"), f"Date,Close\n{DAY},1")
        if needs_ticker_file(ticker):
            save(Path(downloads, f"price_bars/{name}.ticker"), ticker)
    Path(downloads, "price_bars/empty.csv").touch()
    Path(downloads, "price_bars/broken.csv").write_bytes(b"\xff\xfe\n\x00\x80")

    def fail_on_bars(staging: Folder, target: Folder) -> None:
        if "/price_bars.parquet" in target.path:
            raise ConnectionError("staged outage")
        original_move_to(staging, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move_to", fail_on_bars)
        land_downloads(spark, downloads, landing.folder)
    retry_counts, rerun_counts = (
        dict(collect_sorted_rows(land_downloads(spark, downloads, landing.folder)))
        for _ in "23"
    )
    assert retry_counts == rerun_counts
    assert retry_counts["price_bars"] == initial_counts["price_bars"] + len(new_rows)
    assert (
        retry_counts["quarantined_price_bars"]
        == initial_counts["quarantined_price_bars"] + 1
    )
    bars = read_feed_with_lineage(landing, "price_bars")
    assert bars.select("bar_id").distinct().count() == retry_counts["price_bars"]
    lineage = bars.select("file_id", "line_no", "ticker", "fetched_at").dropna()
    assert collect_sorted_rows(lineage) == sorted(new_rows)


def test_reports_every_skipped_file_with_reason(spark, tmp_path, caplog):
    folder = tmp_path / "a +%20b/price_bars"
    landing = tmp_path / "landing"
    bars = f"Date,Close\n{DAY},1"
    unknown_ticker_name = format_download_name(1, datetime(2021, 1, 1), "株" * 26)
    files = {
        "_GSPC.csv": (bars, "hidden_name"),
        "deep/er/.A.csv": (bars, "hidden_name"),
        "e mpty+%41.csv": ("", "empty"),
        "NYSE:A.xlsx": (bars, "other_extension"),
        "B.csv": ("Request limit reached", "no_rows"),
        f"{unknown_ticker_name}.csv": (bars, "unknown_ticker"),
        "DAMAGED.csv": (bars, "unreadable"),
    }
    # Hadoop stores a checksum on write, so overwriting the file below causes a checksum mismatch.
    Folder(spark, str(folder)).write_text("DAMAGED.csv", bars[::-1])
    for name, (text, _) in (files | {"é +%41[1].CSV": (bars, None)}).items():
        save(folder / name, text)
    land_downloads(spark, str(folder.parent), str(landing))
    skipped_files = spark.read.parquet(
        f"{landing}/passed_over_price_bars.parquet"
    ).collect()
    assert dict(skipped_files) == {
        f"file:{folder}/{name}": reason for name, (_, reason) in files.items()
    }
    assert "7 files passed over" in caplog.text
    landed_bars = LandingReader(spark, str(landing)).read("price_bars")
    assert collect_sorted_rows(landed_bars.select("ticker")) == [("é +%41[1]",)]


def test_small_files_are_combined_into_fewer_tasks(spark, tmp_path):
    session, num_files = spark.newSession(), 600
    session.conf.set("spark.sql.files.maxPartitionBytes", "8MB")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 2)
    for i in range(num_files):
        save(tmp_path / f"downloads/price_bars/T{i}.csv", f"Date,Close\n{DAY},1")
    original_conf = session.conf.getAll
    with counted_scans(session, tmp_path / "log") as metrics:
        counts = land_downloads(session, f"{tmp_path}/downloads", f"{tmp_path}/landing")
    assert dict(collect_sorted_rows(counts))["price_bars"] == num_files
    assert metrics.tasks < num_files / 2
    assert session.conf.getAll == original_conf


def test_spark_lists_feed_directory_once(spark, downloads, tmp_path, monkeypatch):
    original_load = DataFrameReader.load
    loaded_paths = []

    def spy_on_load(reader, path, **options):
        loaded_paths.append(path)
        return original_load(reader, path, **options)

    monkeypatch.setattr(DataFrameReader, "load", spy_on_load)
    land_downloads(spark, downloads, str(tmp_path / "landing"))
    assert loaded_paths.count(f"{downloads}/price_bars") == 1
