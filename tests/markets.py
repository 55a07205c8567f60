"""Small landing folders for tests. All companies, prices and malformed documents are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tickerloom.sources.landing import SCHEMAS

NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Edge cases for CSV quoting, type inference, trimming, case folding and UTF-16 ordering.
EDGE_CASE_TICKERS = (
    "",
    " PAD",
    "pad",
    "PAD",
    "007",
    '#A,"B"',
    "two\nlines",
    "null",
    "Ｚ",
    "😀",
)


def weekdays(start: date, count: int) -> list[date]:
    """Return the first ``count`` weekdays on or after ``start``."""
    return np.busday_offset(start, np.arange(count), roll="forward").tolist()


def write_landing(folder: Path, **tables: list[tuple]) -> str:
    """Write the given tables to a landing folder as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


class BarFeedBuilder:
    """Builds bar feed rows with sequential IDs."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []

    def deliver(self, ticker, day, close, fetched_at=None, **overrides) -> None:
        """Append one row, defaulting to a valid bar fetched at 22:00 on its trading day."""
        price = close if close is not None and np.isfinite(close) else 1.0
        bar = {
            "open": price,
            "high": price,
            "low": price,
            "close": close,
            "volume": 100.0,
        }
        fetched_at = fetched_at or datetime.combine(day, time(22))
        self.rows.append(
            (len(self.rows) - 5, ticker, day, *(bar | overrides).values(), fetched_at)
        )

    def series(self, ticker, days, closes, fetched_at=None) -> None:
        """Append one row per closing price."""
        for day, close in zip(days, closes):
            self.deliver(ticker, day, close, fetched_at)


def make_edge_case_market() -> dict[str, list[tuple]]:
    """Build rows for every landing table, covering the edge cases its readers must handle."""
    rng = np.random.default_rng(7)
    days = weekdays(date(2019, 11, 1), 1120)
    factor = rng.normal(0, 0.01, len(days))
    stock_bars = _make_stock_feed(rng, days, factor)
    tickers = sorted(
        {row[1] for row in stock_bars if row[1] is not None} - {"UNWATCHED"}
    )
    return {
        "price_bars": stock_bars,
        "proxy_bars": _make_proxy_feed(rng, days, factor),
        "stored_prices": [
            *[
                row[1:-1]
                for row in {
                    row[1:3]: row for row in stock_bars if row[1] == "RAMP"
                }.values()
            ],
            ("LONG0", days[100], 1.0, NAN, -INF, None, 0.0),
            ("LONG1", date(2015, 1, 1), 1.0, 2.0, 0.5, 1.5, INF),
            ("GONE", days[0], 1.0, 1.0, 1.0, 1.0, 1.0),
        ],
        "watchlist": [
            (ticker,) for ticker in [*tickers, None, None, "LONG0", "long0", "NO_BARS"]
        ],
        "company_profiles": _profiles(rng, [*tickers, "UNWATCHED", "NO_BARS"]),
        "macro_series": _make_macro_lines(),
        "bar_files": _make_bar_files(),
        "sector_dim": [
            (9, "Mills", "LATER"),
            (2, "Mills", " SEC1 "),
            (3, 'Ports; "Old"\r\nand new', "IND1"),
            (4, None, "SEC9"),
            (5, "", "SEC1"),
            (6, None, None),
        ],
        "industry_dim": [
            (2, "Flour", "IND1"),
            (3, "Ropes", None),
            (4, "Ropes", "IND2"),
            (5, "flour", "0042"),
            (6, "Cafés", "EARLY"),
            (7, "#Nets", 'Q;"'),
        ],
        "market_dim": [
            (2, "Île Nord", "^IDX"),
            (3, "Ile Nord", " "),
            (4, "Flatland", "^FLAT"),
        ],
    }


def _generate_random_walk(
    rng: np.random.Generator, factor: np.ndarray, noise_std: float
) -> list[float]:
    returns = factor + rng.normal(0, noise_std, len(factor))
    return np.round(50 * np.cumprod(1 + returns), 4).tolist()


def _make_stock_feed(
    rng: np.random.Generator, days: list[date], factor: np.ndarray
) -> list[tuple]:
    feed = BarFeedBuilder()
    for i in range(4):
        for day, close in zip(
            days, _generate_random_walk(rng, factor, 0.004 * (i + 1))
        ):
            if i != 2 or not date(2021, 5, 3) <= day <= date(2021, 5, 20):
                feed.deliver(
                    f"LONG{i}", day, close, open=close - 0.01, low=close - 0.02
                )
    for i, ticker in enumerate([*EDGE_CASE_TICKERS, "UNWATCHED"]):
        listing_period = slice(780 + 15 * i, 960 + 15 * i)
        feed.series(
            ticker,
            days[listing_period],
            _generate_random_walk(rng, factor[listing_period], 0.008),
        )
    for length in (1, 20, 21, 49, 50):
        feed.series(
            f"SHORT{length}",
            days[300:],
            _generate_random_walk(rng, factor[:length], 0.01),
        )
    feed.series("RAMP", days[60:], [float(step) for step in range(1, 200)])
    feed.series("FLAT", days[60:], [0.1] * 90)
    feed.series("OLD", days[:30], [5.0] * 30)
    faulty_closes = _generate_random_walk(rng, factor[:700], 0.02)
    faulty_closes[200:230] = [faulty_closes[199]] * 30
    for index, close in {
        60: None,
        130: 0.0,
        300: NAN,
        370: -2.0,
        440: INF,
        520: 9e5,
    }.items():
        faulty_closes[index] = close
    feed.series("FAULTY", days[300:], faulty_closes)
    feed.series("SURGE", days[600:], [0.08, 0.1, 0.1249, None, 0.2, 0.1, 0.2])

    # Corrections after the incremental cutoff: a split, a late bar, and a close restated as null.
    late_fetched_at = datetime(2023, 8, 1, 9)
    for row in [
        row
        for row in feed.rows
        if row[1] == "LONG1" and row[2] < late_fetched_at.date()
    ]:
        feed.deliver("LONG1", row[2], row[6] / 3, late_fetched_at)
    feed.deliver("LONG2", date(2021, 5, 12), 44.0, late_fetched_at)
    feed.deliver("LONG3", days[400], None, late_fetched_at)
    feed.deliver("LONG3", days[700], 40.0, late_fetched_at, volume=None)

    # One bar polled repeatedly, with timestamps in New York's daylight saving gap.
    for poll in range(300):
        polled_at = datetime(2021, 3, 14, 2, 30) + timedelta(seconds=poll // 3)
        feed.deliver(
            "LONG0", date(2021, 3, 12), 60.0 + poll // 7 % 3, polled_at, open=48.0
        )
    feed.deliver("SURGE", days[608], 0.1, open=0.08, high=0.05, volume=-1.0)
    feed.deliver(None, days[5], 1.0)
    feed.deliver("pad", None, 1.0, late_fetched_at)
    feed.deliver("NO_DATES", None, 1.0, late_fetched_at)
    feed.deliver(None, None, NAN, late_fetched_at)
    rows = feed.rows + feed.rows[-40:] + feed.rows[::97]
    return [rows[index] for index in rng.permutation(len(rows))]


def _make_proxy_feed(
    rng: np.random.Generator, days: list[date], factor: np.ndarray
) -> list[tuple]:
    feed = BarFeedBuilder()
    feed.series(
        "^VIX", days, np.round(24 + 12 * np.sin(np.arange(len(days)) / 40)).tolist()
    )
    for day, close in zip(days, _generate_random_walk(rng, factor, 0.001)):
        feed.deliver("^IDX", day, close, open=close + 0.03, volume=0.0)
    feed.series("^FLAT", days, [100.0] * len(days))
    feed.series(
        "SEC1", days[:500] + days[515:], _generate_random_walk(rng, factor, 0.003)
    )
    feed.series("IND1", days[800:], _generate_random_walk(rng, factor[800:], 0.003))
    feed.series("EARLY", days[:80], _generate_random_walk(rng, factor[:80], 0.003))
    late_fetched_at = datetime(2024, 3, 1)
    feed.deliver("^VIX", date(2021, 3, 1), NAN, late_fetched_at)
    feed.deliver("^IDX", days[500], -1.0, late_fetched_at)
    feed.deliver("^IDX", days[501], 70.0, late_fetched_at, open=0.0)
    feed.deliver("SEC1", None, 1.0, late_fetched_at)
    return feed.rows + feed.rows[::50]


def _profiles(rng: np.random.Generator, tickers: list[str]) -> list[tuple]:
    sectors = ["Mills", "Mills", 'Ports; "Old"\r\nand new', "Mills", "", " Mills", None]
    industries = [
        "Flour",
        "Flour",
        "Flour",
        "Ropes",
        "Flour",
        "Cafés",
        "flour",
        "",
        None,
    ]
    countries = ["Île Nord", "Île Nord", "Flatland", "Île Nord", "Ile Nord", "Atlantis"]
    names = [
        ' A, "B"; C ',
        "back\\slash\\",
        "cr\ronly",
        "crlf\r\nlf\n",
        "",
        "\\N",
        "Ünï 😀",
        '"',
    ]
    snapshots = []
    for i, ticker in enumerate(tickers):
        for version, day in enumerate(
            [date(2020, 3, 31), date(2021, 7, 1), date(2023, 2, 1)]
        ):
            info = {
                "nested": {"sector": "Elsewhere"},
                "longName": names[i % len(names)],
                "sector": sectors[(i + (version == 1)) % len(sectors)],
                "industry": industries[i % len(industries)],
                "country": countries[i % len(countries)],
                "exchange": None if i % 11 == 10 else "XNO",
                "financialCurrency": ["NOK", "ZED"][i % 5 == 0],
                "recommendationMean": [2, 2.5, None, 1.5][(i + version * i) % 4],
                "currentPrice": [10, 20.0, 0, {"raw": 1}][i % 7 % 4],
                "targetMeanPrice": [12, 24.0, 5.5][i % 7 % 3],
                "marketCap": [
                    2**63 - 1,
                    10**9,
                    3 * 10**9,
                    2**63,
                    "1.2B",
                    2.0e9,
                    -5,
                    7,
                ][(i + version) % 8],
                "trailingPE": [
                    15,
                    15,
                    1e7,
                    "Infinity",
                    -3.5,
                    float(rng.integers(5, 40)),
                ][i % 6],
                "auditRisk": [1, 4.5, 2**31, True][i % 4],
                "overallRisk": i % 10,
                "OverallRisk": 99,
            }
            snapshots.append((ticker, datetime.combine(day, time(8)), json.dumps(info)))
    last_fetched_at = datetime(2023, 6, 1, 23, 59, 59)
    invalid_documents = [
        None,
        "",
        "[]",
        "null",
        '"text"',
        '{"sector": "Cut',
        "{} trailing",
        "{'sector': 1}",
    ]
    snapshots += [("LONG0", last_fetched_at, info) for info in invalid_documents]
    snapshots += [
        ("OLD", last_fetched_at, '{"trailingPE": 3}'),
        ("OLD", last_fetched_at, " {} "),
    ]
    snapshots += [("SURGE", datetime(2022, 1, 3), '{"marketCap": 5000}')]
    rows = [(i, *snapshot) for i, snapshot in enumerate(snapshots)]
    return rows + rows[::4]


def _make_macro_lines() -> list[tuple]:
    months = [
        f"{year}-{month:02d}-01" for year in range(2018, 2024) for month in range(1, 13)
    ]
    initial = [
        ("CPIAUCSL", month, f"{100 * 1.003**n:.3f}") for n, month in enumerate(months)
    ]
    initial += [("FEDFUNDS", month, f" {n % 7}.5 ") for n, month in enumerate(months)]
    values = [
        ".",
        "0",
        "NaN",
        "1,5",
        "",
        None,
        "1.2e2",
        "1e999",
        "12d",
        "+.5",
        '"7"',
        "\t3",
    ]
    revised = [
        ("CPIAUCSL", months[14 + 4 * n], value) for n, value in enumerate(values)
    ]
    invalid_dates = [
        None,
        "",
        "2022-02-30",
        "2021-1-01",
        " 2021-01-01",
        "2021-01-01\n",
        "observed_on",
    ]
    revised += [("FEDFUNDS", day, "9") for day in invalid_dates]
    revised += [
        (name, "2020-02-29", "1")
        for name in ("007", "a/b=c %2F+", "_hidden", "cpiaucsl")
    ]
    revised += [("FEDFUNDS", None, None)]
    lines = [(*line, datetime(2024, 1, 2)) for line in revised]
    lines += [(*line, datetime(2024, 1, 1)) for line in initial]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _make_bar_files() -> list[tuple]:
    contents = [
        "\ufeffPrice,Close,High,Low,Open,Volume\r\nTicker,A,A,A,A,A\r\nDate,,,,,\r\n"
        "2021-01-04 00:00:00-05:00,2,3,1,1.5,1e3\r\n\r\n2021-01-05,2,3\r\n",
        " date , CLOSE ,Adj Close,close\n2021-01-04, 7 ,8,9\n2021-01-04, 7 ,8,9\n2021-02-30,1,1,1\n"
        "04/01/2021,1,1,1\n2021-01-06,NaN,1,1\n2021-01-07,1,5,2,3\n   \n,,,\n2021-01-08,1f,,",
        "Close,Open\n2021-01-04,5.",
        "Request limit reached\nTry again later",
        "\n2021-01-04",
        "",
        None,
    ]
    return [
        (file_id, "A", datetime(2021, 3, 1), text)
        for file_id, text in enumerate(contents)
    ]
