"""Deduplicate daily bar deliveries into one current bar per ticker and date.

A ticker may have any number of deliveries, but only one current bar per day. After deduplication,
every per-ticker window is therefore bounded by the calendar: a century is 26,000 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag

from tickerloom.functions.numbers import (
    finite_or_null,
    growth,
    round_half_away_from_zero,
)
from tickerloom.operators.versions import latest
from tickerloom.periods import Period
from tickerloom.sources.landing import BAR_VALUES

BAR_KEY = ("ticker", "date")
DELIVERY_ORDER = ("fetched_at", "bar_id")

SESSIONS_PER_YEAR = 252
SURGE_GAIN = 0.25


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


def has_key() -> Column:
    """Return whether both ticker and date are non-null."""
    return col("ticker").isNotNull() & col("date").isNotNull()


def is_surge(gain_column: str) -> Column:
    """Return whether a gain is at least 25 percent, rounding to absorb floating-point error."""
    return round_half_away_from_zero(gain_column, 9) >= SURGE_GAIN


def with_finite_values(
    bars: DataFrame, value_columns: Sequence[str] = BAR_VALUES
) -> DataFrame:
    """Replace NaN and infinite bar values with null. Zero and negative values are kept."""
    return bars.withColumns({name: finite_or_null(name) for name in value_columns})


def get_latest_deliveries(
    deliveries: DataFrame, value_columns: Sequence[str] = BAR_VALUES
) -> DataFrame:
    """Return the latest delivery per ticker and date, valid or not; null keys form groups too."""
    projected = deliveries.select(*BAR_KEY, *value_columns, *DELIVERY_ORDER)
    # Feeds arrive roughly in date order, so grouping by date first keeps the sort cheap.
    return with_finite_values(
        latest(projected, ("date", "ticker"), DELIVERY_ORDER), value_columns
    )


def current_bars(
    deliveries: DataFrame, value_columns: Sequence[str] = BAR_VALUES
) -> DataFrame:
    """Return one bar per ticker and date. Only values in ``value_columns`` are read or shuffled."""
    return get_latest_deliveries(deliveries.filter(has_key()), value_columns).drop(
        *DELIVERY_ORDER
    )


def filter_by_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep rows whose ticker exactly matches one in ``symbols``; duplicate symbols are ignored."""
    return df.join(symbols.select("ticker"), "ticker", "left_semi")


def get_current_bars(
    deliveries: DataFrame,
    symbols: DataFrame,
    period: Period,
    value_columns: Sequence[str] = BAR_VALUES,
) -> DataFrame:
    """Return the current bars for the given symbols and period.

    Symbols are joined after deduplication, so a frequently polled ticker never skews the join.
    Spark pushes the join down to the scan whenever the list is small enough to broadcast. For a
    longer list it builds a Bloom filter, which drops most other tickers before the shuffle.
    """
    # Spark only builds the Bloom filter from a side with a comparison; this one just drops nulls.
    non_null_symbols = symbols.filter(col("ticker") >= "")
    return filter_by_symbols(
        current_bars(deliveries.filter(period.holds()), value_columns), non_null_symbols
    )


def traded_closes(deliveries: DataFrame) -> DataFrame:
    """Return the closes of current bars, excluding days without a positive close."""
    return current_bars(deliveries, ("close",)).filter(col("close") > 0)


def daily_returns(closes: DataFrame) -> DataFrame:
    """Add ``previous_close`` and ``day_return``, dropping each ticker's first row."""
    return (
        closes.withColumn("previous_close", lag("close").over(ticker_date_window()))
        .filter(col("previous_close").isNotNull())
        .withColumn("day_return", growth("close", "previous_close"))
    )
