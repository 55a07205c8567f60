"""Literal predicates that can be pushed down to skip most of a table's history.

A join can only filter rows after they are read. These bounds are collected up front from a small
DataFrame, so they can be checked against Parquet statistics. The filters are conservative: they
may keep extra rows, but never drop required ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    date_from_unix_date,
    expr,
    lit,
    unix_date,
)

# Maximum number of tickers to list in an IN predicate instead of widening the shared date range.
MAX_PUSHDOWN_TICKERS = 200

RowFilter = Callable[[DataFrame], DataFrame]


def within_days_of(frame: DataFrame, column: str = "date") -> Column:
    """Build a predicate limiting ``column`` to its min/max date range in ``frame``."""
    start, end = frame.select(
        unix_date(F.min(column)), unix_date(F.max(column))
    ).first()
    return lit(False) if start is None else col(column).between(day(start), day(end))


def not_before(
    starts: DataFrame, named_tickers: int = MAX_PUSHDOWN_TICKERS
) -> RowFilter:
    """Build a filter keeping each ``ticker``'s rows from ``since`` onwards, or all rows if null.

    Most tickers share one lower bound. Those with the earliest start dates are listed explicitly
    and their older rows are read in a separate scan, since an OR predicate defeats data skipping.
    """
    start_days_df = starts.select("ticker", unix_date("since").alias("day"))
    earliest = (
        start_days_df.orderBy(asc_nulls_first("day")).limit(named_tickers + 1).collect()
    )
    if not earliest or earliest[-1].day is None:
        return lambda df: df.filter(lit(bool(earliest)))
    min_day = earliest[0].day
    cutoff_day = earliest[-1].day
    early_tickers = [row.ticker for row in earliest if row.day != cutoff_day]
    is_recent = col("date") >= day(cutoff_day)
    if not early_tickers:
        return lambda df: df.filter(is_recent)
    is_in_range = lit(True) if min_day is None else col("date") >= day(min_day)
    is_early_history = ~is_recent & is_in_range & is_ticker_in(early_tickers)
    return lambda df: df.filter(is_recent).union(df.filter(is_early_history))


def is_ticker_in(tickers: Sequence[str]) -> Column:
    """Build ``ticker IN (...)`` as one SQL string, so thousands of tickers cost one JVM call."""
    literals = ", ".join(f"string(X'{ticker.encode().hex()}')" for ticker in tickers)
    return expr(f"ticker IN ({literals})" if tickers else "false")


def day(epoch_day: int) -> Column:
    """Convert an epoch day to a date literal, including years outside Python's date range."""
    return date_from_unix_date(lit(epoch_day))
