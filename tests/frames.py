"""Helpers for building small DataFrames and collecting results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tests.markets import weekdays
from tickerloom.session import create_literal_df

DAYS = weekdays(date(2021, 1, 4), 800)


def closes(
    spark: SparkSession, **closes_by_ticker: Sequence[float | None]
) -> DataFrame:
    """Build a DataFrame of close-only price bars on consecutive weekdays."""
    rows = [
        (ticker, day, None if close is None else float(close))
        for ticker, series in closes_by_ticker.items()
        for day, close in zip(DAYS, series)
    ]
    return create_literal_df(spark, rows, "ticker string, date date, close double")


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted by all columns."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def to_sorted_pandas(df: DataFrame, *order: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(order), ignore_index=True)
