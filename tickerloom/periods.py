"""Date ranges that determine which bars a run reads."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

PROXY_YEARS = 3
MACRO_YEARS = 5


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar days."""

    first: date
    last: date

    @classmethod
    def year(cls, year: int) -> Period:
        """Return the period covering one calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def trailing(cls, last: date, years: int) -> Period:
        """Return the ``years`` up to ``last``; 29 February maps to the 28th in non-leap years."""
        year = last.year - years
        day = min(last.day, calendar.monthrange(year, last.month)[1])
        return cls(date(year, last.month, day), last)

    def holds(self, column: str = "date") -> Column:
        """Return whether the column is in the period, as a predicate that can be pushed down."""
        return col(column).between(self.first, self.last)

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per calendar day, in a ``date`` column."""
        offsets = spark.range((self.last - self.first).days + 1, numPartitions=1)
        return offsets.select(
            date_add(lit(self.first), col("id").cast("int")).alias("date")
        )


@dataclass(frozen=True)
class RunDates:
    """Date parameters for a run. The system clock is never read, so runs are reproducible.

    Stocks are analysed from ``start`` (inclusive) to ``end`` (exclusive). Proxies and macro
    values use trailing periods that end on ``run_date``.
    """

    start: date = date(2020, 1, 1)
    end: date = date(2024, 1, 1)
    run_date: date = date(2024, 2, 1)

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(f"start ({self.start}) must come before end ({self.end})")

    @property
    def study(self) -> Period:
        """The date range for loading stock bars."""
        return Period(self.start, self.end - timedelta(days=1))

    @property
    def proxies(self) -> Period:
        """The date range for loading fund and index bars."""
        return Period.trailing(self.run_date, PROXY_YEARS)

    @property
    def macro(self) -> Period:
        """The date range for loading the volatility index."""
        return Period.trailing(self.run_date, MACRO_YEARS)

    @property
    def holdout_start(self) -> date:
        """The first day of the study's last calendar year, which is held out from training."""
        return date(self.study.last.year, 1, 1)


DEFAULT_DATES = RunDates()
