"""Forward returns and binary direction labels for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lead, when

from tickerloom.functions.numbers import growth
from tickerloom.plans.bars import BAR_KEY, ticker_date_window

# Label horizons, in rows per ticker.
SHORT_HORIZON = 5
LONG_HORIZON = 20

LABELS = ("future_return_5d", "future_return_20d", "target_5d", "target_20d")


def forward_return(horizon: int) -> Column:
    """Compute the return to the close ``horizon`` rows ahead, or null if a close is missing."""
    return growth(lead("close", horizon).over(ticker_date_window()), "close")


def forward_date(horizon: int) -> Column:
    """Return the date ``horizon`` rows ahead, when that forward return becomes known."""
    return lead("date", horizon).over(ticker_date_window())


def direction(future_return: Column) -> Column:
    """Encode a return as 1 if strictly positive and 0 otherwise, propagating nulls."""
    return (future_return > 0).cast("int")


def is_labelled() -> Column:
    """Return whether a row has all four labels."""
    return col("target_20d").isNotNull()


def add_labels(bars: DataFrame) -> DataFrame:
    """Add the four labels and ``labelled_on``, the date of the last bar they depend on.

    The labels are either all null or all non-null.
    """
    forward_returns = bars.withColumns(
        {
            "future_return_5d": forward_return(SHORT_HORIZON),
            "future_return_20d": forward_return(LONG_HORIZON),
            "labelled_on": forward_date(LONG_HORIZON),
        }
    )
    return_5d = when(col("future_return_20d").isNotNull(), col("future_return_5d"))
    return_20d = when(col("future_return_5d").isNotNull(), col("future_return_20d"))
    return forward_returns.withColumns(
        {
            "future_return_5d": return_5d,
            "future_return_20d": return_20d,
            "target_5d": direction(return_5d),
            "target_20d": direction(return_20d),
        }
    )


def targets(bars: DataFrame) -> DataFrame:
    """Build the target table: key and labels for bars that have both forward returns."""
    return add_labels(bars).filter(is_labelled()).select(*BAR_KEY, *LABELS)
