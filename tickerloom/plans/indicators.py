"""The twelve technical indicators.

Windows are measured in rows per ticker, not calendar days, and end at the current row. An indicator
is null unless it has a full window of non-null closes. Division by zero also yields null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, sqrt, try_divide

from tickerloom.functions.numbers import growth
from tickerloom.operators.rolling import Mean, variance, with_rolling
from tickerloom.plans.bars import BAR_KEY, ticker_date_window
from tickerloom.sources.landing import BAR_VALUES

INDICATORS = (
    "ma20",
    "ma50",
    "bb_upper",
    "bb_lower",
    "bb_position",
    "ma20_diff",
    "momentum_5",
    "return",
    "volatility",
    "rsi_14",
    "close_lag_1",
    "close_lag_2",
)

# Window lengths in rows, and the half-width of the Bollinger bands in standard deviations.
BAND_ROWS = 20
TREND_ROWS = 50
MOMENTUM_ROWS = 5
VOLATILITY_ROWS = 10
RSI_ROWS = 14
BAND_WIDTH = 2

WARM_UP_ROWS = TREND_ROWS - 1

# Prices and averages within this tolerance are treated as equal.
PRICE_NOISE = 1e-7


def bollinger_bands(mean: Column, stddev: Column) -> dict[str, Column]:
    """Return the Bollinger bands and the close's position relative to them.

    The position is 0 at the lower band, 1 at the upper band, and null if the bands are equal.
    """
    half_width = BAND_WIDTH * stddev
    return {
        "bb_upper": mean + half_width,
        "bb_lower": mean - half_width,
        "bb_position": 0.5 + try_divide(col("close") - mean, 2 * half_width),
    }


def split_gain_and_loss(change: Column) -> dict[str, Column]:
    """Split a change into non-negative gain and loss components, propagating nulls."""
    magnitude = F.abs(change)
    return {"gain": (magnitude + change) / 2, "loss": (magnitude - change) / 2}


def relative_strength_index(gain: Column, loss: Column) -> Column:
    """Return gains as a percentage of total movement: 100 with no losses, null with no movement."""
    return 100 * try_divide(gain, gain + loss)


def add_indicators(bars: DataFrame) -> DataFrame:
    """Add the indicators and two completeness flags to every bar.

    ``bar_complete`` is true when all of the bar's own values are non-null; ``has_features`` also
    requires non-null indicators. Incomplete bars still count as rows in other bars' windows.
    """
    close = col("close")
    not_null_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in BAR_VALUES if name in bars.columns
    )
    lagged = bars.withColumn("bar_complete", expr(not_null_sql)).withColumns(
        {
            "close_lag_1": lag(close, 1).over(ticker_date_window()),
            "close_lag_2": lag(close, 2).over(ticker_date_window()),
            "momentum_5": close - lag(close, MOMENTUM_ROWS).over(ticker_date_window()),
        }
    )
    changes = lagged.withColumns(
        {
            "return": growth(close, "close_lag_1"),
            **split_gain_and_loss(close - col("close_lag_1")),
        }
    )
    rolling_stats = with_rolling(
        changes,
        {
            "ma20": Mean("close", BAND_ROWS),
            "ma50": Mean("close", TREND_ROWS),
            "close_variance": variance("close", BAND_ROWS),
            "return_variance": variance("return", VOLATILITY_ROWS),
            "mean_gain": Mean("gain", RSI_ROWS),
            "mean_loss": Mean("loss", RSI_ROWS),
        },
    )
    # ma50 has the longest window, so once it is non-null, only a zero divisor can cause a null.
    has_features = expr(
        "bar_complete AND ma50 IS NOT NULL AND return_variance IS NOT NULL"
        " AND close_variance > 0 AND mean_gain + mean_loss > 0"
    )
    return rolling_stats.withColumns(
        {
            **bollinger_bands(col("ma20"), sqrt("close_variance")),
            "ma20_diff": close - col("ma20"),
            "volatility": sqrt("return_variance"),
            "rsi_14": relative_strength_index(col("mean_gain"), col("mean_loss")),
            "has_features": has_features,
        }
    ).select(*bars.columns, *INDICATORS, "bar_complete", "has_features")


def get_complete_bars_with_indicators(bars: DataFrame) -> DataFrame:
    """Add the indicators and keep only bars whose values and indicators are all non-null."""
    return (
        add_indicators(bars).filter("has_features").select(*bars.columns, *INDICATORS)
    )


def features(bars: DataFrame) -> DataFrame:
    """Build the feature table: key and indicators for bars with complete features."""
    return get_complete_bars_with_indicators(bars).select(*BAR_KEY, *INDICATORS)
