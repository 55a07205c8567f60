"""Recursive indicators. Each value depends on the previous one, which window frames cannot express."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans.indicators import RSI_ROWS
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Standard MACD spans, in bars.
FAST_SPAN = 12
SLOW_SPAN = 26
SIGNAL_SPAN = 9

_SCHEMA = (
    "ticker string, date date, ema12 double, ema26 double, "
    "macd double, macd_signal double, wilder_rsi double"
)


def compute_smoothed_indicators(closes: DataFrame) -> DataFrame:
    """Compute EMAs, MACD and Wilder's RSI. ``closes`` must be unique by ticker and date."""
    return (
        closes.select("ticker", "date", "close")
        .groupBy("ticker")
        .applyInArrow(_smooth_ticker_history, _SCHEMA)
    )


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and Wilder's RSI over each stock's full history."""
    return compute_smoothed_indicators(
        MarketPlanBuilder.at(spark, data_dir).traded_closes()
    )


def _smooth_ticker_history(history: pa.Table) -> pa.Table:
    history = history.sort_by("date")
    close = history["close"].to_numpy()
    fast_ema, slow_ema = (
        _compute_ema(close, 2 / (span + 1)) for span in (FAST_SPAN, SLOW_SPAN)
    )
    return pa.table(
        {
            "ticker": history["ticker"],
            "date": history["date"],
            "ema12": fast_ema,
            "ema26": slow_ema,
            "macd": fast_ema - slow_ema,
            "macd_signal": _compute_ema(fast_ema - slow_ema, 2 / (SIGNAL_SPAN + 1)),
            "wilder_rsi": pa.array(_wilder_rsi(close), from_pandas=True),
        }
    )


def _compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the EMA with smoothing factor ``alpha``, seeded with the first value."""
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def _wilder_rsi(close: np.ndarray) -> np.ndarray:
    """Compute Wilder's RSI, seeded with simple means; NaN during warm-up or until prices change."""

    def smooth(values: np.ndarray) -> np.ndarray:
        return _compute_ema(
            np.append(values[:RSI_ROWS].mean(), values[RSI_ROWS:]), 1 / RSI_ROWS
        )

    rsi = np.full(len(close), np.nan)
    if len(close) > RSI_ROWS:
        change = np.diff(close)
        avg_gain = smooth(np.maximum(change, 0))
        avg_loss = smooth(np.maximum(-change, 0))
        with np.errstate(invalid="ignore"):
            rsi[RSI_ROWS:] = 100 * (avg_gain / (avg_gain + avg_loss))
    return rsi
