"""Test indicators and labels on series whose expected values can be computed by hand."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.comparison import assert_same_rows
from tests.frames import DAYS, closes, to_sorted_pandas, collect_sorted_rows
from tickerloom.analytics.smoothing import compute_smoothed_indicators
from tickerloom.analytics.technicals import rsi
from tickerloom.plans.datasets import features_with_labels, join_labels
from tickerloom.plans.indicators import features
from tickerloom.plans.labels import targets

RAMP = list(range(1, 61))
PRICES = st.lists(
    st.integers(1, 500).map(lambda cents: cents / 100), min_size=55, max_size=80
)


def make_ramp_with_close(row_number: int, close: float | None) -> list[float | None]:
    """Return a copy of ``RAMP`` with the close at ``row_number`` (1-based) replaced."""
    return [close if step == row_number else step for step in RAMP]


def counts(df) -> dict[str, int]:
    return dict(collect_sorted_rows(df.groupBy("ticker").count()))


def test_ramp_features_match_expected_values_at_row_50(spark):
    first_row = features(closes(spark, A=RAMP)).orderBy("date").first().asDict()
    assert (first_row.pop("ticker"), first_row.pop("date")) == ("A", DAYS[49])
    assert first_row == pytest.approx(
        {
            "ma20": 40.5,
            "ma50": 25.5,
            "bb_upper": 52.33216,
            "bb_lower": 28.66784,
            "bb_position": 0.901448,
            "ma20_diff": 9.5,
            "momentum_5": 5,
            "return": 0.020408,
            "volatility": 0.001543,
            "rsi_14": 100,
            "close_lag_1": 49,
            "close_lag_2": 48,
        },
        abs=1e-6,
    )


def test_feature_and_target_row_counts_for_edge_cases(spark):
    bars = closes(
        spark,
        ramp=RAMP,
        flat=[0.1] * 60,
        hole=make_ramp_with_close(5, None),
        zero=make_ramp_with_close(10, 0),
        late_zero=make_ramp_with_close(52, 0),
        **{f"short{length}": RAMP[:length] for length in (20, 21, 49, 50)},
    )
    assert counts(features(bars)) == dict(
        ramp=11, hole=6, zero=11, late_zero=3, short50=1
    )
    assert counts(targets(bars)) == dict(
        ramp=40,
        flat=40,
        hole=39,
        zero=39,
        late_zero=40,
        short21=1,
        short49=29,
        short50=30,
    )


def test_monotonic_series_have_constant_rsi_and_labels(spark):
    bars = closes(spark, down=RAMP[::-1], flat=[10] * 60, up=RAMP)
    rsi_values = features(bars).select("ticker", "rsi_14").distinct()
    assert collect_sorted_rows(rsi_values) == [("down", 0), ("up", 100)]
    labels = targets(bars).select("ticker", "target_5d", "target_20d").distinct()
    assert collect_sorted_rows(labels) == [("down", 0, 0), ("flat", 0, 0), ("up", 1, 1)]


def test_null_volume_bar_is_dropped_but_included_in_windows(spark):
    volume = when(col("date") != DAYS[54], 1.0)
    features_df = features(closes(spark, A=RAMP).withColumn("volume", volume))
    lags = dict(collect_sorted_rows(features_df.select("date", "close_lag_1")))
    assert DAYS[54] not in lags
    assert (len(lags), lags[DAYS[55]]) == (10, 55)


@given(own=PRICES, other=PRICES)
def test_features_are_independent_of_future_bars_other_tickers_and_row_order(
    spark, own, other
):
    expected = features(closes(spark, A=own))
    extended_bars = (
        closes(spark, A=own + other, B=other).orderBy(F.hash("date")).repartition(3)
    )
    actual = features(extended_bars).where(
        (col("ticker") == "A") & (col("date") < DAYS[len(own)])
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


@given(prices=PRICES)
def test_rsi_is_bounded_and_scale_invariant(spark, prices):
    rows = to_sorted_pandas(
        rsi(closes(spark, A=prices, B=[1024 * price for price in prices])),
        "window_rows",
        "date",
    )
    unscaled, scaled = (rows.rsi[rows.ticker == ticker] for ticker in "AB")
    assert unscaled.dropna().between(0, 100).all()
    np.testing.assert_allclose(unscaled, scaled, atol=1e-9)


def test_single_pass_matches_joining_features_to_targets(spark):
    bars = closes(spark, A=[*RAMP, None, *RAMP[::-1], 0, *RAMP])
    actual = features_with_labels(bars).drop("close", "labelled_on")
    assert_same_rows(actual, join_labels(features(bars), targets(bars)))


def test_smoothed_indicators_match_recurrence_relations(spark):
    walk = np.cumprod(1 + np.random.default_rng(1).normal(0, 0.03, 120)).tolist()
    series = {
        "walk": [1.0] * 16 + walk,
        "single": [3.0],
        "short": walk[:14],
        "just": walk[:15],
    }
    actual = to_sorted_pandas(
        compute_smoothed_indicators(closes(spark, **series).orderBy(F.hash("date"))),
        "date",
    )
    for ticker, prices in series.items():
        fast_ema = slow_ema = prices[0]
        signal = avg_gain = avg_loss = 0.0
        expected = []
        for i, (prev_price, price) in enumerate(zip([prices[0], *prices], prices)):
            fast_ema += 2 / 13 * (price - fast_ema)
            slow_ema += 2 / 27 * (price - slow_ema)
            signal += 2 / 10 * (fast_ema - slow_ema - signal)
            prev_weight = 14 if i <= 14 else 13
            avg_gain = (prev_weight * avg_gain + max(price - prev_price, 0)) / 14
            avg_loss = (prev_weight * avg_loss + max(prev_price - price, 0)) / 14
            wilder_rsi = (
                100 * avg_gain / (avg_gain + avg_loss)
                if i >= 14 and avg_gain + avg_loss
                else np.nan
            )
            expected.append(
                [fast_ema, slow_ema, fast_ema - slow_ema, signal, wilder_rsi]
            )
        np.testing.assert_allclose(
            actual[actual.ticker == ticker].iloc[:, 2:], expected, atol=1e-11
        )
