"""Test audits and analytics reports against hand-computed expected values."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.frames import DAYS, closes, collect_sorted_rows
from tests.markets import BarFeedBuilder
from tickerloom.analytics.benchmarks import compute_tracking_metrics
from tickerloom.analytics.earnings import compute_yearly_earnings
from tickerloom.analytics.price_targets import TARGET_INPUTS, evaluate_price_targets
from tickerloom.analytics.technicals import momentum
from tickerloom.models.per_stock import fit_robust_betas
from tickerloom.quality.repair_needs import compute_repair_needs
from tickerloom.quality.revisions import detect_restatements
from tickerloom.session import create_literal_df
from tickerloom.sources.landing import BAR_VALUES, DELIVERY_SCHEMA


def test_tracking_metrics_cover_every_proxy_mapping_and_tolerate_an_outlier(spark):
    ramp = np.arange(100) / 1000

    def make_returns(**by_ticker):
        return closes(spark, **by_ticker).withColumnRenamed("close", "day_return")

    stocks = make_returns(
        exact=2 * ramp, misprint=[500, *ramp[1:]], brief=ramp[:3], flat=[0] * 100
    )
    mappings = [("exact", "UP", "DOWN", "ABSENT"), ("no_bars", "UP", None, None)]
    mappings += [(ticker, "UP", None, None) for ticker in ("misprint", "brief", "flat")]
    schema = (
        "ticker string, sector_etf string, industry_etf string, market_index string"
    )
    name_exprs = ("'' AS market_sector", "'' AS industry", "'' AS market_country")
    assets = create_literal_df(spark, mappings, schema).selectExpr("*", *name_exprs)
    metrics_df = compute_tracking_metrics(
        stocks, assets, make_returns(UP=ramp, DOWN=-ramp)
    )
    actual = {(row.ticker, row.symbol): row for row in metrics_df.collect()}
    assert {key: (row.status, row.common_days) for key, row in actual.items()} == {
        ("exact", "UP"): ("good", 100),
        ("exact", "DOWN"): ("poor", 100),
        ("exact", "ABSENT"): ("no_proxy_returns", 0),
        ("misprint", "UP"): ("good", 100),
        ("brief", "UP"): ("few_common_days", 3),
        ("flat", "UP"): ("constant_returns", 100),
        ("no_bars", "UP"): ("few_common_days", 0),
    }
    assert actual["exact", "UP"].tracking_error == pytest.approx(
        (100 * 101 / 12) ** 0.5 / 1000
    )
    # The outlier's rank differs by 99, and each of the other 99 ranks differs by one.
    assert actual["misprint", "UP"].rank_correlation == pytest.approx(
        1 - 6 * 9900 / 999_900
    )
    assert actual["misprint", "UP"].correlation < 0


def test_detects_restatement_when_most_bars_change_by_same_ratio_even_in_short_history(
    spark,
):
    redelivered_closes = {
        "young": [5] * 19,
        "two_bars": [5, 5],
        "mostly": [9.98, 7, 9.98, 10, 9.98, 10, 10],
        "one_bar": [5],
        "unalike": range(20, 50),
        "last_few": [10] * 40 + [5] * 25,
    }
    feed = BarFeedBuilder()
    redelivered_at = datetime(2022, 1, 3)
    for ticker, new_closes in redelivered_closes.items():
        feed.series(ticker, DAYS, [10.0] * len(new_closes))
        feed.series(ticker, DAYS, map(float, new_closes), redelivered_at)
    assert collect_sorted_rows(
        detect_restatements(create_literal_df(spark, feed.rows, DELIVERY_SCHEMA))
    ) == [
        ("mostly", redelivered_at.date(), 3, DAYS[0], DAYS[4], pytest.approx(0.998), 5),
        ("two_bars", redelivered_at.date(), 2, DAYS[0], DAYS[1], 0.5, 2),
        ("young", redelivered_at.date(), 19, DAYS[0], DAYS[18], 0.5, 19),
    ]


def test_selects_minimal_repair_action_per_ticker(spark):
    def make_bars(**by_ticker):
        df = closes(spark, **by_ticker)
        return df.withColumns(dict.fromkeys(BAR_VALUES, df.close))

    stored = make_bars(
        same=[1, None], grown=[1], fixed=[1, 1, 2, 2], split=[8, 9, 8, 4], gone=[1]
    )
    current = make_bars(
        same=[1, None], grown=[1, 2], fixed=[1, 1, 1, 1], split=[4, 4, 4, 4, 4]
    )
    assert collect_sorted_rows(compute_repair_needs(stored, current)) == [
        ("fixed", 0, 2, 0, None, None, None, "upsert"),
        ("gone", 0, 0, 1, None, None, None, "none"),
        ("grown", 1, 0, 0, None, None, None, "append"),
        ("same", 0, 0, 0, None, None, None, "none"),
        ("split", 1, 3, 0, 2, 2, DAYS[2], "rebuild"),
    ]


def test_momentum_over_two_sessions(spark):
    df = momentum(closes(spark, A=[10, 20, 10, 15]), lengths=[2]).orderBy("date")
    assert df.select(
        "close_lag", "momentum", "period_return", "volatility"
    ).collect() == [
        *[(None, None, None, None)] * 2,
        (10, 0, 0, pytest.approx(1.5 / 2**0.5)),
        (20, -5, -0.25, pytest.approx(1 / 2**0.5)),
    ]


def test_price_targets_are_evaluated_as_returns_from_a_recent_close(spark):
    def day(offset: int) -> date:
        return date(2020, 12, 29) + timedelta(offset)

    bars = [
        ("A", day(n), close)
        for n, close in [(0, 10.0), (9, 12.0), (20, 8.0), (365, 11.0)]
    ]
    targets = {
        0: (100, 105, 120, 110),
        5: (100, None, 85, 90),
        7: (100, 120, 150, 160),
        8: (1,) * 4,
    }
    snapshots = [("A", day(n), *prices) for n, prices in targets.items()]
    schema = ", ".join(
        ["ticker string, date date", *[f"{name} double" for name in TARGET_INPUTS]]
    )
    outcomes = evaluate_price_targets(
        create_literal_df(spark, snapshots, schema),
        create_literal_df(spark, bars, "ticker string, date date, close double"),
    )
    expected_return = pytest.approx(0.1)
    assert collect_sorted_rows(outcomes) == [
        ("A", day(0), pytest.approx(0.2), expected_return, True, day(9)),
        ("A", day(5), pytest.approx(-0.15), expected_return, None, day(20)),
        ("A", day(7), 0.5, expected_return, False, None),
    ]


def test_earnings_growth_uses_only_companies_present_in_both_years(spark):
    rows = [
        ("A", date(2021, 1, 5), 999, 1.0),
        ("A", date(2021, 9, 5), 100, 10.0),
        ("A", date(2022, 9, 5), 240, 20.0),
        ("B", date(2021, 1, 5), 100, 10.0),
        ("B", date(2021, 9, 5), 100, None),
        ("B", date(2022, 9, 5), 300, 10.0),
    ]
    snapshots = create_literal_df(
        spark, rows, "ticker string, date date, market_cap long, pe_ratio double"
    )
    sector_snapshots = snapshots.selectExpr(
        "*", "'Mills' AS market_sector", "'NOK' AS financial_currency"
    )
    assert collect_sorted_rows(compute_yearly_earnings(sector_snapshots)) == [
        ("Mills", "NOK", 2021, 1, 10, 0, None, 0),
        (
            "Mills",
            "NOK",
            2022,
            2,
            42,
            1,
            pytest.approx(0.2),
            pytest.approx(1.2 ** (0.5 / 11) - 1),
        ),
    ]


def test_robust_fit_logs_when_iteration_limit_is_reached(spark, caplog):
    pairs = spark.range(100).selectExpr(
        "'A' AS ticker",
        "'X' AS market_index",
        "sin(id) AS index_return",
        "tan(id) AS stock_return",
    )
    assert fit_robust_betas(pairs).count() == 1 and not caplog.messages
    assert fit_robust_betas(pairs, max_steps=1).count() == 1
    assert caplog.messages == ["1 fits, such as A, reached the limit of 1 steps"]
