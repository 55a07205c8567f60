"""Check that shuffles, joins and scans in the physical plans scale to large inputs."""

from __future__ import annotations

import inspect
import re

import pytest

from tests.frames import collect_sorted_rows
from tickerloom.catalog import all_jobs
from tickerloom.definitions import has_definition
from tickerloom.operators import skew
from tickerloom.plans.datasets import features_with_labels, model_table
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.plans.proxies import PROXY_KINDS, join_proxy_values
from tickerloom.quality.datasets import dataset_preview
from tickerloom.session import checkpointed

READ_ONLY_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if has_definition(name) and "warehouse_dir" not in inspect.signature(job).parameters
}


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning columns of each hash shuffle, from the top of the plan down."""
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_features_and_labels_share_one_shuffle_and_one_sort(large, small_dir, plan_of):
    plan = plan_of(
        features_with_labels(
            MarketPlanBuilder.at(large, small_dir).landing.read("stored_prices")
        )
    )
    assert get_shuffle_keys(plan) == ["ticker"]
    assert plan.count("Sort [") == 1
    assert "Python" not in plan


def test_bars_are_deduplicated_before_ticker_shuffle(large, small_dir, plan_of):
    plan = plan_of(MarketPlanBuilder.at(large, small_dir).features())
    bars_plan = plan[: plan.index("price_bars")]
    assert get_shuffle_keys(bars_plan) == ["ticker", "date, ticker"]
    assert "partial_max" in bars_plan


def test_large_watchlist_applies_bloom_filter_before_first_shuffle(
    large, small_dir, plan_of
):
    session = large.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", 0
    )
    prices_df = MarketPlanBuilder.at(session, small_dir).prices()
    plan = plan_of(prices_df)
    assert (
        plan.index("partial_max")
        < plan.index("might_contain")
        < plan.index("bar_id:bigint")
    )
    assert collect_sorted_rows(prices_df) == collect_sorted_rows(
        MarketPlanBuilder.at(large, small_dir).prices()
    )


def test_scan_uses_date_filter_pushdown_and_column_pruning(large, small_dir, plan_of):
    plan = plan_of(MarketPlanBuilder.at(large, small_dir).targets())
    (scan,) = [line for line in plan.splitlines() if "price_bars" in line]
    assert (
        "GreaterThanOrEqual(date,2020-01-01), LessThanOrEqual(date,2023-12-31)" in scan
    )
    assert "close:double" in scan and "open:double" not in scan


def test_model_table_shuffles_bars_once(large, small_dir, plan_of):
    bars_df = MarketPlanBuilder.at(large, small_dir).landing.read("stored_prices")
    targets_df = bars_df.selectExpr("ticker", "date", "int(close > open) AS target_5d")
    snapshots_df = bars_df.selectExpr(
        "ticker", "date", "high AS market_cap", "low AS pe_ratio"
    )
    assert (
        get_shuffle_keys(plan_of(model_table(bars_df, snapshots_df, targets_df)))
        == ["ticker, month"] * 2
    )


def test_preview_pushes_down_ticker_filter(large, small_dir, plan_of):
    plan = plan_of(dataset_preview(large, small_dir))
    (scan,) = [line for line in plan.splitlines() if "price_bars" in line]
    assert "In(ticker, [" in scan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_stocks_join_all_three_proxies_in_at_most_one_shuffle(
    large, awkward_dir, plan_of, monkeypatch, how
):
    market = MarketPlanBuilder.at(large, awkward_dir)
    inputs = (
        market.traded_closes(),
        market.proxies(*PROXY_KINDS),
        market.traded_closes("proxy_bars"),
    )
    inputs = [checkpointed(df) for df in inputs]
    broadcast_df = join_proxy_values(*inputs, how)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    shuffled_df = join_proxy_values(*inputs, how)
    assert set(get_shuffle_keys(plan_of(broadcast_df))) == {"ticker"}
    assert get_shuffle_keys(plan_of(shuffled_df))[:4] == [
        "trio, date",
        "ticker",
        "ticker",
        "trio, date",
    ]
    assert shuffled_df.columns == broadcast_df.columns and collect_sorted_rows(
        shuffled_df
    ) == collect_sorted_rows(broadcast_df)


def test_each_profile_is_parsed_once(large, small_dir, plan_of):
    assert (
        plan_of(MarketPlanBuilder.at(large, small_dir).assets()).count("from_json(")
        == 1
    )


def test_lookups_are_broadcast_only_below_threshold(spark, large, small_dir, plan_of):
    assert (
        plan_of(MarketPlanBuilder.at(spark, small_dir).assets()).count(
            "BroadcastHashJoin"
        )
        == 4
    )
    assert "Broadcast" not in plan_of(MarketPlanBuilder.at(large, small_dir).assets())


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cross_join_row_wise_udf_or_unpartitioned_window(
    large, empty_dir, plan_of, name
):
    plan = plan_of(READ_ONLY_JOBS[name](large, empty_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
