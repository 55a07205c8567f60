"""Test that approximate jobs stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.frames import closes, to_sorted_pandas, collect_sorted_rows
from tickerloom.analytics.setups import find_similar_setups
from tickerloom.operators import neighbours
from tickerloom.operators.neighbours import CELL_ROWS
from tickerloom.plans.datasets import features_with_labels
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.quality.datasets import compute_yearly_quantiles
from tickerloom.quality.deliveries import estimate_distinct_counts_by_period
from tickerloom.session import checkpointed
from tickerloom.sources.landing import LandingReader


@pytest.fixture(scope="module")
def examples(spark, medium_dir):
    return checkpointed(MarketPlanBuilder.at(spark, medium_dir).examples())


def measure_setup_recall(examples, cell_rows: int) -> float:
    """Validate every match against a brute-force search and return recall@10."""
    actual = to_sorted_pandas(
        find_similar_setups(examples, cell_rows=cell_rows), "ticker", "match_rank"
    )
    rows = to_sorted_pandas(examples, "ticker", "date")
    rows["row"] = rows.index
    points = rows[["bb_position", "rsi_14", "return", "volatility"]].to_numpy() * [
        1,
        0.01,
        10,
        10,
    ]
    match_keys = pd.MultiIndex.from_frame(actual[["match_ticker", "match_date"]])
    actual["row"] = rows.set_index(["ticker", "date"]).row.loc[match_keys].to_numpy()
    hits = 0
    for query in rows.groupby("ticker").tail(1).itertuples():
        distances = np.linalg.norm(points - points[query.row], axis=1)
        is_candidate = (
            (rows.ticker != query.ticker)
            & (rows.date < query.date)
            & rows.target_5d.notna()
        )
        matches = actual[actual.ticker == query.ticker]
        assert matches.match_rank.tolist() == list(
            range(1, min(is_candidate.sum(), 10) + 1)
        )
        assert (
            matches.row.is_unique
            and is_candidate[matches.row].all()
            and (matches.date == query.date).all()
        )
        assert matches.distance.is_monotonic_increasing
        np.testing.assert_allclose(matches.distance, distances[matches.row], atol=1e-10)
        np.testing.assert_allclose(
            matches.future_return_20d, rows.future_return_20d[matches.row]
        )
        hits += (
            matches.distance
            <= np.sort(distances[is_candidate])[:10].max(initial=0) + 1e-12
        ).sum()
    return hits / len(actual)


@pytest.mark.parametrize("cell_rows", [CELL_ROWS, 512])
def test_similar_setups_match_exact_nearest_neighbours(examples, cell_rows):
    assert measure_setup_recall(examples, cell_rows) == 1


def test_short_history_ticker_matches_all_available_candidates(spark):
    walks = np.cumprod(1 + np.random.default_rng(1).normal(0, 0.02, (4, 700)), axis=1)
    bars = closes(spark, A=walks[0], B=walks[1], none=walks[2][:50], few=walks[3][:53])
    assert (
        measure_setup_recall(checkpointed(features_with_labels(bars)), cell_rows=128)
        == 1
    )


def test_setup_recall_with_duplicate_histories(spark):
    cycle = [10, 11, 13, 12] * 40
    bars = closes(spark, **{f"T{i}": cycle for i in range(30)})
    assert (
        measure_setup_recall(checkpointed(features_with_labels(bars)), cell_rows=64)
        == 1
    )


@pytest.fixture(scope="module")
def crowded_examples(spark):
    """Return examples from near-identical histories, whose setups form four dense clusters."""
    noise = np.random.default_rng(2).normal(1, 1e-6, (100, 800))
    histories = {
        f"T{n}": jitter * ([10, 11, 13, 12] * 200) for n, jitter in enumerate(noise)
    }
    return checkpointed(features_with_labels(closes(spark, **histories)))


def test_setup_recall_with_dense_clusters(crowded_examples):
    assert measure_setup_recall(crowded_examples, cell_rows=1_000) == 1


def test_oversized_cells_at_max_depth_are_searched_in_shards(
    crowded_examples, monkeypatch
):
    monkeypatch.setattr(neighbours, "_MAX_DEPTH", 1)
    assert measure_setup_recall(crowded_examples, cell_rows=1_000) == 1


def test_setups_are_independent_of_partition_count(spark, tmp_path):
    bars = closes(spark, **{f"T{n}": [10, 11, 13, 12 + n % 3] * 40 for n in range(30)})
    features_with_labels(bars).write.parquet(str(tmp_path / "examples"))
    results = []
    for num_partitions in (2, 16):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        examples_df = session.read.parquet(str(tmp_path / "examples"))
        results.append(
            collect_sorted_rows(find_similar_setups(examples_df, cell_rows=200))
        )
    assert results[0] == results[1]


def test_quantile_rank_error_is_within_tolerance(examples):
    rows = to_sorted_pandas(examples.withColumn("year", F.year("date")), "date")
    actual = to_sorted_pandas(compute_yearly_quantiles(examples), "percent")
    assert len(actual) == rows.year.nunique() * 12 * 7
    for (year, indicator), quantiles in actual.groupby(["year", "indicator"]):
        values = np.sort(rows[indicator][rows.year == year])
        expected_ranks = len(values) * quantiles.percent / 100
        tolerance = len(values) / 1000 + 1
        assert (quantiles.row_count == len(values)).all()
        assert (
            quantiles.value.is_monotonic_increasing
            and quantiles.value.isin(values).all()
        )
        assert (
            np.searchsorted(values, quantiles.value, "left") + 1
            <= expected_ranks + tolerance
        ).all()
        assert (
            np.searchsorted(values, quantiles.value, "right")
            >= expected_ranks - tolerance
        ).all()


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark, medium_dir):
    feed = LandingReader(spark, medium_dir).read("price_bars")
    estimates = estimate_distinct_counts_by_period(feed)
    rows = to_sorted_pandas(feed, "bar_id").dropna(subset=["ticker", "date"])
    rows_by_period = {"all": rows}
    for period_format in ("%Y", "%Y-%m"):
        rows_by_period |= dict(
            list(rows.groupby(rows.fetched_at.dt.strftime(period_format)))
        )
    assert collect_sorted_rows(estimates) == [
        (
            period,
            len(period_rows),
            pytest.approx(period_rows.ticker.nunique(), rel=0.05),
            pytest.approx(period_rows.groupby(["ticker", "date"]).ngroups, rel=0.05),
        )
        for period, period_rows in sorted(rows_by_period.items())
    ]
    estimates_with_duplicates = estimate_distinct_counts_by_period(
        feed.union(feed).repartition(5)
    )
    assert collect_sorted_rows(
        estimates_with_duplicates.drop("deliveries")
    ) == collect_sorted_rows(estimates.drop("deliveries"))
