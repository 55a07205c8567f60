"""Compare the relational operators with brute-force results on skewed and edge-case data."""

from __future__ import annotations

import statistics
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, exp, spark_partition_id, when

from tests.frames import closes, to_sorted_pandas, collect_sorted_rows
from tickerloom.operators import skew
from tickerloom.operators.components import component_roots
from tickerloom.operators.ranking import (
    ranked_median,
    with_mean_rank,
    with_position,
    with_rank,
)
from tickerloom.operators.rolling import Covariance, Mean, variance, with_rolling
from tickerloom.operators.runs import with_run_id
from tickerloom.operators.spearman import spearman
from tickerloom.operators.versions import earliest, latest
from tickerloom.plans.bars import ticker_date_window
from tickerloom.session import create_literal_df


@pytest.fixture(scope="module")
def sliced(spark):
    """Return a session that shuffles even tiny DataFrames and keeps all eight partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_latest_and_earliest_do_not_mix_columns_across_versions(spark):
    rows = [
        ("A", 1, 9, 1.0),
        ("A", 2, 1, 2.0),
        *[("A", 2, 3, None)] * 2,
        (None, 1, 1, 5.0),
    ]
    df = create_literal_df(spark, rows, "key string, at int, id int, value double")
    assert collect_sorted_rows(latest(df, ["key"], ["at", "id"])) == [rows[4], rows[2]]
    assert collect_sorted_rows(earliest(df, ["key"], ["at", "id"])) == [
        rows[4],
        rows[0],
    ]


@pytest.mark.parametrize("lengths", [(1,), (2, 3), (13,), (10, 14, 20, 50), (7, 61)])
def test_rolling_statistics_are_accurate_with_nulls_and_outliers(spark, lengths):
    values = (1e6 + np.random.default_rng(3).normal(0, 1, 330)).tolist()
    values[70], values[140], values[240:310] = None, 1e13, [0.1] * 70
    aggregates = {f"mean{n}": Mean("close", n) for n in lengths}
    aggregates |= {f"variance{n}": variance("close", n) for n in lengths}
    rows = with_rolling(closes(spark, A=values), aggregates).orderBy("date").collect()
    for length in lengths:
        for end, row in enumerate(rows, 1):
            window = values[max(end - length, 0) : end]
            expected_mean = expected_var = None
            if len(window) == length and None not in window:
                exact = [Fraction(value) for value in window]
                expected_mean = pytest.approx(float(statistics.mean(exact)), rel=1e-13)
                if length > 1:
                    expected_var = pytest.approx(
                        float(statistics.variance(exact)), rel=1e-8, abs=0
                    )
            assert (row[f"mean{length}"], row[f"variance{length}"]) == (
                expected_mean,
                expected_var,
            )


def test_rolling_covariance(spark):
    values = np.random.default_rng(4).normal(0, 1, 40)
    pairs_df = closes(spark, A=values).withColumn("odd name", exp("close"))
    rolling_df = with_rolling(pairs_df, {"both": Covariance("close", "odd name", 17)})
    actual = to_sorted_pandas(rolling_df, "date")
    np.testing.assert_allclose(
        actual["both"], actual["close"].rolling(17).cov(actual["odd name"])
    )


def test_rolling_rejects_zero_length_window(spark):
    with pytest.raises(ValueError, match="at least one row"):
        with_rolling(closes(spark, A=[1]), {"mean": Mean("close", 0)})


def test_runs_treat_nulls_as_equal(spark):
    runs_df = with_run_id(
        closes(spark, A=[None, None, 1, 1, None, 1]), ["close"], ticker_date_window()
    )
    assert [row.run for row in runs_df.orderBy("date").collect()] == [1, 1, 2, 2, 3, 4]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["hot", "hot", "hot", "a", "z", None]), st.integers(0, 4)
        ),
        min_size=40,
        max_size=120,
    )
)
def test_ranks_and_medians_for_small_and_multi_partition_groups(sliced, pairs):
    rows = [
        (row_id, group, float(value)) for row_id, (group, value) in enumerate(pairs)
    ]
    df = create_literal_df(sliced, rows, "id int, group string, value double")
    ranked_df = with_rank(df, ["group"], ["value", "id"], crowded_rows=15)
    actual = to_sorted_pandas(ranked_df, "id")
    values = actual.groupby("group", dropna=False)["value"]
    assert actual["rank"].tolist() == values.rank(method="first").tolist()
    assert actual["group_size"].tolist() == values.transform("size").tolist()

    mean_ranks = to_sorted_pandas(
        with_mean_rank(df, ["group"], "value", "id", crowded_rows=15), "id"
    )
    assert mean_ranks["rank"].tolist() == values.rank(method="average").tolist()

    assert dict(
        collect_sorted_rows(ranked_df.groupBy("group").agg(ranked_median("value")))
    ) == {
        name: statistics.median(value for group, value in pairs if group == name)
        for name, _ in pairs
    }


@pytest.mark.parametrize("crowded_rows", [1, 100, 10_000])
def test_spearman_handles_ties_at_any_skew_threshold(sliced, crowded_rows):
    values = np.random.default_rng(6).integers(-2, 3, (300, 2)).astype(float).tolist()
    groups = ["hot"] * 250 + [None] * 49 + ["single"]
    rows = [(group, x, 7.0, -y, y) for group, (x, y) in zip(groups, values)]
    schema = "g string, noise double, flat double, mirror double, y double"
    df = create_literal_df(sliced, rows, schema)
    grouped = to_sorted_pandas(df, "y").fillna("null").groupby("g")
    actual = spearman(df, "g", ["noise", "flat", "mirror"], "y", crowded_rows).collect()
    assert len(actual) == 9
    for group, column, size, correlation in actual:
        ranks = grouped.get_group(group or "null").rank()
        expected = ranks[column].corr(ranks.y) if ranks[column].nunique() > 1 else None
        assert (size, correlation) == (len(ranks), pytest.approx(expected))


def test_with_position_assigns_global_row_numbers(sliced):
    numbered_df = with_position(sliced.range(1000), [desc("id")])
    assert collect_sorted_rows(numbered_df) == [
        (row_id, 1000 - row_id) for row_id in range(1000)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_skewed_key(
    sliced, monkeypatch, how
):
    monkeypatch.setattr(skew, "CROWDED_ROWS", 50)
    join_key = when(col("id") % 3 == 0, -1).when(col("id") % 50 > 0, col("id") % 400)
    skewed_df = sliced.range(0, 3000, 1, 20).select(join_key.alias("key"), "id")
    lookup_rows = [
        (None, "null"),
        (-1, "again"),
        *((n, str(n)) for n in range(-2, 300)),
    ]
    lookup_df = create_literal_df(sliced, lookup_rows, "key bigint, value string")
    joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )

    joined_pdf = to_sorted_pandas(
        joined_df.withColumn("task", spark_partition_id()), "id"
    )
    assert (
        joined_pdf[joined_pdf.key == -1].task.value_counts(normalize=True).max() < 1 / 3
    )


@pytest.mark.parametrize("crowded_rows", [3, skew.CROWDED_ROWS])
def test_connected_components_of_long_chain_star_and_self_loop(
    spark, monkeypatch, crowded_rows
):
    monkeypatch.setattr(skew, "CROWDED_ROWS", crowded_rows)
    chain = np.random.default_rng(5).permutation(150).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(200, 300)],
        (7000, 7000),
    ]
    roots_df = component_roots(
        create_literal_df(spark, edges + edges[:9], "a int, b int")
    )
    expected = [(node, 0) for node in range(1, 150)]
    expected += [(node, 200) for node in (*range(201, 300), 999)]
    assert collect_sorted_rows(roots_df) == expected
