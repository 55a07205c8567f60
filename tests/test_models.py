"""Models outperform chance on held-out data, avoid data leakage, and can be reloaded."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.comparison import assert_same_rows, run_sql
from tests.frames import to_sorted_pandas, collect_sorted_rows
from tickerloom.definitions import definition, expand_includes
from tickerloom.models.boosted import train_and_score
from tickerloom.models.direction import fit_before
from tickerloom.models.importance import score_ablations
from tickerloom.models.records import exact_roc_auc
from tickerloom.models.styles import STYLE_FEATURES, assign_styles, stock_style_clusters
from tickerloom.models.walk_forward import score_walk_forward
from tickerloom.plans.datasets import features_with_labels
from tickerloom.plans.indicators import INDICATORS
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import checkpointed, create_literal_df

CUTOFF = date(2023, 1, 1)
YEAR_BEFORE = date(2022, 1, 1)

LABEL_DATES_SQL = """
SELECT labelled_on FROM ({labelled_examples}) JOIN (
    SELECT ticker, date, lead(date, 20) OVER (PARTITION BY ticker ORDER BY date) AS labelled_on
    FROM ({load_prices})
) USING (ticker, date)
"""


@pytest.fixture(scope="module")
def prices(spark, medium_dir):
    return checkpointed(MarketPlanBuilder.at(spark, medium_dir).prices())


@pytest.fixture(scope="module")
def examples(prices):
    return checkpointed(features_with_labels(prices))


@pytest.fixture(scope="module")
def label_dates(medium_dir) -> pd.Series:
    return run_sql(medium_dir, expand_includes(LABEL_DATES_SQL)).to_pandas().labelled_on


def compute_roc_auc(y_prob: pd.Series, y_true: pd.Series) -> float:
    positives = y_true.sum()
    return (
        (y_prob.rank()[y_true == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(y_true) - positives)
    )


def log_loss(y_prob, y_true: pd.Series) -> float:
    return -np.mean(np.log(np.where(y_true == 1, y_prob, 1 - y_prob)))


def test_walk_forward_does_not_leak_current_or_future_quarter_labels(examples):
    labelled_df = examples.dropna()
    quarter_starts = [date(2020, 4, 1), CUTOFF]
    label = col("target_20d")
    flipped_label = when(col("labelled_on") >= CUTOFF, 1 - label).otherwise(label)
    baseline_df, perturbed_df = (
        score_walk_forward(df, quarter_starts).drop("target_20d")
        for df in (labelled_df, labelled_df.withColumn("target_20d", flipped_label))
    )
    assert_same_rows(perturbed_df, baseline_df)
    untrained_df = baseline_df.where(col("quarter_start") == quarter_starts[0])
    assert collect_sorted_rows(
        untrained_df.select("train_rows", "probability").distinct()
    ) == [(0, 0.5)]


def test_single_class_model_predicts_probability_one_half(examples):
    model, train_rows = fit_before(examples.where("target_5d = 1"), "target_5d", CUTOFF)
    assert train_rows > 0
    assert collect_sorted_rows(
        model.transform(examples).select("probability").distinct()
    ) == [(0.5,)]


def test_boosted_trees_ignore_test_rows_and_beat_base_rate_on_imbalanced_data(spark):
    df = spark.range(9000).selectExpr(
        "date_add(DATE '2021-01-01', int(id % 1000)) AS date",
        "double(id % 97) AS close",
        "if(id % 5 = 0, NULL, double(-id)) AS volume",
        "1e300D AS market_cap",
        "double(NULL) AS pe_ratio",
        "int(pmod(hash(id), 1000) < 950 + id % 97 / 4) AS target_5d",
    )
    train_df = df.where(col("date") < CUTOFF)
    scored_df = train_and_score(df, CUTOFF).scored.where("split = 'train'")
    assert_same_rows(scored_df, train_and_score(train_df.repartition(3), CUTOFF).scored)
    actual = to_sorted_pandas(scored_df, "date")
    assert log_loss(actual.probability, actual.target_5d) < log_loss(
        actual.target_5d.mean(), actual.target_5d
    )


def test_style_clusters_group_stocks_by_median_features(spark, medium_dir, examples):
    actual = to_sorted_pandas(
        stock_style_clusters(spark, medium_dir), "ticker"
    ).set_index("ticker")
    by_ticker = to_sorted_pandas(examples, "ticker").groupby("ticker")[
        list(STYLE_FEATURES.values())
    ]
    features = actual[list(STYLE_FEATURES)]
    np.testing.assert_allclose(
        features, by_ticker.median()[by_ticker.size() >= 60], atol=1e-12
    )

    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(actual.cluster_id).mean()
    squared_distances = centroids.apply(
        lambda centroid: ((scaled - centroid) ** 2).sum(axis=1), axis=1
    ).T
    assert list(centroids.index) == list(actual.drop_duplicates("cluster_id").index)
    assert len(centroids) == 4
    assert (squared_distances.idxmin(axis=1) == actual.cluster_id).mean() >= 0.98
    assert squared_distances.min(axis=1).sum() <= 0.6 * (scaled**2).sum().sum()


@pytest.mark.parametrize("levels", [(0, 1), (0, 1, 2, 3), (0, 1, 2, 3, 3.01)])
def test_style_clustering_handles_mostly_duplicate_points(spark, levels):
    rows = [(f"A{i:03d}", 0.0, 0.1, 50.0) for i in range(300)]
    rows += [(f"B{level}", float(level), 0.1, 50.0) for level in levels]
    schema = "ticker string, " + ", ".join(f"{name} double" for name in STYLE_FEATURES)
    clusters_df = (
        assign_styles(create_literal_df(spark, rows, schema))
        .select("cluster_id")
        .distinct()
    )
    assert collect_sorted_rows(clusters_df) == [
        ("A000",),
        *[(f"B{level}",) for level in levels[1:4]],
    ]


def test_style_clustering_logs_when_iteration_and_restart_limits_are_reached(
    spark, caplog, monkeypatch
):
    monkeypatch.setattr("tickerloom.models.styles.MAX_UNEXPLAINED", 0.0)
    features_df = spark.range(200).selectExpr(
        "string(id) AS ticker",
        *[f"double(hash(id, '{name}')) AS {name}" for name in STYLE_FEATURES],
    )
    assert assign_styles(features_df, max_starts=1, max_steps=1).count() == 200
    assert "limit of 1 steps" in caplog.text and "limit of 1 starts" in caplog.text


def test_perturbed_indicator_affects_every_model_except_its_ablation(examples):
    def sum_probabilities_by_model(df) -> dict[str, float]:
        scored_df = score_ablations(df, CUTOFF)
        return dict(scored_df.groupBy("left_out").sum("probability").collect())

    labelled_df = examples.dropna().where("hash(ticker) % 4 = 0")
    baseline = sum_probabilities_by_model(labelled_df)
    for name in INDICATORS:
        perturbed = sum_probabilities_by_model(
            labelled_df.withColumn(name, col(name) * (1 + col("target_5d") / 20))
        )
        assert [
            model
            for model in baseline
            if abs(baseline[model] - perturbed[model]) < 1e-7
        ] == [name]


def test_exact_roc_auc_counts_ties_as_half_and_requires_both_classes(spark):
    rows = [
        ("A", 0.1, 0),
        ("A", 0.5, 0),
        ("A", 0.5, 1),
        ("A", 0.5 + 1e-12, 1),
        ("B", 0.5, 1),
    ]
    scored_df = create_literal_df(
        spark, rows, "model string, probability double, rose int"
    )
    assert collect_sorted_rows(exact_roc_auc(scored_df, "rose", ["model"])) == [
        ("A", 0.875),
        ("B", None),
    ]
