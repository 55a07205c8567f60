"""Gradient-boosted trees on the seven-column model table.

Trees depend only on the bin of each feature, so the table is pre-aggregated by bin combination and
boosting runs on those rows, weighted by count. The aggregate's size is bounded regardless of the
input size, and the dozens of boosting passes never scan the full table.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from tickerloom.models.linear import formula_model
from tickerloom.models.records import classifier_metrics, report_metrics, save_model
from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.datasets import with_every_snapshot
from tickerloom.plans.labels import is_labelled, add_labels
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import checkpointed, make_unique_shared_path, run_concurrently
from tickerloom.warehouse.store import Warehouse

INPUTS = ("close", "volume", "market_cap", "pe_ratio")

# With an extra null bin there are at most 17**4 = 83,521 combinations, few enough to broadcast.
BINS = 16
TREES = 10
TREE_DEPTH = 4
LEARNING_RATE = 0.25

_BIN_COLUMNS = [f"{name}_bin" for name in INPUTS]
_CELL_PARTITIONS = 4

# Bin edges lie on a signed logarithmic grid, with steps of about 3% for all but tiny values.
_GRID_STEP_SQL = "int(32 * signum({0}) * log1p(abs({0})))"


class BoostingResult(NamedTuple):
    """A fitted model that takes model table rows, the scored table, and the metrics per split."""

    model: PipelineModel
    scored: DataFrame
    metrics: DataFrame


def train_and_score(df: DataFrame, cutoff: date) -> BoostingResult:
    """Train a ``target_5d`` classifier on rows dated before ``cutoff``, and score every row."""
    df = df.withColumn("split", when(col("date") < cutoff, "train").otherwise("test"))
    is_training = col("split") == "train"
    binner = _fit_binner(df.filter(is_training))
    binned = binner.transform(df)
    group_keys = [*_BIN_COLUMNS, "split", "target_5d"]
    aggregated = binned.groupBy(*group_keys).agg(F.count("*").alias("weight"))
    # Fixed partitioning and sort order make the fit reproducible for any input partitioning.
    bin_counts = checkpointed(
        aggregated.repartition(_CELL_PARTITIONS, *group_keys).sortWithinPartitions(
            *group_keys
        )
    )

    gbt_model = _fit_trees(bin_counts.filter(is_training))
    scored_bins = checkpointed(with_probability(gbt_model, bin_counts))
    probabilities = scored_bins.select(*_BIN_COLUMNS, "probability").dropDuplicates(
        _BIN_COLUMNS
    )
    return BoostingResult(
        PipelineModel([binner, *gbt_model.stages]),
        binned.join(broadcast(probabilities), _BIN_COLUMNS).select(
            *df.columns, "probability"
        ),
        classifier_metrics(scored_bins, "target_5d", ["split"], col("weight")),
    )


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a scalar ``probability`` column with the predicted probability of a price increase."""
    scored = model.transform(df)
    probability = col("probability")
    if isinstance(scored.schema["probability"].dataType, VectorUDT):
        probability = vector_to_array(probability)[1]
    return scored.select(*df.columns, probability.alias("probability"))


def model_dataset_classifier(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
) -> DataFrame:
    """Train boosted trees on model table rows before the holdout year, and score the full table."""
    market = MarketPlanBuilder.at(spark, data_dir, dates)
    warehouse = Warehouse(spark, warehouse_dir)
    bars = market.prices(("close", "volume"))
    labelled = add_labels(bars).filter(is_labelled()).select(*bars.columns, "target_5d")
    # The table is read three times. Checkpoint the join inputs, as they are far smaller than it.
    join_inputs = run_concurrently(
        spark,
        [partial(checkpointed, labelled), partial(checkpointed, market.fundamentals())],
    )
    result = train_and_score(with_every_snapshot(*join_inputs), dates.holdout_start)
    run_concurrently(
        spark,
        [
            partial(save_model, warehouse, "boosted_5d", result.model),
            partial(report_metrics, warehouse, "boosted_5d", result.metrics),
        ],
    )
    return result.scored


def _fit_binner(train_df: DataFrame) -> SQLTransformer:
    """Fit a stage that maps each feature to roughly equal-frequency bins, with nulls in bin 0.

    Bin edges come from exact counts on a fixed grid, which covers all doubles in 46,000 steps. A
    quantile sketch would depend on the partitioning, and thereby on rows outside the training set.
    """
    grid_counts = (
        train_df.unpivot([], list(INPUTS), "input", "value")
        .dropna()
        .groupBy("input", expr(_GRID_STEP_SQL.format("value")).alias("step"))
        .count()
        .collect()
    )
    bin_exprs = [
        _build_bin_sql(
            name,
            {step: count for feature, step, count in grid_counts if feature == name},
        )
        for name in INPUTS
    ]
    return SQLTransformer(statement=f"SELECT *, {', '.join(bin_exprs)} FROM __THIS__")


def _build_bin_sql(column: str, counts_by_step: dict[int, int]) -> str:
    """Build a SQL expression that looks up a feature's bin by its grid step.

    A chain of comparisons would make the generated code too long for the JIT compiler.
    """
    steps, counts = np.array(sorted(counts_by_step.items()) or [(0, 1)]).T
    cdf = np.cumsum(counts) / counts.sum()
    upper_edges = np.unique(steps[np.searchsorted(cdf, np.arange(1, BINS) / BINS)])
    low, high = upper_edges[0], upper_edges[-1] + 1
    bins = np.searchsorted(upper_edges, np.arange(low, high + 1)) + 1
    lookup_sql = f"array({', '.join(f'{bin_id}Y' for bin_id in bins)})"
    index_sql = (
        f"greatest(least({_GRID_STEP_SQL.format(column)}, {high}), {low}) - ({low})"
    )
    return f"if({column} IS NULL, 0Y, get({lookup_sql}, {index_sql})) AS {column}_bin"


def _fit_trees(bin_counts: DataFrame) -> PipelineModel:
    """Fit boosted trees and calibrate their margins to probabilities with logistic regression."""
    if bin_counts.select("target_5d").distinct().count() < 2:
        return formula_model("probability", "0.5D")
    common_params = {
        "labelCol": "target_5d",
        "weightCol": "weight",
        "predictionCol": "",
    }
    gbt = GBTClassifier(
        maxIter=TREES,
        maxDepth=TREE_DEPTH,
        stepSize=LEARNING_RATE,
        seed=0,
        **common_params,
    )
    stages = [
        VectorAssembler(inputCols=_BIN_COLUMNS, outputCol="features"),
        gbt.setRawPredictionCol("margin").setProbabilityCol(""),
        LogisticRegression(featuresCol="margin", rawPredictionCol="", **common_params),
    ]
    *fitted_stages, calibrator = Pipeline(stages=stages).fit(bin_counts).stages
    # Save and reload the model to drop its training summary. The summary references the session,
    # which cannot be serialised into tasks once an Observation has been used on it.
    path = make_unique_shared_path(bin_counts.sparkSession, "calibration")
    calibrator.save(path)
    return PipelineModel([*fitted_stages, LogisticRegressionModel.load(path)])
