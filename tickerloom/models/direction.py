"""Predict whether a stock will be higher in five sessions.

A row is used for training only if its label horizon ends before the scoring period. Filtering on
the row's own date would introduce look-ahead bias: a December label can depend on January prices.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from tickerloom.models.linear import fit_classifier
from tickerloom.models.records import classifier_metrics, report_metrics, save_model
from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.bars import BAR_KEY
from tickerloom.plans.labels import is_labelled
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import checkpointed, run_concurrently
from tickerloom.warehouse.store import Warehouse


def fit_before(
    examples: DataFrame, label_column: str, cutoff: date
) -> tuple[PipelineModel, int]:
    """Fit a classifier on rows labelled before ``cutoff``; return it and the training row count."""
    return fit_classifier(
        examples.filter(is_labelled() & (col("labelled_on") < cutoff)), label_column
    )


def score_holdout(examples: DataFrame, cutoff: date) -> tuple[PipelineModel, DataFrame]:
    """Return the five-session model as of ``cutoff`` and its predictions from that date onwards."""
    model, train_rows = fit_before(examples, "target_5d", cutoff)
    scored = model.transform(examples.filter(col("date") >= cutoff))
    return model, scored.select(
        *BAR_KEY,
        "target_5d",
        lit(train_rows).cast("bigint").alias("train_rows"),
        "probability",
        (col("probability") > 0.5).cast("int").alias("prediction"),
    )


def direction_model_5d(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
) -> DataFrame:
    """Train a five-session price direction classifier and score the holdout year.

    The model uses only the training table's indicators, as the other features are mostly null.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    examples = checkpointed(MarketPlanBuilder.at(spark, data_dir, dates).examples())
    model, scored = score_holdout(examples, dates.holdout_start)
    metrics = classifier_metrics(
        scored.withColumn("year", year("date")), "target_5d", ["year"]
    )
    run_concurrently(
        spark,
        [
            partial(save_model, warehouse, "direction_5d", model),
            partial(report_metrics, warehouse, "direction_5d", metrics),
        ],
    )
    return scored
