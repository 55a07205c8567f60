"""Compute evaluation metrics, and persist metrics and fitted models in the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tickerloom.functions.numbers import clip
from tickerloom.session import register_pickle_by_value
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import TableSpec

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

# Number of probability bins for the approximate ROC AUC. Values in the same bin count as tied.
ROC_STEPS = 100_000

# Number of salt buckets used to spread tied probabilities across tasks.
_TIE_SLICES = 2**16


def classifier_metrics(
    scored: DataFrame, label_col: str, by: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Compute row count, accuracy, log loss and approximate ROC AUC for each group's labelled rows.

    Rows are pre-aggregated into probability bins to bound the size of the ROC window.
    """
    weight = lit(1) if weight is None else weight
    prob = col("probability")
    is_positive = col(label_col) == 1
    true_class_prob = clip(when(is_positive, prob).otherwise(1 - prob), 1e-15, 1.0)
    bins = (
        scored.filter(is_positive.isNotNull())
        .groupBy(*by, floor(prob * ROC_STEPS).alias("step"))
        .agg(
            F.sum(weight * is_positive.cast("double")).alias("rises"),
            F.sum(weight * (~is_positive).cast("double")).alias("falls"),
            F.sum(weight * ((prob > 0.5) == is_positive).cast("double")).alias("hits"),
            F.sum(-weight * F.log(true_class_prob)).alias("loss"),
        )
    )
    auc_sql = "try_divide(sum(rises * falls_below), sum(rises) * sum(falls))"
    cumulative_negatives = F.sum("falls").over(Window.partitionBy(*by).orderBy("step"))
    return (
        bins.withColumn("falls_below", cumulative_negatives - col("falls") / 2)
        .groupBy(*by)
        .agg(
            expr("bigint(sum(rises + falls)) AS row_count"),
            expr("sum(hits) / sum(rises + falls) AS accuracy"),
            expr("sum(loss) / sum(rises + falls) AS log_loss"),
            expr(auc_sql).alias("approx_roc_area"),
        )
    )


def exact_roc_auc(scored: DataFrame, label_col: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's exact ``auc``, counting ties as half; null if either class is absent.

    A salted range sort spreads each group, including tied scores, across tasks. Each task counts
    the pairs within its segments, and pairs across segments are derived from the segment totals.
    """
    salted = scored.select(
        *by,
        coalesce("probability", lit(-np.inf)).alias("probability"),
        zeroifnull(label_col).cast("double").alias("rose"),
        pmod(xxhash64(*scored.columns), lit(_TIE_SLICES)).alias("spread"),
    )
    sort_cols = [*by, "probability"]
    sorted_df = (
        salted.repartitionByRange(*sort_cols, "spread")
        .drop("spread")
        .sortWithinPartitions(*sort_cols)
    )
    stats_schema = StructType.fromDDL(
        "probability double, rises double, falls double, lead double"
    )
    schema = StructType([*salted.select(*by).schema, *stats_schema])
    segments = (
        sorted_df.mapInArrow(partial(_stretches, list(by)), schema)
        .groupBy(*sort_cols)
        .agg(*[F.sum(name).alias(name) for name in ("rises", "falls", "lead")])
    )
    cumulative_negatives = F.sum("falls").over(
        Window.partitionBy(*by).orderBy("probability")
    )
    auc_sql = "try_divide(sum(rises * falls_below + lead), sum(rises) * sum(falls))"
    ranked = segments.withColumn("falls_below", cumulative_negatives - col("falls") / 2)
    return ranked.groupBy(*by).agg(expr(auc_sql).alias("auc"))


def _stretches(
    by: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each group of a sorted batch into segments: lowest score, highest score and the rest.

    Only ties at the lowest and highest scores can span batches. Each segment reports its minimum
    ``probability`` and ``lead``: its concordant pairs minus half of all its positive-negative pairs.
    """
    for batch in batches:
        list_aggs = [("probability", "list"), ("rose", "list")]
        groups = pa.table(batch).group_by(by, use_threads=False).aggregate(list_aggs)
        for i in range(len(groups)):
            probs, labels = (
                groups[f"{name}_list"][i].values.to_numpy() for name, _ in list_aggs
            )
            unique_probs, prob_indices = np.unique(probs, return_inverse=True)
            positives, negatives = np.bincount(prob_indices, labels), np.bincount(
                prob_indices, 1 - labels
            )
            starts = sorted({0, min(1, len(unique_probs) - 1), len(unique_probs) - 1})
            concordant = positives * (negatives.cumsum() - negatives / 2)
            positives, negatives, concordant = (
                np.add.reduceat(values, starts)
                for values in (positives, negatives, concordant)
            )
            excess_concordant = concordant - positives * (
                negatives.cumsum() - negatives / 2
            )
            group_keys = {name: pa.repeat(groups[name][i], len(starts)) for name in by}
            stats = {
                "probability": unique_probs[starts],
                "rises": positives,
                "falls": negatives,
                "lead": excess_concordant,
            }
            yield pa.record_batch(group_keys | stats)


def metrics_table(name: str) -> TableSpec:
    """Return the spec of the table that holds a model's latest metrics."""
    return TableSpec(f"{name}_metrics")


def report_metrics(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    """Store and log a model's metrics, one row per split or period."""
    table = warehouse.table(metrics_table(name))
    table.replace(metrics)
    for row in table.read().collect():
        log.info("%s: %s", name, row.asDict())


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save ``model`` to the warehouse under ``name``, overwriting any existing version."""
    with warehouse.overwriting(f"models/{name}") as staging_dir:
        model.save(staging_dir.path)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the model saved in the warehouse under ``name``."""
    return PipelineModel.load(f"{warehouse.root.path}/models/{name}")
