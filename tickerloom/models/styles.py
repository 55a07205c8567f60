"""Cluster stocks into four behavioural styles using k-means on median return, volatility and RSI."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    median,
    stddev_pop,
    struct,
    when,
)

from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import checkpointed

log = logging.getLogger(__name__)

NUM_STYLES = 4
MIN_FEATURE_ROWS = 60
STYLE_FEATURES = {
    "median_return": "return",
    "median_volatility": "volatility",
    "median_rsi": "rsi_14",
}

# k-means can converge to a poor local optimum. It is restarted until no cluster is empty and the
# within-cluster variance is at most this fraction of the total.
MAX_UNEXPLAINED = 0.6
MAX_STARTS = 10
MAX_ITERATIONS = 300


def compute_style_features(features: DataFrame) -> DataFrame:
    """Compute the median indicator values for each ticker with enough feature rows."""
    medians = [
        median(indicator).alias(name) for name, indicator in STYLE_FEATURES.items()
    ]
    style_features = features.groupBy("ticker").agg(count("*").alias("rows"), *medians)
    return style_features.filter(col("rows") >= MIN_FEATURE_ROWS).drop("rows")


def assign_styles(
    features: DataFrame, max_starts: int = MAX_STARTS, max_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Add ``cluster_id``, the cluster's minimum ticker; warn on reaching the start or step limit."""
    features = checkpointed(features)
    if (
        features.select(*STYLE_FEATURES).distinct().limit(NUM_STYLES + 1).count()
        <= NUM_STYLES
    ):
        clustered = features.withColumn("style", struct(*STYLE_FEATURES))
    else:
        points, num_features = _standardise_features(features)
        clustered = _fit_best_kmeans(
            points, num_features, max_starts, max_steps
        ).transform(points)
    cluster_ids = clustered.groupBy("style").agg(F.min("ticker").alias("cluster_id"))
    # Safe to broadcast: there are at most four cluster IDs.
    return clustered.join(broadcast(cluster_ids), "style").select(
        *features.columns, "cluster_id"
    )


def stock_style_clusters(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Cluster stocks into four styles by return, volatility and RSI, regardless of sector."""
    return assign_styles(
        compute_style_features(MarketPlanBuilder.at(spark, data_dir, dates).features())
    )


def _standardise_features(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a ``features`` vector of z-scores, skipping constant columns, and also return its size."""
    stats = df.select(
        *[
            when(F.min(name) < F.max(name), array(avg(name), stddev_pop(name))).alias(
                name
            )
            for name in STYLE_FEATURES
        ]
    ).first()
    non_constant = {
        name: moments for name, moments in stats.asDict().items() if moments
    }
    z_scores = [
        (col(name) - mean) / stddev for name, (mean, stddev) in non_constant.items()
    ]
    return df.withColumn("features", array_to_vector(array(*z_scores))), len(z_scores)


def _fit_best_kmeans(
    points: DataFrame, num_features: int, max_starts: int, max_steps: int
) -> KMeansModel:
    attempts = []
    for seed in range(max_starts):
        kmeans = KMeans(k=NUM_STYLES, seed=seed, initSteps=2 + seed, maxIter=max_steps)
        model = kmeans.setPredictionCol("style").fit(points)
        if model.summary.numIter >= max_steps:
            log.warning(
                "k-means reached the limit of %d steps in start %d", max_steps, seed + 1
            )
        sizes = model.summary.clusterSizes
        empty_clusters = NUM_STYLES - sum(size > 0 for size in sizes)
        unexplained_ratio = model.summary.trainingCost / (num_features * sum(sizes))
        if not empty_clusters and unexplained_ratio <= MAX_UNEXPLAINED:
            return model
        attempts.append((empty_clusters, unexplained_ratio, seed, model))
    empty_clusters, unexplained_ratio, _, model = min(attempts)
    log.warning(
        "k-means reached the limit of %d starts: %d styles are empty and %.0f%% is unexplained",
        max_starts,
        empty_clusters,
        100 * unexplained_ratio,
    )
    return model
