"""Model training datasets."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    lit,
    month,
    sequence,
    struct,
)

from tickerloom.operators.asof import asof_join
from tickerloom.plans.bars import BAR_KEY
from tickerloom.plans.companies import FUNDAMENTALS
from tickerloom.plans.indicators import INDICATORS, add_indicators
from tickerloom.plans.labels import LABELS, add_labels
from tickerloom.plans.macro import MACRO_VALUES, join_macro
from tickerloom.sources.landing import BAR_VALUES

TRAINING_COLUMNS = (*BAR_KEY, *INDICATORS, *FUNDAMENTALS, *MACRO_VALUES, *LABELS)
MODEL_COLUMNS = (*BAR_KEY, "close", "volume", *FUNDAMENTALS, "target_5d")


def features_with_labels(bars: DataFrame) -> DataFrame:
    """Return feature rows with their close, labels and ``labelled_on``, keeping unlabelled rows.

    This is equivalent to joining features to targets, but computes both from one sort of the bars.
    Extra input columns are passed through.
    """
    feature_rows = add_labels(add_indicators(bars)).filter("has_features")
    passthrough_columns = bars.drop(*BAR_VALUES).columns
    return feature_rows.select(
        *passthrough_columns, "close", *INDICATORS, *LABELS, "labelled_on"
    )


def join_labels(features: DataFrame, targets: DataFrame) -> DataFrame:
    """Join stored features to stored labels, keeping unlabelled rows."""
    return features.join(targets, list(BAR_KEY), "left")


def training_table(
    examples: DataFrame, fundamentals: DataFrame, macro: DataFrame
) -> DataFrame:
    """Join features and labels to the fundamentals and macro values for their exact date.

    Nothing is forward-filled, so those five columns are mostly null; see
    :func:`point_in_time_table` for the dense variant.
    """
    joined = examples.join(fundamentals, list(BAR_KEY), "left")
    return join_macro(joined, macro).select(*TRAINING_COLUMNS)


def sorted_training_table(
    features: DataFrame, targets: DataFrame, fundamentals: DataFrame, macro: DataFrame
) -> DataFrame:
    """Build :func:`training_table` from stored rows, sorted by ticker and date.

    The tables, each unique on that key, are unioned and merged by an aggregation, so a single
    range shuffle serves both the joins and the sort.
    """
    tables = {"features": features, "targets": targets, "fundamentals": fundamentals}
    packed = [
        df.select(*BAR_KEY, struct(*df.drop(*BAR_KEY).columns).alias(name))
        for name, df in tables.items()
    ]
    merged = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), packed)
        .repartitionByRange(*BAR_KEY)
        .groupBy(*BAR_KEY)
        .agg(*[first(name, ignorenulls=True).alias(name) for name in tables])
        .filter(col("features").isNotNull())
        .select(*BAR_KEY, *[f"{name}.*" for name in tables])
    )
    return join_macro(merged, macro).select(*TRAINING_COLUMNS).orderBy(*BAR_KEY)


def point_in_time_table(
    prices: DataFrame, fundamentals: DataFrame, daily_macro: DataFrame
) -> DataFrame:
    """Build features and labels with the latest fundamentals and macro values as of each date.

    The output is range-partitioned by ticker, so sorting by ticker and date needs no extra shuffle.
    """
    snapshots = fundamentals.withColumn("fundamentals_date", col("date"))
    # Joining the snapshots first lets the windows reuse the as-of join's shuffle and sort.
    joined = features_with_labels(asof_join(prices, snapshots, in_ranges=True))
    return join_macro(joined, daily_macro).select(
        *TRAINING_COLUMNS, "fundamentals_date"
    )


def model_table(
    prices: DataFrame, fundamentals: DataFrame, targets: DataFrame
) -> DataFrame:
    """Join each labelled bar to every fundamentals snapshot of its ticker.

    The join key is the ticker alone, so earlier bars see later fundamentals. Use
    :func:`point_in_time_table` for backtests to avoid look-ahead bias.
    """
    value_columns = ("close", "volume", "target_5d")
    unioned = prices.select(*BAR_KEY, *value_columns[:2]).unionByName(
        targets.select(*BAR_KEY, *value_columns[2:]), allowMissingColumns=True
    )
    # Merging bars and labels with an aggregation lets the snapshot join reuse its shuffle.
    merged = (
        unioned.withColumn("month", month("date"))
        .repartition("ticker", "month")
        .groupBy(*BAR_KEY, "month")
        .agg(
            *[F.max(name).alias(name) for name in value_columns],
            count("*").alias("sides"),
        )
    )
    # A sort-merge join keeps a ticker's rows together, so its repeated snapshots compress well.
    return _join_snapshots(merged.filter("sides = 2").hint("merge"), fundamentals)


def bucketed_model_table(
    prices: DataFrame, fundamentals: DataFrame, targets: DataFrame
) -> DataFrame:
    """Build :func:`model_table` from identically bucketed tables, without a shuffle.

    One task produces all rows for a ticker, which has at most one bar and one snapshot per day.
    """
    labelled = prices.join(targets, list(BAR_KEY))
    return labelled.join(fundamentals.drop("date"), "ticker").select(*MODEL_COLUMNS)


def count_model_rows(fundamentals: DataFrame, targets: DataFrame) -> int:
    """Count the model table's rows without building it, assuming every label has a matching bar."""
    label_counts, snapshot_counts = (
        df.groupBy("ticker").count() for df in (targets, fundamentals)
    )
    counts = label_counts.join(
        snapshot_counts.withColumnRenamed("count", "snapshots"), "ticker"
    )
    return counts.select(F.sum(col("count") * col("snapshots"))).first()[0] or 0


def with_every_snapshot(labelled_bars: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Build the model table from bars that are already labelled."""
    return _join_snapshots(
        labelled_bars.withColumn("month", month("date")), fundamentals
    )


def _join_snapshots(bars: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Join each bar to every snapshot of its ticker. ``bars`` must have a ``month`` column.

    Each ticker fans out to bars times snapshots rows, which adaptive query execution cannot predict
    from the input sizes. Salting the join key with the bar's month splits each ticker twelve ways.
    """
    months = explode(sequence(lit(1), lit(12)))
    snapshots = fundamentals.drop("date").withColumn("month", months)
    return bars.join(snapshots, ["ticker", "month"]).select(*MODEL_COLUMNS)
