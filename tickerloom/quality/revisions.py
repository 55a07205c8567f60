"""Bar version history (SCD Type 2), used to reproduce past datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
)

from tickerloom.functions.numbers import positive_or_null, round_half_away_from_zero
from tickerloom.operators.ranking import rank_in_slices
from tickerloom.operators.runs import is_run_start
from tickerloom.operators.skew import CROWDED_ROWS, route_by_group_size
from tickerloom.operators.versions import latest
from tickerloom.plans.bars import BAR_KEY, DELIVERY_ORDER, has_key, with_finite_values
from tickerloom.session import checkpointed
from tickerloom.sources.landing import BAR_VALUES, LandingReader
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import TableSpec

BAR_VERSIONS = TableSpec(
    "bar_versions",
    "ticker string, date date, version int, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    + ", ".join(f"{name} double" for name in BAR_VALUES),
    (*BAR_KEY, "version"),
)

# Restated closes are rounded again, so their ratios to the old closes need a tolerance.
FACTOR_TOLERANCE_BOUNDS = (0.999, 1.001)


def bar_versions(
    deliveries: DataFrame, skew_threshold: int = CROWDED_ROWS
) -> DataFrame:
    """Return one row per change in a bar's values, valid from its fetch time to the next change.

    Most bars have few deliveries and are compared with a window. Hot keys (frequently polled
    bars) are distributed across many tasks instead, to avoid skew.
    """
    cleaned = with_finite_values(deliveries.filter(has_key()))
    return route_by_group_size(
        cleaned,
        BAR_KEY,
        _build_versions_with_window,
        _build_versions_with_rank_join,
        skew_threshold,
    )


def is_same_factor(ratio: Column, factor: Column | float) -> Column:
    """Check whether a ratio of closes equals ``factor`` within the rounding tolerance."""
    return round_half_away_from_zero(try_divide(ratio, lit(factor)), 9).between(
        *FACTOR_TOLERANCE_BOUNDS
    )


def estimate_adjustment_factors(
    ratios: DataFrame, group: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Estimate each group's ``factor`` as its lower median ``ratio`` and aggregate matching bars.

    Each group must have a single ticker and unique dates, so the date range bounds its size.
    """
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ratio)")
    return (
        ratios.withColumn("factor", median.over(Window.partitionBy(*group)))
        .filter(is_same_factor(col("ratio"), col("factor")))
        .groupBy(*group, "factor")
        .agg(
            count("*").alias("bars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *extra_aggs,
        )
    )


def is_restatement(history_count_column: str) -> Column:
    """Check that the adjusted ``bars`` number at least two and over half the history up to them."""
    return (col("bars") >= 2) & (2 * col("bars") > col(history_count_column))


def detect_restatements(deliveries: DataFrame) -> DataFrame:
    """Find the fetch dates when most of a ticker's past closes changed by a common ``factor``.

    Short histories qualify too. ``history_bars`` counts the closes known before that fetch date,
    up to the last adjusted one. Each bar is first deduplicated to its latest close per fetch date,
    so the date range bounds the size of every group.
    """
    fetches = deliveries.filter(has_key()).select(
        *BAR_KEY,
        positive_or_null("close").alias("close"),
        *DELIVERY_ORDER,
        col("fetched_at").cast("date").alias("restated_on"),
    )
    daily_closes = latest(fetches, (*BAR_KEY, "restated_on"), DELIVERY_ORDER).dropna(
        subset="close"
    )
    previous_close = lag("close").over(
        Window.partitionBy(*BAR_KEY).orderBy("restated_on")
    )
    ratios = daily_closes.select(
        *BAR_KEY, "restated_on", (col("close") / previous_close).alias("ratio")
    )
    ratios = checkpointed(ratios.filter("ratio IS DISTINCT FROM 1"))
    first_seen = ratios.filter("ratio IS NULL").selectExpr(
        *BAR_KEY, "restated_on AS known_on"
    )
    adjustments = estimate_adjustment_factors(
        ratios.dropna(), ["ticker", "restated_on"]
    ).filter("bars > 1")
    return (
        adjustments.join(first_seen, "ticker")
        .filter("date <= last_date AND known_on < restated_on")
        .groupBy("ticker", "restated_on", "bars", "first_date", "last_date", "factor")
        .agg(count("*").alias("history_bars"))
        .filter(is_restatement("history_bars"))
    )


def restated_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price histories restated for splits or dividends, which a refresh would miss."""
    return detect_restatements(LandingReader(spark, data_dir).read("price_bars"))


def bar_revision_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store every distinct version of each bar with its validity interval."""
    table = Warehouse(spark, warehouse_dir).table(BAR_VERSIONS)
    table.replace(bar_versions(LandingReader(spark, data_dir).read("price_bars")))
    return table.read()


def _build_versions_with_window(deliveries: DataFrame) -> DataFrame:
    delivery_window = Window.partitionBy(*BAR_KEY).orderBy(*DELIVERY_ORDER)
    changes = deliveries.withColumn(
        "changed", is_run_start(BAR_VALUES, delivery_window)
    ).filter("changed")
    return changes.select(
        *BAR_KEY,
        row_number().over(delivery_window).alias("version"),
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(delivery_window).alias("valid_to"),
        *BAR_VALUES,
    )


def _build_versions_with_rank_join(deliveries: DataFrame) -> DataFrame:
    """Build versions for hot keys, using self-joins on consecutive ranks instead of lag/lead."""
    join_keys = [*BAR_KEY, "rank"]
    values = struct(*BAR_VALUES)
    ranked = rank_in_slices(
        deliveries.dropDuplicates(["bar_id"]), BAR_KEY, DELIVERY_ORDER
    )
    previous_values = ranked.select(
        *BAR_KEY, (col("rank") + 1).alias("rank"), values.alias("before")
    )
    changes = ranked.join(previous_values, join_keys, "left").filter(
        ~values.eqNullSafe(col("before"))
    )
    versions = rank_in_slices(
        changes.select(*deliveries.columns), BAR_KEY, DELIVERY_ORDER
    )
    next_versions = versions.select(
        *BAR_KEY, (col("rank") - 1).alias("rank"), col("fetched_at").alias("valid_to")
    )
    return versions.join(next_versions, join_keys, "left").select(
        *BAR_KEY,
        col("rank").cast("int").alias("version"),
        col("fetched_at").alias("valid_from"),
        "valid_to",
        *BAR_VALUES,
    )
