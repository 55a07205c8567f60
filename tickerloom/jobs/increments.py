"""Incremental updates of features and labels from new, late-arriving and restated bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from tickerloom.jobs.loader import Loader
from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.bars import BAR_KEY, get_current_bars
from tickerloom.plans.labels import LABELS
from tickerloom.plans.repairs import FEATURE_ROWS, TARGET_ROWS, Derivation
from tickerloom.warehouse import specs
from tickerloom.warehouse.table import Table, TableSpec

DEFAULT_CUTOFF = date(2023, 7, 1)

# A restatement scales all closes by one factor, so returns change only by floating-point error.
RETURN_TOLERANCE = 1e-11


def refresh_affected_rows(
    table: Table, derivation: Derivation, prices: Table, changed: DataFrame
) -> None:
    """Insert, update and delete the rows of ``table`` affected by the ``changed`` bars."""
    table.upsert(derivation.repairs(prices.read, changed), deleted=~col("present"))


def apply_increment(
    prices: Table, table: Table, derivation: Derivation, bars: DataFrame
) -> None:
    """Upsert bars into ``prices`` and refresh the affected rows of a derived table.

    The refresh is based on the whole increment, not just the rows the upsert changed. If a run
    fails between the two writes, reapplying the same increment completes it.
    """
    refresh_affected_rows(table, derivation, prices, changed=prices.upsert(bars))
    prices.shelve_if_due()


def diff_labels(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two target tables; return inserted, deleted and updated keys with their new labels."""

    def pack_labels(df: DataFrame, name: str) -> DataFrame:
        return df.select(*BAR_KEY, struct(*LABELS).alias(name))

    max_abs_diff = greatest(
        *[F.abs(col("new")[name] - col("old")[name]) for name in LABELS]
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .when(max_abs_diff > RETURN_TOLERANCE, "updated")
    )
    return (
        pack_labels(old_df, "old")
        .join(pack_labels(new_df, "new"), list(BAR_KEY), "full")
        .select(*BAR_KEY, action.alias("action"), "new.*")
        .filter(col("action").isNotNull())
    )


def incremental_features(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Update the stored features with the bars fetched since ``cutoff``.

    Returns the features table, with ``is_new`` flagging newly inserted keys.
    """
    loader = Loader.at(spark, data_dir, warehouse_dir, dates)
    old_df = _run_incremental_update(loader, specs.FEATURES, FEATURE_ROWS, cutoff)
    unchanged_df, remaining_df = loader.warehouse.table(specs.FEATURES).read_apart()
    existing_keys = old_df.select(*BAR_KEY, lit(False).alias("is_new"))
    flagged_df = remaining_df.join(existing_keys, list(BAR_KEY), "left").fillna(
        True, "is_new"
    )
    return flagged_df.unionByName(unchanged_df.withColumn("is_new", lit(False)))


def incremental_targets(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Update the stored labels with the bars fetched since ``cutoff`` and return the changes."""
    loader = Loader.at(spark, data_dir, warehouse_dir, dates)
    old_df = _run_incremental_update(loader, specs.TARGETS, TARGET_ROWS, cutoff)
    return diff_labels(old_df, loader.warehouse.read(specs.TARGETS))


def _run_incremental_update(
    loader: Loader, spec: TableSpec, derivation: Derivation, cutoff: date
) -> DataFrame:
    """Apply the increment to a derived table and return its pre-update snapshot.

    Tables that have never been written are first backfilled from bars fetched before the cutoff.
    """
    landing = loader.market.landing
    prices = loader.warehouse.table(specs.PRICES)
    table = loader.warehouse.table(spec)
    is_before_cutoff = col("fetched_at") < lit(cutoff).cast("timestamp_ntz")

    def read_bars(predicate: Column) -> DataFrame:
        raw_bars = landing.read("price_bars").filter(predicate)
        return get_current_bars(
            raw_bars, landing.read("watchlist"), loader.market.dates.study
        )

    increment_df = read_bars(~is_before_cutoff)
    baseline_df = read_bars(is_before_cutoff)
    if not prices.batches():
        # Defer shelve_if_due() until after the increment, which could invalidate its output.
        prices.replace(baseline_df)
        baseline_df = loader.stored_prices()
    else:
        # Another derived table's job may already have applied the increment to the prices.
        unchanged_df = loader.stored_prices().join(
            increment_df, list(BAR_KEY), "left_anti"
        )
        baseline_df = unchanged_df.unionByName(
            baseline_df.join(increment_df, list(BAR_KEY), "left_semi")
        )
    if not table.batches():
        table.replace(derivation.annotate(baseline_df).filter("present"))
    old_df = table.read()
    apply_increment(prices, table, derivation, increment_df)
    return old_df
