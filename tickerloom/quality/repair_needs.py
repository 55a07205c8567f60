"""Reconcile stored prices against the feed to determine which repairs are needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tickerloom.functions.numbers import positive_or_null
from tickerloom.plans.bars import BAR_KEY, ticker_date_window, with_finite_values
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.quality.revisions import (
    is_restatement,
    is_same_factor,
    estimate_adjustment_factors,
)
from tickerloom.session import checkpointed
from tickerloom.sources.landing import BAR_VALUES


def compute_repair_needs(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Count the bars an upsert would insert, update or retain per ticker, and flag restatements.

    A restatement's ``factor`` is the stored close divided by the current close.
    """
    old, new = col("old"), col("new")
    ratio = positive_or_null("old.close") / positive_or_null("new.close")
    diff = _pack_bar_values(stored, "old").join(
        _pack_bar_values(current, "new"), list(BAR_KEY), "full"
    )
    diff = checkpointed(
        diff.select(
            *BAR_KEY,
            old.isNull().alias("inserted"),
            (old != new).alias("updated"),
            new.isNull().alias("retained"),
            ratio.alias("ratio"),
            count(ratio).over(ticker_date_window()).alias("ratios_so_far"),
        )
    )
    changed_closes = diff.filter(~is_same_factor(col("ratio"), 1.0))
    restatements = (
        estimate_adjustment_factors(
            changed_closes, ["ticker"], F.max("ratios_so_far").alias("history_bars")
        )
        .filter(is_restatement("history_bars"))
        .selectExpr(
            "ticker", "factor", "bars AS moved_bars", "last_date AS moved_until"
        )
    )
    counts = [
        count_if(action).alias(action) for action in ("inserted", "updated", "retained")
    ]
    repair_action = (
        when(col("factor").isNotNull(), "rebuild")
        .when(col("updated") > 0, "upsert")
        .when(col("inserted") > 0, "append")
        .otherwise("none")
    )
    ticker_counts = diff.groupBy("ticker").agg(*counts)
    return ticker_counts.join(restatements, "ticker", "left").withColumn(
        "need", repair_action
    )


def price_repair_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tickers need an append, upsert or rebuild, without modifying stored prices."""
    market = MarketPlanBuilder.at(spark, data_dir)
    stored = with_finite_values(market.landing.read("stored_prices"))
    return compute_repair_needs(stored, market.current_bars())


def _pack_bar_values(bars: DataFrame, struct_name: str) -> DataFrame:
    return bars.select(*BAR_KEY, struct(*BAR_VALUES).alias(struct_name))
