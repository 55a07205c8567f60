"""Data quality checks on the raw bar feed, including superseded versions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from tickerloom.functions.numbers import finite_or_null
from tickerloom.plans.bars import has_key
from tickerloom.session import run_concurrently
from tickerloom.sources.landing import BAR_VALUES, DELIVERY_SCHEMA, LandingReader
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import TableSpec

ACCEPTED_BARS = TableSpec("accepted_bars", DELIVERY_SCHEMA, ("bar_id",))
QUARANTINED_BARS = TableSpec(
    "quarantined_bars", f"{DELIVERY_SCHEMA}, reasons string", ("bar_id",)
)

# Sketches of 2**14 hashes are exact up to that count, with a standard error of 0.8% beyond it.
SKETCH_LOG_SIZE = 14


def get_rule_violations() -> Column:
    """Return the comma-separated names of the rules a row violates; empty if the row is valid."""
    open_, high, low, close, volume = values = [
        finite_or_null(name) for name in BAR_VALUES
    ]
    rules = {
        "null_key": ~has_key(),
        "missing_value": greatest(*[value.isNull() for value in values]),
        "bad_price": least(open_, high, low, close) <= 0,
        "bad_volume": volume < 0,
        "bad_range": (high < greatest(open_, low, close)) | (low > least(open_, close)),
    }
    return concat_ws(
        ",", *[when(is_violated, name) for name, is_violated in rules.items()]
    )


def estimate_distinct_counts_by_period(deliveries: DataFrame) -> DataFrame:
    """Count deliveries and estimate distinct tickers and bars per month, per year and for ``all``.

    The feed is scanned once to build monthly sketches, which are merged for years and the total.
    Unlike HyperLogLog's running estimate, a theta sketch does not depend on row order.
    """
    hashes = {"tickers": xxhash64("ticker"), "bars": xxhash64("ticker", "date")}
    sketches = [
        theta_sketch_agg(hashes[name], SKETCH_LOG_SIZE).alias(name) for name in hashes
    ]
    monthly = (
        deliveries.filter(has_key())
        .groupBy(trunc(col("fetched_at").cast("date"), "month").alias("month"))
        .agg(count("*").alias("deliveries"), *sketches)
    )
    month = col("month").cast("string")
    periods = array(
        *[substring_index(month, "-", num_parts) for num_parts in (2, 1)], lit("all")
    )
    return (
        monthly.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            *[
                theta_sketch_estimate(theta_union_agg(name, SKETCH_LOG_SIZE)).alias(
                    name
                )
                for name in hashes
            ],
        )
    )


def bar_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Route each raw bar to the accepted or quarantine table and return the quarantined rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries = LandingReader(spark, data_dir).read("price_bars")
    is_valid = get_rule_violations() == ""
    valid_df = deliveries.filter(is_valid).dropDuplicates(["bar_id"])
    invalid_df = deliveries.filter(~is_valid).dropDuplicates(["bar_id"])
    run_concurrently(
        spark,
        [
            partial(warehouse.append, ACCEPTED_BARS, valid_df),
            partial(
                warehouse.quarantine,
                QUARANTINED_BARS,
                invalid_df.withColumn("reasons", get_rule_violations()),
            ),
        ],
    )
    return warehouse.read(QUARANTINED_BARS).select(
        "bar_id", "ticker", "date", "reasons"
    )


def approx_feed_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct ticker and bar counts per month, per year and overall."""
    return estimate_distinct_counts_by_period(
        LandingReader(spark, data_dir).read("price_bars")
    )
