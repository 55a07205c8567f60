"""Macro series: inflation, the interest rate and the volatility index (VIX).

Every DataFrame built here has at most one row per series and calendar day, regardless of feed
size. This bounds the window partitions and makes the results safe to broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tickerloom.functions.numbers import growth
from tickerloom.functions.text import parse_date, parse_decimal
from tickerloom.operators.versions import latest
from tickerloom.periods import Period
from tickerloom.plans.bars import current_bars

# Provider identifiers for the consumer price index, the policy rate and the volatility index.
PRICE_INDEX_SERIES = "CPIAUCSL"
INTEREST_RATE_SERIES = "FEDFUNDS"
VOLATILITY_TICKER = "^VIX"

MACRO_VALUES = ("inflation", "interest_rate", "vix")
OBSERVATIONS_PER_YEAR = 12
PUBLICATION_LAG_DAYS = 45

REGIME_COLUMNS = ("vix_band", "real_rate_positive")

# Inclusive lower bounds of the "tense" and "stressed" VIX bands.
VIX_ELEVATED_THRESHOLD = 20
VIX_STRESSED_THRESHOLD = 30

# Floating-point tolerance: the real rate must exceed this to count as positive.
RATE_TOLERANCE = 1e-9


def get_latest_observations(lines: DataFrame) -> DataFrame:
    """Return the latest ``value`` per series and valid date; unparseable values become null."""
    dated = lines.withColumn("date", parse_date("date")).filter(col("date").isNotNull())
    deduplicated = latest(dated, ("series_id", "date"), ("fetched_at", "obs_id"))
    return deduplicated.select(
        "series_id", "date", parse_decimal("value").alias("value")
    )


def undated_lines(lines: DataFrame) -> DataFrame:
    """Return the rows excluded from the observations because their date is missing or invalid."""
    return lines.filter(parse_date("date").isNull())


def inflation(observations: DataFrame) -> DataFrame:
    """Return the price index and its percentage change over twelve observations.

    Null observations still count towards the lag, so later comparisons stay aligned.
    """
    series_window = Window.partitionBy("series_id").orderBy("date")
    prior_year_value = lag("value", OBSERVATIONS_PER_YEAR).over(series_window)
    return observations.filter(col("series_id") == PRICE_INDEX_SERIES).select(
        "date",
        col("value").alias("inflation_index"),
        (100 * growth("value", prior_year_value)).alias("inflation"),
    )


def interest_rate(observations: DataFrame) -> DataFrame:
    """Return the policy rate in percent."""
    rates = observations.filter(col("series_id") == INTEREST_RATE_SERIES)
    return rates.select("date", col("value").alias("interest_rate"))


def get_vix_closes(deliveries: DataFrame, period: Period) -> DataFrame:
    """Return the daily VIX closes within the period."""
    vix_bars = deliveries.filter((col("ticker") == VOLATILITY_TICKER) & period.holds())
    return current_bars(vix_bars, ("close",)).select("date", col("close").alias("vix"))


def align_macro_series(
    lines: DataFrame, deliveries: DataFrame, period: Period
) -> DataFrame:
    """Align the three series by date, equivalent to a full outer join but with one shuffle."""
    observations = get_latest_observations(lines)
    series = [
        inflation(observations),
        interest_rate(observations),
        get_vix_closes(deliveries, period),
    ]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), series)
    return unioned.groupBy("date").agg(
        *[F.max(name).alias(name) for name in MACRO_VALUES]
    )


def filter_complete_dates(series: DataFrame) -> DataFrame:
    """Keep only the dates that have all three macro values."""
    return series.dropna(subset=list(MACRO_VALUES))


def get_daily_macro_as_of(series: DataFrame, period: Period) -> DataFrame:
    """Return the latest published value of each series as of each day in the period.

    The VIX is available the same day; the monthly series only after a publication lag.
    """
    lag_days = when(col("series") == "vix", 0).otherwise(PUBLICATION_LAG_DAYS)
    values = (
        series.unpivot("date", list(MACRO_VALUES), "series", "value")
        .dropna()
        .withColumn("known_from", date_add("date", lag_days))
    )
    next_known_from = lead("known_from").over(
        Window.partitionBy("series").orderBy("date")
    )
    validity_intervals = values.withColumns(
        {
            "first": greatest("known_from", lit(period.first)),
            "last": least(date_sub(next_known_from, 1), lit(period.last)),
        }
    ).filter(col("first") <= col("last"))
    daily = (
        validity_intervals.withColumn("date", explode(sequence("first", "last")))
        .groupBy("date")
        .agg(*[_pivot_series_value(name) for name in MACRO_VALUES])
    )
    return join_macro(period.days(series.sparkSession), daily)


def join_macro(df: DataFrame, macro: DataFrame) -> DataFrame:
    """Left join the macro values on exact date; unmatched dates get nulls."""
    return df.join(broadcast(macro), "date", "left").select(*df.columns, *MACRO_VALUES)


def add_regime(df: DataFrame) -> DataFrame:
    """Drop rows missing any macro value and add the ``REGIME_COLUMNS``."""
    vix = col("vix")
    band = (
        when(vix < VIX_ELEVATED_THRESHOLD, "calm")
        .when(vix < VIX_STRESSED_THRESHOLD, "tense")
        .otherwise("stressed")
    )
    real_rate_positive = col("interest_rate") - col("inflation") > RATE_TOLERANCE
    return filter_complete_dates(df).withColumns(
        dict(zip(REGIME_COLUMNS, (band, real_rate_positive)))
    )


def _pivot_series_value(series_name: str) -> Column:
    return F.max(when(col("series") == series_name, col("value"))).alias(series_name)
