"""Data profiling of the training table before model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    year,
)

from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.bars import BAR_KEY
from tickerloom.plans.indicators import INDICATORS
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import checkpointed

PREVIEW_ROWS = 5
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_500


def build_preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows by ticker and date, with row numbers and the full table's shape.

    One pass counts the rows per ticker. Values are then computed only for the first tickers,
    using a filter that is pushed down to the scan.
    """
    ticker_counts = checkpointed(df.groupBy("ticker").count())
    tickers = [row.ticker for row in ticker_counts.orderBy("ticker").take(num_rows)]
    filtered = df.filter(col("ticker").isin(tickers))
    head = filtered.orderBy(*BAR_KEY).limit(num_rows).select(struct("*").alias("row"))
    sortable_row = struct(*[f"row.{name}" for name in BAR_KEY], "row")
    numbered = head.select(posexplode(sort_array(collect_list(sortable_row))))
    return numbered.select(
        (col("pos") + 1).alias("position"),
        "col.row.*",
        ticker_counts.select(F.sum("count")).scalar().alias("total_rows"),
        lit(len(df.columns)).alias("total_columns"),
    )


def compute_yearly_coverage(df: DataFrame) -> DataFrame:
    """Compute the row count, non-null count, min, max and mean per year and numeric column."""

    def build_column_summary(name: str) -> Column:
        value = col(name).cast("double")
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count(value).alias("filled"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
        )

    return _aggregate_by_year(
        df, [build_column_summary(name) for name in df.columns if name not in BAR_KEY]
    )


def compute_yearly_quantiles(
    features: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles per year and indicator using a mergeable sketch."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(name).alias("indicator"),
            count("*").alias("row_count"),
            percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias("values"),
        )
        for name in INDICATORS
    ]
    quantiles = explode(map_from_arrays(lit(list(percentiles)), "values"))
    return (
        _aggregate_by_year(features, summaries)
        .select("*", quantiles.alias("percent", "value"))
        .select("year", "indicator", "percent", "row_count", "value")
    )


def dataset_preview(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Return the first five rows of the sorted training table together with its shape."""
    return build_preview(MarketPlanBuilder.at(spark, data_dir, dates).training_table())


def dataset_coverage(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Report each training column's yearly completeness, exposing joins with low match rates."""
    return compute_yearly_coverage(
        MarketPlanBuilder.at(spark, data_dir, dates).training_table()
    )


def approx_indicator_quantiles(
    spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
) -> DataFrame:
    """Summarise each indicator's yearly distribution for setting thresholds and detecting drift."""
    return compute_yearly_quantiles(
        MarketPlanBuilder.at(spark, data_dir, dates).features()
    )


def _aggregate_by_year(df: DataFrame, summaries: Sequence[Column]) -> DataFrame:
    """Return one row per year and summary, unpivoting only after aggregation."""
    yearly = df.groupBy(year("date").alias("year")).agg(
        array(*summaries).alias("summaries")
    )
    return yearly.select("year", inline("summaries"))
