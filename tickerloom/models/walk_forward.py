"""Walk-forward validation: one twenty-session direction model per quarter, all fitted in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, trunc

from tickerloom.models.discriminant import (
    compute_class_sums,
    fit_from_sums,
    probability,
    with_design_terms,
)
from tickerloom.models.records import classifier_metrics, report_metrics
from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.bars import BAR_KEY
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import checkpointed, create_literal_df
from tickerloom.warehouse.store import Warehouse

WALK_FORWARD_YEARS = 2


def score_walk_forward(
    labelled: DataFrame, quarter_starts: Sequence[date]
) -> DataFrame:
    """Score each quarter's rows with a model trained on labels known before the quarter began."""
    design_df = checkpointed(
        with_design_terms(labelled, *BAR_KEY, "target_20d", "labelled_on")
    )
    # Two rows per calendar quarter are collected, and one per scored quarter is broadcast.
    quarterly_sums = compute_class_sums(
        design_df, "target_20d", trunc("labelled_on", "quarter").alias("known_in")
    )

    def fit_quarter(start: date) -> tuple[date, int, list[float]]:
        return start, *fit_from_sums(
            [row for row in quarterly_sums if row.known_in < start]
        )

    schema = "quarter_start date, train_rows bigint, weights array<double>"
    models = broadcast(
        create_literal_df(
            design_df.sparkSession, map(fit_quarter, quarter_starts), schema
        )
    )
    return (
        design_df.withColumn("quarter_start", trunc("date", "quarter"))
        .join(models, "quarter_start")
        .withColumn("probability", probability())
        .select(*BAR_KEY, "quarter_start", "train_rows", "target_20d", "probability")
    )


def walk_forward_20d(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
) -> DataFrame:
    """Refit the twenty-session model for each quarter of the last two years, using only prior data."""
    last_year = dates.study.last.year
    years = range(last_year - WALK_FORWARD_YEARS + 1, last_year + 1)
    quarter_starts = [date(year, month, 1) for year in years for month in (1, 4, 7, 10)]
    scored = score_walk_forward(
        MarketPlanBuilder.at(spark, data_dir, dates).labelled_examples(), quarter_starts
    )
    metrics = classifier_metrics(scored, "target_20d", ["quarter_start"])
    report_metrics(Warehouse(spark, warehouse_dir), "walk_forward_20d", metrics)
    return scored
