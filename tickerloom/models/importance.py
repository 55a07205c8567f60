"""Drop-column feature importance for the five-session direction model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from tickerloom.models.discriminant import (
    compute_class_sums,
    fit_from_sums,
    probability,
    with_design_terms,
)
from tickerloom.models.records import exact_roc_auc, report_metrics
from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans.bars import BAR_KEY
from tickerloom.plans.indicators import INDICATORS
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.session import checkpointed, create_literal_df
from tickerloom.warehouse.store import Warehouse

FULL_MODEL = "none"

# Maps each indicator to its input expression and clipping bound. Each expression uses only its own
# indicator. Prices are expressed relative to the bar's close.
INDICATOR_INPUTS = {
    "ma20": ("try_divide(close, ma20) - 1", 0.25),
    "ma50": ("try_divide(close, ma50) - 1", 0.4),
    "bb_upper": ("try_divide(bb_upper, close) - 1", 0.5),
    "bb_lower": ("try_divide(bb_lower, close) - 1", 0.5),
    "bb_position": ("bb_position - 0.5", 1.0),
    "ma20_diff": ("try_divide(ma20_diff, close)", 0.25),
    "momentum_5": ("try_divide(momentum_5, close)", 0.2),
    "return": ("`return`", 0.1),
    "volatility": ("volatility", 0.1),
    "rsi_14": ("rsi_14 / 100 - 0.5", 0.5),
    "close_lag_1": ("try_divide(close_lag_1, close) - 1", 0.1),
    "close_lag_2": ("try_divide(close_lag_2, close) - 1", 0.15),
}


def score_ablations(labelled: DataFrame, cutoff: date) -> DataFrame:
    """Score rows from ``cutoff`` onwards with thirteen models trained on labels known before it.

    Apart from the full model, each omits its ``left_out`` indicator and uses the other eleven.
    """
    inputs = dict(INDICATOR_INPUTS.values())
    design_df = checkpointed(
        with_design_terms(labelled, *BAR_KEY, "target_5d", "labelled_on", inputs=inputs)
    )
    class_sums = compute_class_sums(
        design_df.filter(col("labelled_on") < cutoff), "target_5d", inputs=inputs
    )

    def fit_ablation(left_out: str) -> tuple[str, int, list[float]]:
        formula, _ = INDICATOR_INPUTS.get(left_out, (None, None))
        return left_out, *fit_from_sums(class_sums, inputs, without=formula)

    models = [
        struct(
            lit(left_out).alias("left_out"),
            lit(train_rows).cast("bigint").alias("train_rows"),
            lit(weights).alias("weights"),
        )
        for left_out, train_rows, weights in map(
            fit_ablation, (FULL_MODEL, *INDICATORS)
        )
    ]
    holdout = design_df.filter(col("date") >= cutoff).select(
        "*", inline(array(*models))
    )
    predicted_prob = probability(inputs).alias("probability")
    return holdout.select(
        "left_out", *BAR_KEY, "train_rows", "target_5d", predicted_prob
    )


def compute_importances(scored: DataFrame) -> DataFrame:
    """Compute each model's ``auc`` and ``importance``, the drop in AUC from the full model."""
    auc_by_model = dict(exact_roc_auc(scored, "target_5d", ["left_out"]).collect())
    rows = [
        (left_out, auc, None if auc is None else auc_by_model[FULL_MODEL] - auc)
        for left_out, auc in auc_by_model.items()
    ]
    return create_literal_df(
        scored.sparkSession, rows, "left_out string, auc double, importance double"
    )


def indicator_importance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: RunDates = DEFAULT_DATES,
) -> DataFrame:
    """Measure the drop in the direction model's holdout-year AUC when each indicator is removed."""
    labelled = MarketPlanBuilder.at(spark, data_dir, dates).labelled_examples()
    scored = score_ablations(labelled, dates.holdout_start)
    importances = compute_importances(scored)
    rank = expr("row_number() OVER (ORDER BY importance DESC, left_out) AS place")
    ranking = importances.filter(col("left_out") != FULL_MODEL).select(rank, "*")
    report_metrics(Warehouse(spark, warehouse_dir), "indicator_importance", ranking)
    return scored.join(importances, "left_out")
