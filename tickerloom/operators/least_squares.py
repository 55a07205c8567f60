"""Ordinary least squares per group, as one aggregation followed by column arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, expr, lit, when

# Relative tolerances. A feature is constant if its standard deviation is negligible relative to its
# mean, and collinear if the preceding features leave a negligible part of its variance unexplained.
CONSTANT_TOLERANCE = 1e-11
COLLINEARITY_TOLERANCE = 1e-13


def fit_least_squares(
    df: DataFrame, group: Sequence[str], feature_cols: Sequence[str], outcome: str
) -> DataFrame:
    """Fit an OLS regression of ``outcome`` on ``feature_cols`` for each group.

    The result has ``row_count``, ``intercept``, a ``coef_`` column per feature and ``r_squared``.
    Input columns must not contain nulls. All results except ``row_count`` are null if the solution
    is not unique, and ``r_squared`` is also null if the outcome is constant.
    """
    columns = [*feature_cols, outcome]
    indices = range(len(columns))
    outcome_idx = len(feature_cols)
    stats_df = df.groupBy(*group).agg(
        count("*").alias("row_count"),
        (F.min(outcome) < F.max(outcome)).alias("outcome_varies"),
        lit(True).alias("is_unique"),
        *[avg(columns[i]).alias(f"mean_{i}") for i in indices],
        *[covar_pop(columns[i], columns[i]).alias(f"variance_{i}") for i in indices],
        *[
            covar_pop(columns[min(i, j)], columns[max(i, j)]).alias(f"cell_{i}_{j}")
            for i in indices
            for j in indices
        ],
    )

    # Gauss-Jordan elimination of the covariance matrix. It leaves the coefficients in the last
    # column, and the residual variance in the last cell.
    for k in range(outcome_idx):
        updates = {
            "is_unique": (
                f"is_unique AND sqrt(variance_{k}) > {CONSTANT_TOLERANCE} * abs(mean_{k})"
                f" AND cell_{k}_{k} > {COLLINEARITY_TOLERANCE} * variance_{k}"
            )
        }
        for j in indices[k + 1 :]:
            scaled = f"try_divide(cell_{k}_{j}, cell_{k}_{k})"
            for i in indices:
                reduced = f"cell_{i}_{j} - cell_{i}_{k} * {scaled}"
                updates[f"cell_{i}_{j}"] = scaled if i == k else reduced
        stats_df = stats_df.withColumns(
            {name: expr(sql) for name, sql in updates.items()}
        )

    fitted_mean = " + ".join(
        f"cell_{i}_{outcome_idx} * mean_{i}" for i in range(outcome_idx)
    )
    unexplained_ratio = (
        f"try_divide(cell_{outcome_idx}_{outcome_idx}, variance_{outcome_idx})"
    )
    exprs = {
        "intercept": f"mean_{outcome_idx} - ({fitted_mean})",
        **{
            f"coef_{name}": f"cell_{i}_{outcome_idx}"
            for i, name in enumerate(feature_cols)
        },
        "r_squared": f"if(outcome_varies, 1 - {unexplained_ratio}, NULL)",
    }
    fit_cols = [
        when(col("is_unique"), expr(sql)).alias(name) for name, sql in exprs.items()
    ]
    return stats_df.select(*group, "row_count", *fit_cols)
