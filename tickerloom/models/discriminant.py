"""Linear discriminant analysis (LDA): a logistic model fitted from class means and covariance.

Both are derived from sums of cross-products, which are additive over time and cover every subset
of the inputs. Any number of models can therefore be fitted in a single pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr

from tickerloom.models.linear import (
    INDICATOR_INPUTS,
    RIDGE,
    Inputs,
    clipped_terms,
    logistic,
)


def with_design_terms(
    examples: DataFrame, *keep_cols: str, inputs: Inputs = INDICATOR_INPUTS
) -> DataFrame:
    """Select ``keep_cols`` and the design matrix terms ``x0``, ``x1``, etc.

    The first term is constant, so the cross-product sums also include the row count and column sums.
    """
    terms = enumerate(["1D", *clipped_terms(inputs)])
    return examples.selectExpr(*keep_cols, *[f"{term} AS x{i}" for i, term in terms])


def compute_class_sums(
    df: DataFrame, label_col: str, *by: Column, inputs: Inputs = INDICATOR_INPUTS
) -> list[Row]:
    """Collect the cross-product sums, grouped by label and ``by``, which must be low-cardinality."""
    index_pairs = zip(*np.triu_indices(len(inputs) + 1))
    products_sql = ", ".join(f"sum(x{i} * x{j})" for i, j in index_pairs)
    grouped = df.groupBy(col(label_col).alias("label"), *by)
    return grouped.agg(expr(f"array({products_sql})").alias("products")).collect()


def fit_from_sums(
    class_sums: Sequence[Row],
    inputs: Inputs = INDICATOR_INPUTS,
    without: str | None = None,
) -> tuple[int, list[float]]:
    """Return the training row count and each term's weight in the log odds of a price rise.

    The input named by ``without`` gets zero weight. All weights are zero if either class is absent.
    """
    indices = [0, *[i for i, formula in enumerate(inputs, 1) if formula != without]]
    weights = np.zeros(len(inputs) + 1)
    neg_gram, pos_gram = (
        _class_gram_matrix(class_sums, label, len(weights))[np.ix_(indices, indices)]
        for label in (0, 1)
    )
    if neg_gram[0, 0] and pos_gram[0, 0]:
        weights[indices] = _fit_discriminant(neg_gram, pos_gram)
    return int(neg_gram[0, 0] + pos_gram[0, 0]), weights.tolist()


def probability(inputs: Inputs = INDICATOR_INPUTS) -> Column:
    """Return the probability of a price rise from a row's design terms and ``weights`` array."""
    return expr(
        logistic(" + ".join(f"weights[{i}] * x{i}" for i in range(len(inputs) + 1)))
    )


def _class_gram_matrix(
    class_sums: Sequence[Row], label: int, num_terms: int
) -> np.ndarray:
    matrix = np.zeros((num_terms, num_terms))
    upper_indices = np.triu_indices(num_terms)
    class_products = [
        np.array(row.products) for row in class_sums if row.label == label
    ]
    matrix[upper_indices] = matrix.T[upper_indices] = sum(class_products)
    return matrix


def _fit_discriminant(neg_gram: np.ndarray, pos_gram: np.ndarray) -> np.ndarray:
    neg_count = neg_gram[0, 0]
    pos_count = pos_gram[0, 0]
    neg_mean = neg_gram[0, 1:] / neg_count
    pos_mean = pos_gram[0, 1:] / pos_count
    mean_products = np.outer(neg_gram[0, 1:], neg_mean) + np.outer(
        pos_gram[0, 1:], pos_mean
    )
    covariance = ((neg_gram + pos_gram)[1:, 1:] - mean_products) / (
        neg_count + pos_count
    )
    # The epsilon prevents a constant input, whose variance is only rounding noise, from getting weight.
    regularised = covariance + np.diag(RIDGE * covariance.diagonal() + 1e-10)
    weights = np.linalg.solve(regularised, pos_mean - neg_mean)
    intercept = np.log(pos_count / neg_count) - weights @ (pos_mean + neg_mean) / 2
    return np.append(intercept, weights)
