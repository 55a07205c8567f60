"""Compute the leading singular vector of a days-by-tickers matrix using block Lanczos iteration.

The ticker series stay distributed across the cluster. Only vectors with one entry per calendar
day are sent to the tasks and aggregated from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit

from tickerloom.operators.series import to_dense_matrix
from tickerloom.session import checkpointed, register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_VECTORS = 32
TOLERANCE = 1e-10

_MAX_CELLS_PER_BATCH = 4_000_000


def leading_loadings(series: DataFrame) -> DataFrame:
    """Return ``sessions`` and ``loading`` per packed series, with the vector's ``explained_share``.

    Missing days are treated as zero. The loadings have unit norm and a non-negative sum.
    """
    series = checkpointed(series.select("ticker", "days", "values"))
    daily_sums = (
        series.select(inline(arrays_zip("days", "values")))
        .groupBy("days")
        .agg(F.sum("values").alias("total"), F.sum(col("values") ** 2).alias("squares"))
        .toArrow()
        .sort_by("days")
    )
    calendar = daily_sums["days"].to_numpy()
    totals = daily_sums["total"].to_numpy()
    explained_share, weights = 0.0, totals
    if len(calendar):
        eigenvalue, factor = _leading_eigenpair(series, calendar, totals)
        explained_share = eigenvalue / daily_sums["squares"].to_numpy().sum()
        weights = np.copysign(1.0, factor @ totals) * factor / np.sqrt(eigenvalue)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in _iter_dense_chunks(batches, calendar):
            sessions = chunk["days"].value_lengths().cast(pa.int64())
            yield pa.record_batch(
                {
                    "ticker": chunk["ticker"],
                    "sessions": sessions,
                    "loading": matrix @ weights,
                }
            )

    loadings = series.mapInArrow(
        project, "ticker string, sessions bigint, loading double"
    )
    return loadings.withColumn("explained_share", lit(float(explained_share)))


def _leading_eigenpair(
    series: DataFrame, calendar: np.ndarray, guess: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue of the days-by-days Gram matrix Z Z' and its eigenvector."""
    basis = products = np.empty((len(calendar), 0))
    noise = np.random.default_rng(0).standard_normal((len(calendar), BLOCK_VECTORS - 1))
    block = _orthonormalise_against(
        np.column_stack([guess / (np.abs(guess).max() or 1), noise]), basis
    )
    while block.size:
        product = _apply_gram(series, calendar, block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, product])
        eigenvalues, coeffs = np.linalg.eigh(basis.T @ products)
        eigenvalue = eigenvalues[-1]
        vector = basis @ coeffs[:, -1]
        if (
            np.linalg.norm(products @ coeffs[:, -1] - eigenvalue * vector)
            <= TOLERANCE * eigenvalue
        ):
            break
        block = _orthonormalise_against(product, basis)
    return eigenvalue, vector


def _orthonormalise_against(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise ``vectors`` against ``basis``, in two passes to reduce rounding error."""
    for threshold in (1e-13 * np.linalg.norm(vectors), 0.5):
        residual = vectors - basis @ (basis.T @ vectors)
        left_vectors, singular_values, _ = np.linalg.svd(residual, full_matrices=False)
        vectors = left_vectors[:, singular_values > threshold]
    return vectors


def _apply_gram(
    series: DataFrame, calendar: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply Z Z' by ``block`` in one pass by summing each task's product over its tickers."""

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(block.shape)
        for _, matrix in _iter_dense_chunks(batches, calendar):
            product += matrix.T @ (matrix @ block)
        indices = np.flatnonzero(product)
        yield pa.record_batch({"cell": indices, "value": product.ravel()[indices]})

    partials = series.mapInArrow(compute_partial_product, "cell bigint, value double")
    sums = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    product = np.zeros(block.size)
    product[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return product.reshape(block.shape)


def _iter_dense_chunks(
    batches: Iterator[pa.RecordBatch], calendar: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        chunk_size = max(_MAX_CELLS_PER_BATCH // len(calendar), 1)
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, to_dense_matrix(chunk, calendar, fill=0.0)
