"""Helpers for comparing Spark results with DuckDB results over the same landing tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.sources.landing import SCHEMAS

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-9


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each landing table registered as a view of the same name."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match within float tolerance, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_values_match(actual[name], expected[name]))
        assert not mismatches.size, (
            f"{mismatches.size} rows differ in {name}, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    if left.equals(right):
        return np.ones(len(left), dtype=bool)
    if not pa.types.is_floating(left.type):
        return np.array([a == b for a, b in zip(left.to_pylist(), right.to_pylist())])
    is_close = np.isclose(
        left.to_numpy(),
        right.to_numpy(),
        RELATIVE_TOLERANCE,
        ABSOLUTE_TOLERANCE,
        equal_nan=True,
    )
    return is_close & (left.is_null().to_numpy() == right.is_null().to_numpy())
