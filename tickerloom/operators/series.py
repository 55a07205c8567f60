"""Pack each ticker's daily values into one row of arrays for matrix operations on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, struct, unix_date

from tickerloom.session import register_pickle_by_value

register_pickle_by_value(__name__)


def pack_series(df: DataFrame, value_col: str, *extra_aggs: Column) -> DataFrame:
    """Return one row per ticker with arrays of epoch ``days`` and ``values``, plus ``extra_aggs``.

    ``df`` must be unique by ticker and date, so that array length is bounded by the calendar.
    """
    point = struct(unix_date("date").alias("day"), col(value_col).alias("value"))
    packed_df = df.groupBy("ticker").agg(
        collect_list(point).alias("points"), *extra_aggs
    )
    array_cols = {"days": col("points.day"), "values": col("points.value")}
    return packed_df.withColumns(array_cols).drop("points")


def shared_days(series: pa.Table) -> np.ndarray:
    """Return the sorted days present in at least two of the packed series."""
    days, counts = np.unique(
        np.asarray(pc.list_flatten(series["days"])), return_counts=True
    )
    return days[counts > 1]


def to_dense_matrix(
    series: pa.Table | pa.RecordBatch, calendar: np.ndarray, fill: float
) -> np.ndarray:
    """Build a matrix with a row per packed series and a column per day of the sorted calendar."""
    days, values = (
        np.asarray(pc.list_flatten(series[name])) for name in ("days", "values")
    )
    row_idx = np.repeat(
        np.arange(series.num_rows), np.asarray(pc.list_value_length(series["days"]))
    )
    in_calendar = np.isin(days, calendar)
    matrix = np.full((series.num_rows, len(calendar)), fill, dtype=float)
    matrix[row_idx[in_calendar], np.searchsorted(calendar, days[in_calendar])] = values[
        in_calendar
    ]
    return matrix
