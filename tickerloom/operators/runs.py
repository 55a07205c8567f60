"""Identify runs of consecutive rows with equal values (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, struct


def is_run_start(value_cols: Sequence[str], window: WindowSpec) -> Column:
    """Flag rows that start a window partition or differ from the previous row (null-safe)."""
    row = struct(*value_cols)
    return ~row.eqNullSafe(lag(row).over(window))


def with_run_id(
    df: DataFrame, value_cols: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Add ``run``, a 1-based run ID within each window partition."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged_df = df.withColumn("run", is_run_start(value_cols, window).cast("int"))
    return flagged_df.withColumn("run", F.sum("run").over(cumulative_window))
