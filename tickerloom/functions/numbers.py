"""Numeric column expressions that use null as the only missing value."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, signum, try_divide, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, as_column(value))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    value = as_column(value)
    return when((value > 0) & (value < math.inf), value)


def growth(new: Column | str, old: Column | str) -> Column:
    """Return the fractional change from ``old`` to ``new``, or null if ``old`` is zero."""
    return try_divide(new, old) - 1


def clip(value: Column | str, lower: float, upper: float) -> Column:
    """Clamp the value to the given bounds. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_half_away_from_zero(value: Column | str, digits: int) -> Column:
    """Round half away from zero in double arithmetic, avoiding a BigDecimal allocation per row."""
    scale = 10.0**digits
    scaled = as_column(value) * scale
    nearest = rint(scaled)
    is_tie = F.abs(scaled - nearest) == 0.5
    return when(is_tie, scaled + signum(scaled) / 2).otherwise(nearest) / scale
