"""Strict parsing of the dates and numbers that providers send as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, trim, when

from tickerloom.functions.numbers import as_column, finite_or_null

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal string as a finite double, or null. Allows surrounding spaces and exponents.

    A plain cast would also accept ``NaN``, ``Infinity``, ``0x1p3`` and ``12d``.
    """
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def has_text(text: Column | str) -> Column:
    """Check that the string is neither null nor empty. Whitespace counts as non-empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))
