"""Column expressions for source file metadata."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_replace,
    replace,
    timestamp_add,
    unix_micros,
    url_decode,
)


def file_stem() -> Column:
    """Return the source file's name without its last extension."""
    return strip_extension(decode_uri_path("_metadata.file_name"))


def modified_at() -> Column:
    """Return the source file's modification time in UTC."""
    return to_utc("_metadata.file_modification_time")


def strip_extension(file_name: Column) -> Column:
    """Remove the last extension from a file name."""
    return regexp_replace(file_name, r"\.[^.]*\z", "")


def decode_uri_path(uri: Column | str) -> Column:
    """Decode a percent-encoded path reported by Spark, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def to_utc(timestamp: Column | str) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_add(
        "MICROSECOND", epoch_micros, expr("TIMESTAMP_NTZ '1970-01-01'")
    )
