"""Read manually maintained lookup CSVs in spreadsheet export format: semicolons, BOM and CRLF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, regexp_replace


def read_lookup_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup file as ``line_no``, ``name`` and ``symbol``, preserving text exactly."""
    # Splitting at LF and dropping the CR afterwards keeps line breaks inside quoted names intact.
    records = spark.read.schema("name string, symbol string").csv(
        path, sep=";", header=True, multiLine=True, escape='"', lineSep="\n"
    )
    # A multi-line file is read by a single task, so the IDs follow record order.
    return records.select(
        (monotonically_increasing_id() + 2).alias("line_no"),
        "name",
        regexp_replace("symbol", r"\r\z", "").alias("symbol"),
    )
