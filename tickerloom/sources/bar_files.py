"""Parser for per-ticker CSV downloads, whose headers vary between files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lower,
    posexplode,
    regexp_replace,
    size,
    split,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

from tickerloom.functions.text import parse_date, parse_decimal
from tickerloom.sources.landing import BAR_VALUES

# First-field values that identify the second and third lines of a three-line header.
HEADER_CONTINUATIONS = ("Ticker", "Date")


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse ``content`` into one row per data line, with ``status``, typed bar and ``raw_text``.

    The date is the first field; the others are matched by name against the header on line 1,
    ignoring case and order. The status is ``bad_fields`` if the field count differs from the
    header's, and ``bad_date`` if the date is invalid. Unparseable numbers become null without
    affecting the status.
    """
    passthrough_columns = files.drop("content").columns
    lines = split(regexp_replace("content", "\\A\ufeff", ""), "\r?\n")
    header_names = transform(
        split(get("lines", 0), ","), lambda name: lower(trim(name))
    )
    value_names = F.slice("names", 2, size("names"))
    layouts = (
        files.withColumn("lines", lines)
        .withColumn("names", header_names)
        .select(
            *passthrough_columns,
            "lines",
            size("names").alias("width"),
            *[
                array_position(value_names, name).alias(f"{name}_at")
                for name in BAR_VALUES
            ],
        )
    )
    first_field = trim(substring_index("raw_text", ",", 1))
    data_lines = (
        layouts.select("*", posexplode("lines").alias("line_index", "raw_text"))
        .filter("line_index > 0 AND raw_text != ''")
        .filter(~first_field.isin(*HEADER_CONTINUATIONS))
        .withColumns(
            {
                "fields": split("raw_text", ","),
                "date": parse_date(substring(first_field, 1, 10)),
            }
        )
    )
    status = (
        when(size("fields") != col("width"), "bad_fields")
        .when(col("date").isNull(), "bad_date")
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"

    def parse_numeric_field(name: str) -> Column:
        field_index = col(f"{name}_at").cast("int")
        return when(
            is_ok & (field_index > 0), parse_decimal(get("fields", field_index))
        ).alias(name)

    return data_lines.withColumn("status", status).select(
        *passthrough_columns,
        (col("line_index") + 1).alias("line_no"),
        "status",
        when(is_ok, col("date")).alias("date"),
        *map(parse_numeric_field, BAR_VALUES),
        "raw_text",
    )
