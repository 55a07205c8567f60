"""Read macroeconomic series in their published format: one two-column CSV per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tickerloom.folders import Folder
from tickerloom.functions.files import file_stem, modified_at

RECORD_SCHEMA = "date string, value string"


def read_series_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records as ``series_id``, ``date`` and ``value`` strings, plus ``fetched_at``.

    A series is either one file, ``<series>.csv``, or a ``series_id=<series>`` partition folder.
    Publishers occasionally rename their headers, so columns are read by position.
    """
    reader = spark.read.options(header="true", multiLine="true", escape='"')
    if any(name.startswith("series_id=") for name in Folder(spark, folder).names()):
        records = reader.schema(f"{RECORD_SCHEMA}, series_id string").csv(folder)
        series_id = coalesce("series_id", lit(""))
    else:
        records = reader.schema(RECORD_SCHEMA).csv(
            folder, pathGlobFilter="*.csv", recursiveFileLookup=True
        )
        series_id = file_stem()
    fetched_at = modified_at().alias("fetched_at")
    return records.select(series_id.alias("series_id"), "date", "value", fetched_at)
