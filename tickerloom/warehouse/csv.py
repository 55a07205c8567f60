"""The CSV dialect for mirrors and exports: RFC 4180 quoting, with text preserved exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Records may contain line breaks, so files are not splittable and each is read by a single task.
ROWS_PER_FILE = 250_000

# Output up to roughly a spreadsheet's row limit is left uncompressed. The setting overrides this.
MAX_UNCOMPRESSED_ROWS = 2**20
MAX_UNCOMPRESSED_ROWS_SETTING = "spark.tickerloom.csv.plainRows"

# On numeric data, higher compression levels are much slower and save little space.
_GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}

_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame, path: str, *, header: bool, expected_rows: int = 0
) -> None:
    """Write part files to a new folder, with file names sorting in the row order of ``df``.

    Files are ``.csv``, or ``.csv.gz`` if ``expected_rows`` exceeds ``MAX_UNCOMPRESSED_ROWS``.
    """
    writer = df.write.options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE)
    if expected_rows > int(
        df.sparkSession.conf.get(
            MAX_UNCOMPRESSED_ROWS_SETTING, str(MAX_UNCOMPRESSED_ROWS)
        )
    ):
        writer = writer.options(**_GZIP)
    writer.csv(path, header=header)


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    *,
    header: bool,
    key: Sequence[str] = (),
) -> DataFrame:
    """Read CSV columns by position. A malformed record fails the read instead of becoming nulls.

    Empty strings are read as null, except in ``key`` columns, which are never written as null.
    """
    reader = spark.read.schema(schema).options(
        **_DIALECT, multiLine="true", mode="FAILFAST"
    )
    return reader.csv(list(paths), header=header).fillna("", subset=list(key))
