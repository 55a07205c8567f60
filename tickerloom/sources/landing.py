"""The landing folder: raw deliveries as Parquet, one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from tickerloom.folders import Folder
from tickerloom.operators.versions import row_hash

BAR_VALUES = ("open", "high", "low", "close", "volume")
BAR_SCHEMA = ", ".join(
    ["ticker string", "date date", *[f"{name} double" for name in BAR_VALUES]]
)
DELIVERY_SCHEMA = f"bar_id bigint, {BAR_SCHEMA}, fetched_at timestamp_ntz"

SCHEMAS = {
    "price_bars": DELIVERY_SCHEMA,
    "proxy_bars": DELIVERY_SCHEMA,
    "stored_prices": BAR_SCHEMA,
    "bar_files": "file_id bigint, ticker string, fetched_at timestamp_ntz, content string",
    "company_profiles": "profile_id bigint, ticker string, fetched_at timestamp_ntz, info string",
    "watchlist": "ticker string",
    "macro_series": (
        "obs_id bigint, series_id string, date string, value string, fetched_at timestamp_ntz"
    ),
    "sector_dim": "line_no bigint, sector string, etf string",
    "industry_dim": "line_no bigint, industry string, etf string",
    "market_dim": "line_no bigint, market string, ticker string",
}

# Optional partition column for feeds, as in ``fetch_day=2024-02-01``.
FETCH_DAY = "fetch_day"

# By default a stream skips files a week older than the newest one. Late bars must never be dropped.
MAX_FILE_AGE = "36500d"


def get_column_names(table_name: str) -> list[str]:
    """Return the column names of a landing table."""
    return [column.split()[0] for column in SCHEMAS[table_name].split(", ")]


@dataclass(frozen=True)
class LandingReader:
    """Reads landing tables with their declared schemas.

    ``elsewhere`` overrides the paths of individual tables, and ``only_days`` restricts feeds to a
    subset of their :meth:`partitions`.
    """

    spark: SparkSession
    folder: str
    elsewhere: Mapping[str, str] = field(default_factory=dict)
    only_days: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def path(self, table_name: str) -> str:
        """Return the path of a table's Parquet file or folder."""
        return self.elsewhere.get(table_name, f"{self.folder}/{table_name}.parquet")

    def has(self, table_name: str) -> bool:
        """Return whether a landing table exists."""
        return Folder(self.spark, self.path(table_name)).exists()

    def read(self, table_name: str) -> DataFrame:
        """Read a raw landing table, dropping partition columns from folders such as ``batch=1``."""
        df = self.spark.read.schema(SCHEMAS[table_name]).parquet(self.path(table_name))
        if table_name in self.only_days:
            df = df.filter(_partition_value(df).isin(*self.only_days[table_name]))
        return df[get_column_names(table_name)]

    def partitions(self, table_name: str) -> dict[str, str]:
        """Map each fetch day to a digest of its files' paths, sizes and modification times.

        No file is opened. A feed not partitioned by fetch day has one entry, keyed by ``""``.
        """
        files = self.spark.read.format("binaryFile").load(self.path(table_name))
        digest = F.sum(row_hash("path", "length", unix_micros("modificationTime")))
        return dict(
            files.groupBy(_partition_value(files)).agg(digest.cast("string")).collect()
        )


def _partition_value(df: DataFrame) -> Column:
    day = col(FETCH_DAY) if FETCH_DAY in df.columns else lit(None)
    return coalesce(day.cast("string"), lit(""))
