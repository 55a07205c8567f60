"""Read a folder of raw provider downloads. Every entry in this layout is optional.

    price_bars/<name>.csv            proxy_bars/<name>.csv
    company_profiles/<name>.json     macro_series/<series>.csv
    sector_dim.csv    industry_dim.csv    market_dim.csv    watchlist.txt

The four folders may have subfolders, such as one per download. A file name such as
``17~2024-02-01T213000.5~BRK%2FB`` encodes the file ID, the UTC fetch time and the
percent-encoded ticker. A ticker too long for a file name is replaced by ``@`` and its SHA-256, and
stored in full in a ``.ticker`` sidecar file in the same feed. Any other name is treated as the
ticker itself, with the file's modification time as the fetch time.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from hashlib import sha256
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sha2,
    substring_index,
    timestamp_micros,
    try_url_decode,
    when,
)

from tickerloom.folders import Folder, input_files
from tickerloom.functions.files import to_utc, decode_uri_path, strip_extension
from tickerloom.operators.skew import broadcast_if_small
from tickerloom.session import register_pickle_by_value, create_literal_df
from tickerloom.sources.landing import SCHEMAS, get_column_names
from tickerloom.sources.lookup_files import read_lookup_lines
from tickerloom.sources.macro_files import read_series_records

register_pickle_by_value(__name__)

# Feeds delivered as one file per ticker and fetch, mapped to their file extensions.
TICKER_FEEDS = {"price_bars": "csv", "proxy_bars": "csv", "company_profiles": "json"}

# Columns that uniquely identify a version of a file.
FILE_VERSION_COLUMNS = ["path", "modified_at", "length"]

# The largest file that Spark can read as a single value.
MAX_FILE_BYTES = 2**31 - 1

_MAX_TICKER_CHARS = 160
_DOWNLOAD_NAME_PATTERN = r"\A(-?\d+)~(\d{4}-\d\d-\d\dT\d\d)(\d\d)([\d.]+)~(.*)\z"


def format_download_name(file_id: int, fetched_at: datetime, ticker: str) -> str:
    """Return the file name, without extension, that a downloader should use."""
    encoded_ticker = quote(ticker, safe="")
    if needs_ticker_file(ticker):
        encoded_ticker = f"@{sha256(ticker.encode()).hexdigest()}"
    return f"{file_id}~{fetched_at.isoformat().replace(':', '')}~{encoded_ticker}"


def needs_ticker_file(ticker: str) -> bool:
    """Return whether a downloader must also write the ticker to a ``<name>.ticker`` sidecar."""
    return len(quote(ticker, safe="")) > _MAX_TICKER_CHARS


def scan_downloads(folder: Folder) -> DataFrame:
    """Scan a folder recursively as binary files. All queries on the result reuse one listing."""
    reader = folder.spark.read.format("binaryFile")
    reader = reader.options(recursiveFileLookup=True, ignoreCorruptFiles=True)
    return reader.load(folder.path, ignoreMissingFiles=True)


def list_downloads(folder: Folder, files: DataFrame, extension: str) -> DataFrame:
    """List each file's ``FILE_VERSION_COLUMNS``, parsed name and any ``problem`` that excludes it.

    ``files`` is the result of :func:`scan_downloads`. Only ``.ticker`` sidecars are opened.
    """
    # Unlike a filter on ``path``, this one prunes the other files from the scan.
    is_ticker_file = col("_metadata.file_name").endswith(".ticker")
    ticker_lookup = files.filter(is_ticker_file).select(
        concat(lit("@"), sha2("content", 256)).alias("spelt"),
        make_valid_utf8(col("content").cast("string")).alias("long_ticker"),
    )
    stem = strip_extension(substring_index("path", "/", -1))
    file_id, *time_parts, encoded_ticker = (
        regexp_extract(stem, _DOWNLOAD_NAME_PATTERN, group) for group in range(1, 6)
    )
    timestamp = concat_ws(":", *time_parts).try_cast("timestamp_ntz")
    ticker = (
        when(timestamp.isNull(), stem)
        .when(encoded_ticker.startswith("@"), col("long_ticker"))
        .otherwise(try_url_decode(encoded_ticker))
    )
    skip_reason = (
        when(~lower("path").endswith(f".{extension}"), "other_extension")
        .when(col("length") > MAX_FILE_BYTES, "too_large")
        .when(ticker.isNull(), "unknown_ticker")
    )
    data_files = files.filter(~col("path").endswith(".ticker")).withColumn(
        "spelt", encoded_ticker
    )
    listing = data_files.join(ticker_lookup.distinct(), "spelt", "left").select(
        *_file_version_columns(),
        file_id.try_cast("bigint").alias("file_id"),
        ticker.alias("ticker"),
        timestamp.alias("stamp"),
        skip_reason.alias("problem"),
    )
    return listing.unionByName(
        _find_skipped_files(folder, files), allowMissingColumns=True
    )


def read_downloads(files: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Add ``content`` and ``fetched_at`` to a checkpointed subset of the file listing.

    Files older than every selected file are not opened, and unreadable files are skipped. A file
    overwritten since the listing gets the ``FILE_VERSION_COLUMNS`` of the version actually read.
    """
    epoch_micros = expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', modified_at)"
    )
    (oldest_micros,) = selected_files.select(F.min(epoch_micros)).first()
    files = files.filter(
        col("modificationTime") >= timestamp_micros(lit(oldest_micros))
    )
    content = make_valid_utf8(col("content").cast("string")).alias("content")
    metadata = broadcast_if_small(selected_files.drop("modified_at", "length"))
    downloads = files.select(*_file_version_columns(), content).join(metadata, "path")
    return downloads.withColumn("fetched_at", coalesce("stamp", "modified_at"))


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read tickers from a Parquet table or a ``.txt`` file with one ticker per line."""
    if path.endswith(".txt"):
        return spark.read.text(path).toDF("ticker")
    return spark.read.schema(SCHEMAS["watchlist"]).parquet(path).select("ticker")


def read_snapshot_tables(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(name, df)`` for each small table in the folder whose files are updated in place."""
    entries = Folder(spark, folder).names()
    if "macro_series" in entries:
        records = read_series_records(spark, f"{folder}/macro_series")
        observations = records.withColumn("obs_id", monotonically_increasing_id())
        yield "macro_series", observations.select(get_column_names("macro_series"))
    for name in ("sector_dim", "industry_dim", "market_dim"):
        if f"{name}.csv" in entries:
            yield name, read_lookup_lines(spark, f"{folder}/{name}.csv").toDF(
                *get_column_names(name)
            )
    if "watchlist.txt" in entries:
        yield "watchlist", read_watchlist(spark, f"{folder}/watchlist.txt")


def _file_version_columns() -> list[Column]:
    return [col("path"), to_utc("modificationTime").alias("modified_at"), col("length")]


def _find_skipped_files(folder: Folder, files: DataFrame) -> DataFrame:
    """Find files that a scan silently skips: empty files and names starting with ``_`` or ``.``."""
    spark = folder.spark
    listed_files = input_files(files)
    paths = listed_files.select(
        regexp_replace(decode_uri_path("uri"), r"\A(\w+):///", "$1:/").alias("path")
    )
    empty_files = paths.subtract(files.select("path")).withColumn(
        "problem", lit("empty")
    )
    hidden_files = [(path, "hidden_name") for path in folder.hidden_paths()]
    return empty_files.union(
        create_literal_df(spark, hidden_files, "path string, problem string")
    )
