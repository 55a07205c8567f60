"""Parquet folders bucketed by ticker for shuffle-free joins.

Spark supports bucketing only through catalog tables, so each call registers a temporary external
table. The bucket count is stored in the folder itself, which can therefore be renamed or copied
and needs no persistent metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tickerloom.folders import Folder
from tickerloom.session import clone_session

BUCKET_BYTES = 128 * 2**20

# The largest power of two that Spark allows by default.
MAX_BUCKETS = 2**16

_COUNT_FILE = "_buckets"

# By default Spark reshuffles data bucketed by ticker when the join key is ticker and date.
_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


def choose_bucket_count(size_bytes: int, cores: int) -> int:
    """Return the smallest power of two that gives each core a bucket of at most ``BUCKET_BYTES``.

    Historical data is sharded by the same hash, so with a power of two each bucket's historical
    rows share one file. The result is capped at ``MAX_BUCKETS``.
    """
    min_buckets = max(-(-size_bytes // BUCKET_BYTES), cores)
    return min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS)


def validate_bucket_count(num_buckets: int | None) -> None:
    """Raise ``ValueError`` if the bucket count is outside the range that Spark can write."""
    if num_buckets is not None and not 1 <= num_buckets <= MAX_BUCKETS:
        raise ValueError(f"the number of buckets must be from 1 to {MAX_BUCKETS}")


def read_bucket_count(folder: Folder) -> int:
    """Return the number of buckets in a folder, or 0 if it is not bucketed."""
    return int(folder.read_text(_COUNT_FILE)) if (folder / _COUNT_FILE).exists() else 0


def write_bucketed(
    writer: DataFrameWriter, folder: Folder, num_buckets: int, order: Sequence[str]
) -> None:
    """Write sorted bucket files to a new folder. The input should have one partition per bucket."""
    with _temporary_table_name(folder.spark) as name:
        bucketed_writer = writer.bucketBy(num_buckets, "ticker").sortBy(*order)
        bucketed_writer.saveAsTable(name, "parquet", path=folder.full_path())
    folder.write_text(_COUNT_FILE, str(num_buckets))


def read_bucketed(folder: Folder, schema: StructType) -> DataFrame:
    """Read a bucketed folder recursively, with one partition per bucket."""
    with _temporary_table_name(folder.spark) as name:
        folder.spark.sql(
            f"""CREATE TABLE {name} ({schema.toDDL()}) USING parquet
                OPTIONS (recursiveFileLookup true)
                CLUSTERED BY (ticker) INTO {read_bucket_count(folder)} BUCKETS LOCATION :path""",
            {"path": folder.full_path()},
        )
        return folder.spark.table(name)


def create_bucket_join_session(spark: SparkSession) -> SparkSession:
    """Clone a session with settings for shuffle-free bucket joins. The original is unchanged."""
    return clone_session(spark, _JOIN_SETTINGS)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    Its files and any DataFrames read from it remain usable.
    """
    name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
