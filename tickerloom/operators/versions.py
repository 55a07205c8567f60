"""Deduplication by key, and content hashing for change detection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_json, xxhash64


def latest(frame: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the full row with the highest ``order``.

    This uses partial aggregation, so each input partition shuffles only one row per key, however
    many versions or duplicates the key has.
    """
    return _pick_row_per_key(frame, key, order, F.max)


def earliest(frame: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``order``; see :func:`latest`."""
    return _pick_row_per_key(frame, key, order, F.min)


def content_digest(*frames: DataFrame) -> str:
    """Return a checksum of the DataFrames' contents that is independent of row order."""
    hashes = [df.select(row_hash(lit(i), *df.columns)) for i, df in enumerate(frames)]
    return str(reduce(DataFrame.union, hashes).select(F.sum("hash")).first()[0])


def row_hash(*columns: Column | str) -> Column:
    """Return a null-safe ``hash`` of the columns that can be summed without overflow."""
    return xxhash64(to_json(struct(*columns))).cast("decimal(20)").alias("hash")


def _pick_row_per_key(
    frame: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_columns = [name for name in frame.columns if name not in (*key, *order)]
    deduplicated = frame.groupBy(*key).agg(
        agg_func(struct(*order, *value_columns)).alias("_row")
    )
    return deduplicated.select(*key, "_row.*").select(*frame.columns)
