"""Size-based plan selection for skewed groups and broadcast joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from tickerloom.session import checkpointed

CROWDED_ROWS = 100_000
BROADCAST_ROWS = 500_000

_SAMPLES_PER_HOT_KEY = 100

# Caps both the number of salted keys, which bounds the broadcast, and the salt buckets per key.
# Keys beyond the cap each hold under 1 / _SALTED_PARTS of the rows and are joined unsalted.
_SALTED_PARTS = 10_000

Transform = Callable[[DataFrame], DataFrame]


def route_by_group_size(
    frame: DataFrame,
    group: Sequence[str],
    default_transform: Transform,
    skew_transform: Transform,
    crowded_rows: int = CROWDED_ROWS,
) -> DataFrame:
    """Transform groups of about ``crowded_rows`` or more rows separately from the rest.

    ``default_transform`` may process a group in one task, which is cheapest; ``skew_transform``
    handles the large groups and must distribute each across tasks. Both must return the same rows,
    because group sizes are only estimated from a sample. Sampling takes a pass over ``frame``, so
    it should be a scan or a checkpoint.
    """
    key = struct(*group)
    sizes = estimate_group_sizes(frame, group, crowded_rows)
    hot_keys = checkpointed(
        sizes.filter(col("count") >= crowded_rows).select(key.alias("_crowd"))
    )
    if hot_keys.isEmpty():
        return default_transform(frame)
    hot_keys = broadcast_if_small(hot_keys)
    is_hot_key = key == col("_crowd")
    return default_transform(frame.join(hot_keys, is_hot_key, "left_anti")).unionByName(
        skew_transform(frame.join(hot_keys, is_hot_key, "left_semi"))
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute ``rows.join(table, key, how)``, salting the hot keys of ``rows`` to reduce skew.

    Each hot key is split into salt buckets, and its few rows in ``table`` are replicated to every
    bucket. The salt is derived from the partition ID, so it is stable across task retries. Unlike
    adaptive query execution, this works regardless of how the two sides are computed.

    ``sizes`` gives the row ``count`` per key and does not affect the result. By default it is
    estimated, which takes a pass over ``rows``, so ``rows`` should then be a scan or a checkpoint.
    """
    key = list(key)
    sizes = estimate_group_sizes(rows, key, CROWDED_ROWS) if sizes is None else sizes
    hot_keys = sizes.filter(col("count") > CROWDED_ROWS)
    if hot_keys.isEmpty():
        return rows.join(table, key, how)
    hot_key_buckets = least(
        ceil(col("count") / CROWDED_ROWS), lit(_SALTED_PARTS)
    ).alias("_salt")
    top_keys = checkpointed(hot_keys.orderBy(desc("count")).limit(_SALTED_PARTS))
    top_keys, num_buckets = broadcast(top_keys.select(*key, hot_key_buckets)), coalesce(
        "_salt", lit(1)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(top_keys, key, "left").withColumn("_salt", salt)

    salted_rows = add_salt(rows, spark_partition_id() % num_buckets)
    replicated_table = add_salt(table, explode(sequence(lit(0), num_buckets - 1)))
    return salted_rows.join(replicated_table, [*key, "_salt"], how).drop("_salt")


def estimate_group_sizes(
    frame: DataFrame, group: Sequence[str], crowded_rows: int
) -> DataFrame:
    """Estimate each group's ``count`` from a sample sized to detect groups of ``crowded_rows``."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / crowded_rows)
    sample = frame.select(*group).sample(fraction, seed=0)
    return sample.groupBy(*group).agg((count("*") / fraction).alias("count"))


def is_broadcastable(frame: DataFrame) -> bool:
    """Return whether a narrow, checkpointed DataFrame has few enough rows to broadcast."""
    return frame.count() <= BROADCAST_ROWS


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, checkpointed DataFrame if its row count is small enough.

    Adaptive query execution would detect this too, but only after shuffling the other side.
    """
    return broadcast(frame) if is_broadcastable(frame) else frame
