"""Spearman's rank correlation of many columns with one outcome, in groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.types import StructType

from tickerloom.functions.numbers import clip
from tickerloom.operators.ranking import rank_in_slices, with_mean_rank
from tickerloom.operators.skew import CROWDED_ROWS, route_by_group_size
from tickerloom.session import checkpointed, register_pickle_by_value

register_pickle_by_value(__name__)


def spearman(
    frame: DataFrame,
    group: str,
    columns: Sequence[str],
    outcome: str,
    crowded_rows: int = CROWDED_ROWS,
) -> DataFrame:
    """Compute the Spearman ``correlation`` and row count (``rows``) per group and ``column``.

    Ties get their average rank. Input values must not be null. The correlation is null where
    either side is constant.
    """
    # Checkpoint to keep the row IDs stable; they distribute large groups of ties across tasks.
    numbered = frame.select(
        group, outcome, *columns, monotonically_increasing_id().alias("_row")
    )
    transforms = [
        partial(transform, group=group, columns=columns, outcome=outcome)
        for transform in (_rank_sums_single_task, _rank_sums_distributed)
    ]
    return route_by_group_size(
        checkpointed(numbered), [group], *transforms, crowded_rows
    ).select(
        group,
        get(lit(list(columns)), "place").alias("column"),
        "rows",
        clip(expr("try_divide(xy, sqrt(xx * yy))"), -1, 1).alias("correlation"),
    )


def _rank_sums_single_task(
    frame: DataFrame, group: str, columns: Sequence[str], outcome: str
) -> DataFrame:
    """Sum the products of centred ranks, ranking every column in NumPy after a single shuffle."""

    def compute_rank_sums(table: pa.Table) -> pa.Table:
        y = _centred_ranks(table[outcome].to_numpy())
        x = np.array([_centred_ranks(table[name].to_numpy()) for name in columns])
        return pa.table(
            {
                group: pa.repeat(table[group][0], len(x)),
                "place": np.arange(len(x), dtype=np.int32),
                "rows": np.full(len(x), len(y)),
                "xy": x @ y,
                "xx": (x * x).sum(axis=1),
                "yy": np.full(len(x), y @ y),
            }
        )

    sums_schema = StructType.fromDDL(
        "place int, rows bigint, xy double, xx double, yy double"
    )
    return frame.groupBy(group).applyInArrow(
        compute_rank_sums, StructType([frame.schema[group], *sums_schema])
    )


def _centred_ranks(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return (np.cumsum(counts) - (counts + len(values)) / 2)[inverse]


def _rank_sums_distributed(
    frame: DataFrame, group: str, columns: Sequence[str], outcome: str
) -> DataFrame:
    """Sum the products of centred ranks using range-partitioned sorts.

    The outcome is ranked once, before the columns are exploded into rows.
    """
    centred_rank = col("rank") - (col("group_size") + 1) / 2
    exploded = with_mean_rank(frame, [group], outcome, spread_by="_row").select(
        group,
        "_row",
        centred_rank.alias("y"),
        posexplode(array(*columns)).alias("place", "value"),
    )
    ties = (
        rank_in_slices(exploded, [group, "place"], ["value", "_row"])
        .groupBy(group, "place", "value")
        .agg(
            avg(centred_rank).alias("x"),
            count("*").alias("tied"),
            F.sum("y").alias("y"),
            expr("sum(y * y) AS yy"),
        )
    )
    return ties.groupBy(group, "place").agg(
        expr("sum(tied) AS rows"),
        expr("sum(x * y) AS xy"),
        expr("sum(tied * x * x) AS xx"),
        expr("sum(yy) AS yy"),
    )
