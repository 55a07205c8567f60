"""Exact ranks and medians in groups of any size.

A window function shuffles a whole group to one task, and ``median`` holds it in memory. That is
fine for one ticker's history, but sector, industry and date groups grow with the market. Skewed
groups are therefore range-partitioned evenly: a row's rank is its position within its partition
plus the group's row count in earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tickerloom.operators.skew import (
    CROWDED_ROWS,
    broadcast_if_small,
    route_by_group_size,
)
from tickerloom.session import checkpointed, create_literal_df

SortOrder = Sequence[Column | str]


def with_position(frame: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``position``, a consecutive 1-based global row number sorted by ``order``."""
    sorted_df = _range_partition(frame, order)
    # One row per partition, which bounds both the collect and the broadcast.
    stats = sorted(
        sorted_df.groupBy("_slice").agg(count("*"), F.max("_place")).collect()
    )
    end_positions = accumulate(row_count for _, row_count, _ in stats)
    offsets = [
        (part_id, end - max_id)
        for (part_id, _, max_id), end in zip(stats, end_positions)
    ]
    offsets_df = broadcast(
        create_literal_df(frame.sparkSession, offsets, "_slice int, _offset bigint")
    )
    position = (col("_place") + col("_offset")).alias("position")
    return sorted_df.join(offsets_df, "_slice").select(*frame.columns, position)


def with_rank(
    frame: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    crowded_rows: int = CROWDED_ROWS,
) -> DataFrame:
    """Add ``rank``, the 1-based row number by ``order`` within each group, and ``group_size``.

    End ``order`` with a unique column to break ties and let equal values span partitions.
    Null is treated as a regular group key.
    """
    rank_regular = partial(_rank_in_window, group=group, order=order)
    rank_skewed = partial(rank_in_slices, group=group, order=order)
    return route_by_group_size(
        checkpointed(frame), group, rank_regular, rank_skewed, crowded_rows
    )


def with_mean_rank(
    frame: DataFrame,
    group: Sequence[str],
    value_col: str,
    spread_by: str,
    crowded_rows: int = CROWDED_ROWS,
) -> DataFrame:
    """Rank by ``value_col`` like :func:`with_rank`, but give tied values their average rank.

    ``spread_by`` is any high-cardinality column, used to distribute large ties across tasks.
    """
    ranked_df = with_rank(frame, group, [value_col, spread_by], crowded_rows)
    mean_ranks_df = ranked_df.groupBy(*group, value_col).agg(avg("rank").alias("rank"))
    join_key = struct(*group, value_col)
    joined_df = ranked_df.drop("rank").join(
        mean_ranks_df.select(join_key.alias("_tie"), "rank"), join_key == col("_tie")
    )
    return joined_df.select(*frame.columns, "rank", "group_size")


def ranked_median(column: str) -> Column:
    """Build an exact median aggregate for groups ranked by ``column`` using :func:`with_rank`."""
    is_median_row = F.abs(2 * col("rank") - col("group_size") - 1) <= 1
    return avg(when(is_median_row, col(column)))


def rank_in_slices(
    frame: DataFrame, group: Sequence[str], order: SortOrder
) -> DataFrame:
    """Rank like :func:`with_rank`, for groups that are already known to be skewed."""
    sorted_df = _range_partition(frame, [*group, *order])
    stats_df = sorted_df.groupBy(*group, "_slice").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last_place")
    )
    group_window = Window.partitionBy(*group)
    last_rank = F.sum("_rows").over(group_window.orderBy("_slice"))
    join_key = struct(*group, "_slice")
    offsets_df = stats_df.select(
        join_key.alias("_piece"),
        (last_rank - col("_last_place")).alias("_offset"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    joined_df = sorted_df.join(
        broadcast_if_small(checkpointed(offsets_df)), join_key == col("_piece")
    )
    rank = (col("_place") + col("_offset")).alias("rank")
    return joined_df.select(*frame.columns, rank, "group_size")


def _rank_in_window(
    frame: DataFrame, group: Sequence[str], order: SortOrder
) -> DataFrame:
    rank_window = Window.partitionBy(*group).orderBy(*order)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = row_number().over(rank_window).cast("bigint")
    return frame.withColumns(
        {"rank": rank, "group_size": count("*").over(group_window)}
    )


def _range_partition(frame: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort rows, with consecutive ``_place`` IDs per partition (``_slice``).

    Range boundaries are sampled, so the result is checkpointed to keep them stable across retries.
    """
    sorted_df = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
    return checkpointed(sorted_df.withColumns(id_cols))
