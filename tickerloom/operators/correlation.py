"""Exact pairwise correlations within a group, without materialising a row for every pair.

A group's series are hash-partitioned into blocks as large as task memory allows, since each series
is shuffled once per block. Each task correlates two blocks using tiled matrix multiplication and
keeps only what the caller needs: each series' top-k peers, or a spanning forest of the thresholded
correlation graph. A large group thus becomes many evenly sized tasks, each with a small output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tickerloom.operators.series import to_dense_matrix, pack_series, shared_days
from tickerloom.session import checkpointed, register_pickle_by_value

register_pickle_by_value(__name__)

# Target number of values per block: 60 MB, or four years of 5,000 stocks.
BLOCK_VALUES = 5_000_000
TILE_SERIES = 512

# Round correlations before comparing them, so floating-point noise does not affect ordering.
DECIMALS = 9

# A one-pass variance below this fraction of its sum of squares has lost too much precision.
_CANCELLATION_THRESHOLD = 1e-5


class TilingConfig(NamedTuple):
    """Block and tile sizes. These affect how the work is partitioned, not the results."""

    block_values: int = BLOCK_VALUES
    tile_series: int = TILE_SERIES


class _Tile(NamedTuple):
    """Correlations between two ticker-sorted chunks of series, or within one chunk."""

    left: pa.Table
    right: pa.Table
    correlation: np.ndarray
    common_days: np.ndarray

    def sides(self) -> list[_Tile]:
        """Return this tile, plus its transpose unless both sides are the same chunk."""
        transposed = _Tile(
            self.right, self.left, self.correlation.T, self.common_days.T
        )
        return [self] if self.left is self.right else [self, transposed]


def best_partners(
    series_df: DataFrame,
    top_k: int,
    min_days: int,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each ticker's ``top_k`` most correlated peers within its group, ranked from 1.

    ``series_df`` comes from :func:`grouped_series`. A pair needs at least ``min_days`` common
    dates, over which neither series is constant. Ties are broken by ``peer`` name.
    """

    def top_peers_in_tile(tile: _Tile) -> pa.Table:
        return pa.concat_tables(map(top_peers_for_left, tile.sides()))

    def top_peers_for_left(tile: _Tile) -> pa.Table:
        rounded = np.round(tile.correlation, DECIMALS)
        top_idx = np.argsort(-rounded, axis=1, kind="stable")[:, :top_k]
        left_idx, rank_idx = np.nonzero(
            ~np.isnan(np.take_along_axis(rounded, top_idx, axis=1))
        )
        peer_idx = top_idx[left_idx, rank_idx]
        return pa.table(
            {
                "ticker": tile.left["ticker"].take(left_idx),
                "peer": tile.right["ticker"].take(peer_idx),
                "group": tile.left["group"].take(left_idx),
                "common_days": tile.common_days[left_idx, peer_idx].astype(np.int64),
                "correlation": tile.correlation[left_idx, peer_idx],
                "strength": rounded[left_idx, peer_idx],
            }
        )

    schema = (
        "ticker string, peer string, group string, common_days bigint, "
        "correlation double, strength double"
    )
    rank_window = Window.partitionBy("ticker").orderBy(desc("strength"), "peer")
    return (
        _map_tiles(series_df, tiling, min_days, top_peers_in_tile, schema)
        .withColumn("peer_rank", row_number().over(rank_window))
        .filter(col("peer_rank") <= top_k)
        .drop("strength")
    )


def find_correlation_edges(
    series_df: DataFrame,
    threshold: float,
    min_days: int,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each linked ticker's degree (``links``) and component ``root``, per tile.

    Two tickers are linked if their correlation is at least ``threshold``. The ticker-to-root edges
    have the same connected components as the full graph, even when every pair is linked.
    """

    def build_spanning_forest(tile: _Tile) -> pa.Table:
        tickers = pa.concat_tables(side.left for side in tile.sides())["ticker"]
        adjacency = np.zeros((len(tickers), len(tickers)), bool)
        meets_threshold = np.round(tile.correlation, DECIMALS) >= threshold
        adjacency[: len(tile.left), -len(tile.right) :] = meets_threshold
        adjacency |= adjacency.T
        linked_idx = np.flatnonzero(adjacency.any(axis=1))
        return pa.table(
            {
                "ticker": tickers.take(linked_idx),
                "root": tickers.take(_find_component_roots(adjacency)[linked_idx]),
                "links": adjacency.sum(axis=1)[linked_idx],
            }
        )

    schema = "ticker string, root string, links bigint"
    return _map_tiles(series_df, tiling, min_days, build_spanning_forest, schema)


def grouped_series(df: DataFrame, value_col: str, groups_df: DataFrame) -> DataFrame:
    """Pack one row per ticker in ``groups_df``, with its ``group`` and that group's value count."""
    series_df = checkpointed(pack_series(df, value_col).join(groups_df, "ticker"))
    sizes_df = series_df.groupBy("group").agg(F.sum(size("days")).alias("group_values"))
    return series_df.join(sizes_df, "group")


def _map_tiles(
    series_df: DataFrame,
    tiling: TilingConfig,
    min_days: int,
    tile_fn: Callable[[_Tile], pa.Table],
    schema: str,
) -> DataFrame:
    def process_block_pair(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for left, right in _iter_tile_pairs(
            pa.Table.from_batches(batches), tiling.tile_series
        ):
            yield from tile_fn(_correlate(left, right, min_days)).to_batches()

    num_blocks = ceil(col("group_values") / tiling.block_values)
    return (
        series_df.withColumn("block", pmod(xxhash64("ticker"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy("group", "low", "high")
        .applyInArrow(process_block_pair, schema)
    )


def _iter_tile_pairs(
    series: pa.Table, tile_size: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Iterate over chunk pairs covering each series pair once, across two blocks or within one."""
    low_block, high_block = (series[name][0].as_py() for name in ("low", "high"))

    def split_block(block_id: int) -> list[pa.Table]:
        block = series.filter(series["block"].to_numpy() == block_id).sort_by("ticker")
        return [
            block[start : start + tile_size]
            for start in range(0, len(block), tile_size)
        ]

    if low_block == high_block:
        return combinations_with_replacement(split_block(low_block), 2)
    return product(split_block(low_block), split_block(high_block))


def _correlate(left: pa.Table, right: pa.Table, min_days: int) -> _Tile:
    calendar = shared_days(left if left is right else pa.concat_tables([left, right]))
    matrices = (to_dense_matrix(side, calendar, fill=np.nan) for side in (left, right))
    correlation, common_days = _pearson(*matrices, min_days)
    if left is right:
        np.fill_diagonal(correlation, np.nan)
    return _Tile(left, right, correlation, common_days)


def _pearson(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Correlate each left row with each right row over the columns where neither is NaN."""
    (x, mask_x), (y, mask_y) = _centre_rows(left), _centre_rows(right)
    num_days = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        m2_x = sum_sq_x - sum_x**2 / num_days
        m2_y = sum_sq_y - sum_y**2 / num_days
        correlation = (x @ y.T - sum_x * sum_y / num_days) / np.sqrt(m2_x * m2_y)
    correlation[num_days < min_days] = np.nan
    is_unstable = (m2_x < _CANCELLATION_THRESHOLD * sum_sq_x) | (
        m2_y < _CANCELLATION_THRESHOLD * sum_sq_y
    )
    for row, column in zip(*np.nonzero(is_unstable & (num_days >= min_days))):
        correlation[row, column] = _two_pass_pearson(left[row], right[column])
    return np.clip(correlation, -1, 1), num_days


def _centre_rows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return median-centred rows with NaN replaced by zero, and a float mask of non-NaN values.

    A constant row becomes exactly zero, so all its correlations are 0/0 (NaN).
    """
    valid = ~np.isnan(values)
    medians = [
        np.median(row[mask]) if mask.any() else 0.0 for row, mask in zip(values, valid)
    ]
    return np.where(valid, values - np.reshape(medians, (-1, 1)), 0.0), valid.astype(
        float
    )


def _two_pass_pearson(x: np.ndarray, y: np.ndarray) -> float:
    both_valid = ~(np.isnan(x) | np.isnan(y))
    x, y = x[both_valid], y[both_valid]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else np.nan


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = np.array([start] if roots[start] < 0 else [], dtype=int)
        while frontier.size:
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
