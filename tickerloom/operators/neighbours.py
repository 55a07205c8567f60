"""Exact k-nearest-neighbour search in four dimensions, using two passes over k-d tree cells.

The tree is built from median splits of a sample, so cells are smaller in dense regions. Each probe
first searches its own cell to get an upper bound on its k-th nearest distance, then searches only
the cells whose bounding boxes are within that bound. The sample affects only partitioning, not the
results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    unix_date,
    xxhash64,
)

from tickerloom.operators.shards import probe_shards
from tickerloom.session import checkpointed, register_pickle_by_value

register_pickle_by_value(__name__)

AXES = ("x0", "x1", "x2", "x3")
CELL_ROWS = 32_768

# The depth limit caps the collected sample (half a million points) and the broadcast cell table.
# Cells several times the target size are salted into shards, with probes replicated to each shard.
_MAX_DEPTH = 14
_SAMPLES_PER_CELL = 32
_CELLS_PER_SHARD = 8

_LEAF_ROWS = 256
_PROBES_PER_BATCH = 256

_MATCH_SCHEMA = (
    "ticker string, date date, match_ticker string, match_date date, "
    "distance double, outcome double"
)


def find_nearest_earlier_neighbours(
    probes_df: DataFrame,
    candidates_df: DataFrame,
    matches: int,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Find and rank each probe's nearest candidates with a different ticker and an earlier date.

    Both DataFrames need ``ticker``, ``date`` and the four ``AXES``, and should be cheap to rescan;
    candidates also need an ``outcome``. Each probe gets ``matches`` rows, or all eligible rows if
    there are fewer. Distance ties are broken arbitrarily but deterministically.
    """
    row_hash = xxhash64("ticker", "date").alias("coins")
    candidates_df = candidates_df.select("ticker", "date", *AXES, "outcome", row_hash)
    depth = min((candidates_df.count() // cell_rows).bit_length(), _MAX_DEPTH)
    sample = candidates_df.orderBy("coins").limit(_SAMPLES_PER_CELL << depth).toArrow()
    tree = _KDTree.halving(_points(sample), depth)
    candidates_df = checkpointed(tree.with_cell(candidates_df))
    probes_df = checkpointed(
        tree.with_cell(probes_df.select("ticker", "date", *AXES, row_hash))
    )
    cells_df = checkpointed(
        candidates_df.groupBy("cell").agg(
            ceil(count("*") / (_CELLS_PER_SHARD * cell_rows)).alias("shards"),
            array(*map(F.min, AXES), unix_date(F.min("date"))).alias("low"),
            array(*map(F.max, AXES)).alias("high"),
        )
    )

    def search_cells(routed_df: DataFrame) -> DataFrame:
        shard_counts_df = broadcast(cells_df.select("cell", "shards"))
        shard_id = pmod(xxhash64("coins"), col("shards"))
        all_shard_ids = explode(sequence(lit(0), col("shards") - 1))
        entries_df = candidates_df.join(shard_counts_df, "cell").withColumn(
            "shard", shard_id
        )
        routed_df = routed_df.join(shard_counts_df, "cell").withColumn(
            "shard", all_shard_ids
        )
        return probe_shards(
            entries_df,
            routed_df,
            ["cell", "shard"],
            partial(_ShardIndex, matches),
            _MATCH_SCHEMA,
        )

    first_pass_df = checkpointed(
        _keep_k_nearest(
            search_cells(probes_df.withColumn("bound", lit(np.inf))), matches
        )
    )
    kth_df = first_pass_df.filter(col("match_rank") == matches).select(
        "ticker", "date", "distance"
    )
    bound = coalesce("distance", lit(np.inf)).alias("bound")
    bounded_df = probes_df.join(kth_df, ["ticker", "date"], "left").select(
        *probes_df.columns, bound
    )
    routed_df = bounded_df.mapInArrow(
        _BoundingBoxes(cells_df.toArrow(), depth).other_visits, bounded_df.schema
    )
    return _keep_k_nearest(
        first_pass_df.drop("match_rank").union(search_cells(routed_df)), matches
    )


def _keep_k_nearest(matches_df: DataFrame, matches: int) -> DataFrame:
    rank_window = Window.partitionBy("ticker", "date").orderBy(
        "distance", "match_ticker", "match_date"
    )
    ranked_df = matches_df.withColumn("match_rank", row_number().over(rank_window))
    return ranked_df.filter(col("match_rank") <= matches)


def _points(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows[axis].to_numpy() for axis in AXES])


def _days(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["date"].cast(pa.int32()).to_numpy()


def _point_to_box_distances(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return Euclidean distances from points to bounding boxes, or zero for points inside."""
    return np.linalg.norm(
        np.maximum(np.maximum(low - points, points - high), 0), axis=1
    )


def _split_on_widest_axis(
    points: np.ndarray, rows: np.ndarray
) -> tuple[int, list[np.ndarray]]:
    """Return the axis with the largest interquartile range, and ``rows`` split at its median."""
    axis = int(np.ptp(np.quantile(points[rows], [0.25, 0.75], axis=0), axis=0).argmax())
    return axis, np.array_split(rows[np.argsort(points[rows, axis], kind="stable")], 2)


@dataclass(frozen=True)
class _KDTree:
    """A k-d tree stored as the split axis and split value of each node, level by level."""

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def halving(cls, points: np.ndarray, depth: int) -> _KDTree:
        levels, nodes = [], [np.arange(len(points))]
        for _ in range(depth):
            axes, children = zip(
                *[_split_on_widest_axis(points, rows) for rows in nodes]
            )
            levels.append(
                (np.array(axes), points[[lower[-1] for lower, _ in children], axes])
            )
            nodes = [child for pair in children for child in pair]
        return cls(levels)

    def with_cell(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``cell``. A hash bit breaks split ties to avoid skew from duplicates."""

        @arrow_udf("bigint")
        def assign_cell(structs: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_struct_array(structs)
            points = _points(batch)
            hashes = batch["coins"].to_numpy()
            nodes = np.zeros(len(batch), int)
            for level, (axes, splits) in enumerate(self.levels):
                values = points[np.arange(len(batch)), axes[nodes]]
                split = splits[nodes]
                nodes = 2 * nodes + np.where(
                    values == split, hashes >> level & 1, values > split
                )
            return pa.array(nodes)

        return rows.withColumn("cell", assign_cell(struct(*AXES, "coins")))


class _BoundingBoxes:
    """The bounding box and earliest date of the candidates under each node, level by level."""

    def __init__(self, cells: pa.Table, depth: int) -> None:
        low = np.full((2**depth, len(AXES) + 1), np.inf)
        high = np.full((2**depth, len(AXES)), -np.inf)
        for cell in cells.to_pylist():
            low[cell["cell"]], high[cell["cell"]] = cell["low"], cell["high"]
        self._levels = []
        for _ in range(depth):
            self._levels.insert(0, (low[:, :-1], high, low[:, -1]))
            low = np.minimum(low[::2], low[1::2])
            high = np.maximum(high[::2], high[1::2])

    def other_visits(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each probe to all other cells that may contain a match within its bound."""
        for batch in batches:
            for start in range(0, len(batch), _PROBES_PER_BATCH):
                yield self._visits(batch[start : start + _PROBES_PER_BATCH])

    def _visits(self, probes: pa.RecordBatch) -> pa.RecordBatch:
        points = _points(probes)
        days = _days(probes)
        bounds = probes["bound"].to_numpy()
        rows = np.arange(len(probes))
        nodes = np.zeros(len(probes), int)
        for low, high, first_day in self._levels:
            rows = rows.repeat(2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            in_range = (
                _point_to_box_distances(points[rows], low[nodes], high[nodes])
                < bounds[rows]
            )
            may_match = in_range & (first_day[nodes] < days[rows])
            rows, nodes = rows[may_match], nodes[may_match]
        is_other = nodes != probes["cell"].to_numpy()[rows]
        field_idx = probes.schema.get_field_index("cell")
        return probes.take(rows[is_other]).set_column(
            field_idx, "cell", pa.array(nodes[is_other])
        )


class _ShardIndex:
    """An index of one shard's candidates, split into small leaves and searched nearest first."""

    def __init__(self, matches: int, rows: pa.Table) -> None:
        self._matches = matches
        self._rows = rows.sort_by("coins")
        self._points, self._days = _points(self._rows), _days(self._rows)
        self._tickers = self._rows["ticker"].to_numpy()
        self._leaves = [np.arange(len(rows))]
        while len(self._leaves[0]) > _LEAF_ROWS:
            self._leaves = [
                child
                for leaf in self._leaves
                for child in _split_on_widest_axis(self._points, leaf)[1]
            ]
        self._low = np.array([self._points[leaf].min(axis=0) for leaf in self._leaves])
        self._high = np.array([self._points[leaf].max(axis=0) for leaf in self._leaves])
        self._first_days = np.array([self._days[leaf].min() for leaf in self._leaves])

    def __call__(self, probes: pa.RecordBatch) -> list[pa.RecordBatch]:
        points = _points(probes)
        bounds = probes["bound"].to_numpy()
        match_idx = list(
            map(self._best, points, _days(probes), probes["ticker"].to_pylist(), bounds)
        )
        probe_idx = np.arange(len(probes)).repeat(list(map(len, match_idx)))
        match_idx = np.concatenate(match_idx)
        probe_rows = probes.take(probe_idx)
        match_rows = self._rows.take(match_idx)
        return pa.table(
            {
                "ticker": probe_rows["ticker"],
                "date": probe_rows["date"],
                "match_ticker": match_rows["ticker"],
                "match_date": match_rows["date"],
                "distance": np.linalg.norm(
                    self._points[match_idx] - points[probe_idx], axis=1
                ),
                "outcome": match_rows["outcome"],
            }
        ).to_batches()

    def _best(
        self, point: np.ndarray, day: int, ticker: str, bound: float
    ) -> np.ndarray:
        leaf_distances = np.where(
            self._first_days < day,
            _point_to_box_distances(point, self._low, self._high),
            np.inf,
        )
        nearest = np.empty(0, int)
        for leaf_idx in np.argsort(leaf_distances, kind="stable"):
            if leaf_distances[leaf_idx] >= bound:
                break
            leaf = self._leaves[leaf_idx]
            candidates = np.append(
                nearest,
                leaf[(self._days[leaf] < day) & (self._tickers[leaf] != ticker)],
            )
            distances = np.linalg.norm(self._points[candidates] - point, axis=1)
            top_idx = np.argsort(distances, kind="stable")[: self._matches]
            nearest = candidates[top_idx]
            if len(nearest) == self._matches:
                bound = min(bound, distances[top_idx[-1]])
        return nearest
