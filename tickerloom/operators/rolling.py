"""Rolling means and covariances over n rows, in about 2*sqrt(n) operations per row.

Spark recomputes a sliding window frame for every row, which is O(n) per row and dominates the cost
of long windows. Differencing cumulative sums is O(1), but a single extreme value ruins precision
for all later rows. Instead, each row first computes a partial aggregate of the short block ending
at that row; each window then merges the blocks that cover it (Chan, Golub and LeVeque, 1983).

Both stages use ``lag`` over the same sort order, plus generated arithmetic. A result is therefore
null unless all n values exist and depends on nothing outside its window, and the variance of a
constant window is exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Mean:
    """The mean of a column over the last ``rows`` rows."""

    column: str
    rows: int


@dataclass(frozen=True)
class Covariance:
    """The sample covariance of two columns over the last ``rows`` rows."""

    left: str
    right: str
    rows: int


Statistic = Mean | Covariance


def variance(column: str, window_size: int) -> Covariance:
    """Define the sample variance of a column over the last ``window_size`` rows."""
    return Covariance(column, column, window_size)


def with_rolling(
    df: DataFrame,
    statistics: Mapping[str, Statistic],
    partition_cols: Sequence[str] = ("ticker",),
    order: str = "date",
) -> DataFrame:
    """Add one column per rolling statistic. ``order`` must be unique within a window partition."""
    if any(statistic.rows < 1 for statistic in statistics.values()):
        raise ValueError("a rolling window needs at least one row")
    over_clause = f"OVER (PARTITION BY {', '.join(map(_quote_identifier, partition_cols))} ORDER BY {_quote_identifier(order)})"
    builder = _BlockWindowSqlBuilder(
        _block_rows(statistic.rows for statistic in statistics.values()), over_clause
    )
    exprs = [
        f"{builder.pooled(statistic)} AS {_quote_identifier(name)}"
        for name, statistic in statistics.items()
    ]
    staged_df = df
    for stage in (builder.row_lags, builder.summaries, builder.summary_lags):
        staged_df = staged_df.selectExpr("*", *stage.definitions())
    return staged_df.selectExpr(*map(_quote_identifier, df.columns), *exprs)


class _ProjectionStage:
    """The intermediate columns of one ``select``, with identical expressions deduplicated."""

    def __init__(self, prefix: str) -> None:
        self._prefix = prefix
        self._names: dict[str, str] = {}

    def column(self, sql: str) -> str:
        return self._names.setdefault(sql, f"{self._prefix}{len(self._names)}")

    def definitions(self) -> list[str]:
        return [f"{sql} AS {name}" for sql, name in self._names.items()]


class _BlockWindowSqlBuilder:
    """Generates SQL for rolling windows split into blocks of ``block_rows`` rows."""

    def __init__(self, block_rows: int, over_clause: str) -> None:
        self._block_rows = block_rows
        self._over = over_clause
        self.row_lags = _ProjectionStage("_row_lag")
        self.summaries = _ProjectionStage("_summary")
        self.summary_lags = _ProjectionStage("_summary_lag")

    def pooled(self, statistic: Statistic) -> str:
        """Return SQL that merges a window's block aggregates. The oldest block may be shorter."""
        starts = range(0, statistic.rows, self._block_rows)
        sizes = [min(self._block_rows, statistic.rows - start) for start in starts]

        def get_block_cols(component: Statistic) -> list[str]:
            return [
                self._lag(
                    self.summary_lags,
                    self._summary(replace(component, rows=size)),
                    start,
                )
                for start, size in zip(starts, sizes)
            ]

        if isinstance(statistic, Mean):
            return _mean(get_block_cols(statistic), sizes)
        left, right = (
            Mean(name, statistic.rows) for name in (statistic.left, statistic.right)
        )
        within_blocks = " + ".join(get_block_cols(statistic))
        between_blocks = _comoment(get_block_cols(left), get_block_cols(right), sizes)
        return f"try_divide({within_blocks} + {between_blocks}, {statistic.rows - 1}D)"

    def _summary(self, block: Statistic) -> str:
        """Register a column for a block's mean or co-moment and return its name."""
        weights = [1] * block.rows

        def get_lags(name: str) -> list[str]:
            return [
                self._lag(self.row_lags, _quote_identifier(name), offset)
                for offset in range(block.rows)
            ]

        if isinstance(block, Mean):
            return self.summaries.column(_mean(get_lags(block.column), weights))
        return self.summaries.column(
            _comoment(get_lags(block.left), get_lags(block.right), weights)
        )

    def _lag(self, stage: _ProjectionStage, column: str, offset: int) -> str:
        return (
            stage.column(f"lag({column}, {offset}) {self._over}") if offset else column
        )


def _block_rows(window_sizes: Iterable[int]) -> int:
    """Choose the block size that minimises the number of SQL terms for these windows."""
    sizes = list(window_sizes)

    def count_terms(block_size: int) -> int:
        return sum(
            min(block_size, size) + size % block_size + size // block_size
            for size in sizes
        )

    return min(range(1, max(sizes) + 1), key=count_terms)


def _offsets(values: Sequence[str]) -> list[str]:
    """Return SQL for offsets from the first value, avoiding cancellation at high price levels."""
    return [f"({value} - {values[0]})" for value in values[1:] or values]


def _weighted_sum(offsets: Sequence[str], weights: Sequence[int]) -> str:
    pairs = zip(offsets, weights[-len(offsets) :])
    terms = [
        offset if weight == 1 else f"{weight}D * {offset}" for offset, weight in pairs
    ]
    return f"({' + '.join(terms)})"


def _mean(values: Sequence[str], weights: Sequence[int]) -> str:
    return (
        f"({values[0]} + {_weighted_sum(_offsets(values), weights)} / {sum(weights)}D)"
    )


def _comoment(left: Sequence[str], right: Sequence[str], weights: Sequence[int]) -> str:
    left, right = _offsets(left), _offsets(right)
    sum_of_products = _weighted_sum(
        [f"{x} * {y}" for x, y in zip(left, right)], weights
    )
    product_of_sums = (
        f"{_weighted_sum(left, weights)} * {_weighted_sum(right, weights)}"
    )
    return f"({sum_of_products} - {product_of_sums} / {sum(weights)}D)"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
