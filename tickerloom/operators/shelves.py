"""Storage layout and date-range reads for daily histories, designed to minimise incremental scans.

Each ticker's last ``RECENT_ROWS`` rows are stored in one partition, sorted by fortnight, which is
all that new bars need. Older rows are hash-partitioned and sorted by ticker, and are read only for
restated and very late bars. The boundary row between the two goes to the ``EDGE`` partition, which
therefore identifies the tickers with longer histories. Tickers with no boundary row are stored in
``YOUNG``, so any number of them can be read in full without scanning other tickers' rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    lit,
    pmod,
    row_number,
    unix_date,
    when,
)

from tickerloom.operators.pruning import RowFilter, is_ticker_in, not_before
from tickerloom.operators.skew import broadcast_if_small
from tickerloom.session import checkpointed

STORAGE_PARTITION = "_shelf"
YOUNG, RECENT, EDGE = -3, -2, -1

# Sort order within a partition. The fortnight is null in the hashed history partitions.
PARTITION_SORT_ORDER = ("_fortnight", "ticker", "date")

RECENT_ROWS = 100
NUM_HISTORY_PARTITIONS = 16

# Each history row group covers only a few tickers, so dictionary filtering can skip it.
ROW_GROUP_ROWS = 2048

# Maximum number of tickers to push down. Above this, their partitions are scanned in full.
MAX_LOOKUP_TICKERS = 50_000

# Rows are retained indefinitely, and Spark's default codec compresses their doubles poorly.
CODEC = "zstd"

IN_DATE_RANGE = "date BETWEEN nvl(since, date) AND nvl(until, date)"


def write_partitioned_history(history: DataFrame, path: str) -> None:
    """Write rows keyed by ticker and date to a new directory, partitioned by ``STORAGE_PARTITION``.

    Each task writes its own tickers, so input already partitioned by ticker is not shuffled.
    """
    sorted_df = with_storage_partition(history).sortWithinPartitions(
        STORAGE_PARTITION, *PARTITION_SORT_ORDER
    )
    make_partitioned_writer(sorted_df.drop("_fortnight")).parquet(path)


def with_storage_partition(history: DataFrame) -> DataFrame:
    """Add ``STORAGE_PARTITION`` and the ``_fortnight`` column used by ``PARTITION_SORT_ORDER``."""
    # Indicators, labels and merges already output rows in this order, which avoids a sort.
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    unbounded_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = history.withColumns(
        {
            "_rows": count("*").over(unbounded_window),
            "_place": row_number().over(ticker_window),
        }
    )
    recency_rank = col("_rows") - col("_place") + 1
    partitioned = numbered.withColumn(
        STORAGE_PARTITION,
        when(col("_rows") <= RECENT_ROWS, YOUNG)
        .when(recency_rank <= RECENT_ROWS, RECENT)
        .when(recency_rank == RECENT_ROWS + 1, EDGE)
        .otherwise(_ticker_hash_partition()),
    )
    fortnight = when(col(STORAGE_PARTITION) < 0, floor(unix_date("date") / 14))
    return partitioned.withColumn("_fortnight", fortnight).drop("_rows", "_place")


def make_partitioned_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that partitions by ``STORAGE_PARTITION`` and uses small row groups."""
    writer = df.write.partitionBy(STORAGE_PARTITION).option("compression", CODEC)
    return writer.option("parquet.block.row.count.limit", ROW_GROUP_ROWS)


def get_date_ranges(keys: DataFrame) -> DataFrame:
    """Return each ticker's first and last date as ``since`` and ``until``."""
    date_ranges = keys.groupBy("ticker").agg(
        F.min("date").alias("since"), F.max("date").alias("until")
    )
    return broadcast_if_small(checkpointed(date_ranges))


def make_date_range_filter(
    date_ranges: DataFrame, condition: str = IN_DATE_RANGE
) -> RowFilter:
    """Build a filter that joins rows to their ticker's date range and applies ``condition``.

    Null bounds are open-ended. The condition must reject all rows before ``since``. The input does
    not need a ``STORAGE_PARTITION`` column.
    """
    lower_bound_filter = not_before(date_ranges)

    def apply_filter(df: DataFrame) -> DataFrame:
        if STORAGE_PARTITION in df.columns:
            short_histories = lower_bound_filter(
                df.filter(col(STORAGE_PARTITION) == YOUNG)
            )
            candidates = short_histories.unionByName(
                _prune_long_histories(df, date_ranges)
            )
        else:
            candidates = lower_bound_filter(df)
        return candidates.join(date_ranges, "ticker").filter(condition)[df.columns]

    return apply_filter


def _prune_long_histories(df: DataFrame, date_ranges: DataFrame) -> DataFrame:
    """Return a superset of the in-range rows for tickers that have an ``EDGE`` row."""
    boundary_rows = checkpointed(
        df.filter(col(STORAGE_PARTITION) == EDGE)
        .join(date_ranges, "ticker")
        .select("ticker", "date", "since")
    )
    recent = not_before(boundary_rows)(
        df.filter(col(STORAGE_PARTITION).isin(RECENT, EDGE))
    )
    tickers_needing_history = boundary_rows.filter(
        "nvl(datediff(date, since), 1) > 0"
    ).select("ticker")
    return recent.unionByName(_prune_history_partitions(df, tickers_needing_history))


def _prune_history_partitions(df: DataFrame, tickers: DataFrame) -> DataFrame:
    lookup_tickers = [
        row.ticker
        for row in tickers.orderBy("ticker").limit(MAX_LOOKUP_TICKERS + 1).collect()
    ]
    if _should_push_down_tickers(len(lookup_tickers), df):
        df = df.filter(is_ticker_in(lookup_tickers))
    # At most NUM_HISTORY_PARTITIONS rows, which Spark uses for dynamic partition pruning.
    partition_ids = tickers.select(
        _ticker_hash_partition().alias(STORAGE_PARTITION)
    ).distinct()
    return df.filter(col(STORAGE_PARTITION) >= 0).join(
        broadcast(partition_ids), STORAGE_PARTITION, "left_semi"
    )


def _should_push_down_tickers(num_tickers: int, df: DataFrame) -> bool:
    """Return whether pushing the ticker filter down to the scan is worthwhile.

    Parquet tests every ticker against every row group, so a long list only pays off if it skips
    most row groups.
    """
    if num_tickers > MAX_LOOKUP_TICKERS:
        return False
    return (
        num_tickers <= ROW_GROUP_ROWS
        or num_tickers * NUM_HISTORY_PARTITIONS
        <= df.filter(col(STORAGE_PARTITION) == EDGE).count()
    )


def _ticker_hash_partition() -> Column:
    return pmod(F.hash("ticker"), lit(NUM_HISTORY_PARTITIONS))
