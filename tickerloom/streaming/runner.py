"""Base class for streaming jobs that process Parquet files as they arrive in the landing folder."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.sources.landing import MAX_FILE_AGE, SCHEMAS
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import Table, TableSpec

# Approximate Parquet bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 32 * 2**20


class StreamJob(ABC):
    """Maintains the ``output`` table from the landing tables listed in ``feeds``.

    Static inputs, such as the watchlist, also come from ``market``. Spark checkpoints its progress
    under ``streams`` in the warehouse, so a restarted job reads only unprocessed files.
    """

    feeds: ClassVar[tuple[str, ...]] = ("price_bars",)
    output: ClassVar[TableSpec]

    # Columns of ``output`` used only to decide which version of a row takes precedence.
    bookkeeping: ClassVar[tuple[str, ...]] = ()

    def __init__(self, market: MarketPlanBuilder, warehouse: Warehouse) -> None:
        self.market = market
        self.warehouse = warehouse
        self.table = self.own_table(self.output)

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Spark may replay the last batch after a restart."""

    def own_table(self, spec: TableSpec) -> Table:
        """Get or create a table that only this job writes to."""
        table = self.warehouse.table(spec)
        table.create()
        return table

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start a streaming query over all feeds, tagging each row with its source in ``feed``.

        With an ``interval``, such as ``"1 minute"``, the query runs until it is stopped. Without
        one, it processes the available files and terminates.
        """
        spark = self.warehouse.spark
        landing = self.market.landing
        rate_limit = {
            "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
            * spark.sparkContext.defaultParallelism
        }
        if files_per_batch:
            rate_limit = {"maxFilesPerTrigger": files_per_batch}

        def read_feed_stream(feed: str) -> DataFrame:
            if not landing.has(feed):
                raise FileNotFoundError(f"{landing.path(feed)} has not landed")
            reader = spark.readStream.schema(SCHEMAS[feed]).options(
                maxFileAge=MAX_FILE_AGE, **rate_limit
            )
            df = reader.parquet(
                _path_to_glob(landing.path(feed)), recursiveFileLookup=True
            )
            return df.withColumn("feed", lit(feed))

        checkpoint_dir = self.warehouse.root / f"streams/{self.output.name}/progress"
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            reduce(DataFrame.union, map(read_feed_stream, self.feeds))
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", checkpoint_dir.path)
            .trigger(**trigger)
            .start()
        )

    def run(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> DataFrame:
        """Start the query, wait for it to terminate and return the output table."""
        self.start(interval, files_per_batch).awaitTermination()
        return self.table.read().drop(*self.bookkeeping)


def _path_to_glob(path: str) -> str:
    """Return a glob that matches only this path. A stream needs a glob to read a single file."""
    folder, slash, name = re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path).rpartition("/")
    return f"{folder}{slash}{{{name}}}"
