"""Read and write the tables, CSV mirrors and exports in a warehouse directory."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tickerloom.folders import Folder
from tickerloom.session import make_unique_shared_path
from tickerloom.warehouse.buckets import create_bucket_join_session
from tickerloom.warehouse.csv import read_csv, write_csv
from tickerloom.warehouse.mirror import CsvMirror
from tickerloom.warehouse.progress import JobCheckpoint
from tickerloom.warehouse.table import Table, TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Export:
    """A completed CSV export: its output path and a DataFrame that reads it back."""

    path: str
    rows: DataFrame


class Warehouse:
    """A directory containing ``tables``, ``mirrors``, ``exports``, ``models`` and ``archive``.

    Like Spark checkpoints, it requires a file system with atomic directory renames.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        """Open the warehouse at ``path``, or a new one in the cluster's shared directory."""
        self.spark = spark
        self.root = Folder(spark, path or make_unique_shared_path(spark, "warehouse"))
        self.staging = self.root / "_staging"

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table defined by ``spec``, which may not exist yet."""
        folders = (
            self.root / f"{subdir}/{spec.name}" for subdir in ("tables", "mirrors")
        )
        return Table(spec, *folders, self.staging)

    def existing(self, specs: Iterable[TableSpec]) -> list[TableSpec]:
        """Return the specs whose tables exist."""
        return [spec for spec in specs if self.table(spec).exists()]

    def mirror(self, spec: TableSpec) -> CsvMirror:
        """Return the table's CSV mirror."""
        return CsvMirror(self.table(spec), self.staging)

    def update_mirror(self, spec: TableSpec) -> None:
        """Sync the table's CSV mirror, if it has one."""
        if spec.mirrored:
            self.mirror(spec).catch_up()

    def progress(self, spec: TableSpec, job_name: str) -> JobCheckpoint:
        """Return the checkpoint that tracks what a job has loaded into the table."""
        return JobCheckpoint(self.table(spec), job_name, self.staging)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current state of a table."""
        return self.table(spec).read()

    def read_together(self, *specs: TableSpec) -> list[DataFrame]:
        """Read tables for a join whose keys include ``ticker``.

        If the first table is bucketed, all are co-partitioned using its bucket count. Tables that
        already have that bucketing are not shuffled.
        """
        buckets = self.table(specs[0]).buckets()
        if not buckets:
            return [self.read(spec) for spec in specs]
        join_warehouse = Warehouse(
            create_bucket_join_session(self.spark), self.root.path
        )
        return [join_warehouse.table(spec).read_in_buckets(buckets) for spec in specs]

    def append(
        self, spec: TableSpec, df: DataFrame, within: Column | None = None
    ) -> int:
        """Append rows with new keys, sync the mirror, and return the number of rows added."""
        table = self.table(spec)
        table.compact_if_due()
        return self._appended(spec, table.append(df, within))

    def fill_buckets(
        self, spec: TableSpec, df: DataFrame, buckets: int, within: Column
    ) -> int:
        """Like :meth:`append`, but use a bucketed write when loading an empty history table."""
        table = self.table(spec)
        table.compact_if_due()
        return self._appended(spec, table.fill_buckets(df, buckets, within))

    def top_up(self, spec: TableSpec, df: DataFrame) -> int:
        """Like :meth:`append`, but optimized for small increments, such as one day of data."""
        table = self.table(spec)
        table.compact_if_due()
        return self._appended(spec, table.top_up(df))

    def quarantine(self, spec: TableSpec, invalid_df: DataFrame) -> int:
        """Quarantine invalid rows, log a warning, and return the number of rows written.

        If the table has a key, only new rows are appended. Otherwise the table is overwritten.
        """
        table = self.table(spec)
        table.compact_if_due()
        row_count = table.append(invalid_df) if spec.key else table.replace(invalid_df)
        if row_count:
            log.warning("%s: %d rows set aside", spec.name, row_count)
        return row_count

    def sql(
        self, sql_text: str, *specs: TableSpec, args: Mapping | None = None
    ) -> DataFrame:
        """Run a Spark SQL query that can reference the given tables by name.

        The names are scoped to this query, so the session's views and tables are unaffected.
        ``args`` binds named parameters such as ``:ticker``; its values are never parsed as SQL.
        """
        views = {spec.name: f"{spec.name}_{uuid.uuid4().hex}" for spec in specs}
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {view})" for name, view in views.items()
        )
        query = sql_text.strip().removesuffix(";")
        try:
            for spec in specs:
                self.read(spec).createTempView(views[spec.name])
            return self.spark.sql(
                f"WITH {ctes} ({query}\n)" if specs else query, dict(args or {})
            )
        finally:
            for view in views.values():
                self.spark.catalog.dropTempView(view)

    def export_csv(self, name: str, df: DataFrame, expected_rows: int = 0) -> Export:
        """Overwrite ``exports/<name>`` with CSV part files, each with a header.

        Files are compressed when ``expected_rows``, which may be an estimate, is large.
        """
        with self.overwriting(f"exports/{name}") as staging_dir:
            write_csv(df, staging_dir.path, header=True, expected_rows=expected_rows)
        path = f"{self.root.path}/exports/{name}"
        log.info("%s written", path)
        key_cols = [column for column in df.columns if column == "ticker"]
        return Export(
            path, read_csv(self.spark, [path], df.schema, header=True, key=key_cols)
        )

    @contextmanager
    def overwriting(self, name: str) -> Iterator[Folder]:
        """Yield a staging directory that replaces ``name`` once the write succeeds.

        The previous version is kept under ``archive``, so a model can be traced to its data.
        """
        target_dir = self.root / name
        with self.staging.draft() as staging_dir:
            yield staging_dir
            if target_dir.exists():
                archive_dir = self.root / f"archive/{name}"
                version = max(map(int, archive_dir.names()), default=0) + 1
                target_dir.move_to(archive_dir / f"{version:08d}")
            staging_dir.move_to(target_dir)

    def _appended(self, spec: TableSpec, row_count: int) -> int:
        log.info("%s: %d rows added", spec.name, row_count)
        self.update_mirror(spec)
        return row_count
