"""Headerless CSV copies of written rows, for tools that cannot read Parquet and for recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickerloom.folders import Folder
from tickerloom.operators.versions import latest
from tickerloom.session import create_literal_df
from tickerloom.warehouse.csv import read_csv, write_csv
from tickerloom.warehouse.table import (
    CHANGES,
    DELETED_COLUMN,
    INCREMENTAL_BATCH_KINDS,
    Table,
    input_batch_number,
)

# Tombstones are hidden and not stored as CSV, so readers cannot mistake them for data records.
_REMOVED = "_removed"


class CsvMirror:
    """Mirrors every appended or upserted batch to a CSV folder of the same name.

    Pending batches are identified by name alone. A rebuild truncates the table but not its mirror,
    so the mirror accumulates one record per key for each rebuild or correction. A batch's deleted
    keys are stored in its folder as JSON Lines tombstones and committed by the same rename.
    """

    def __init__(self, table: Table, staging: Folder) -> None:
        self.folder = table.mirror_folder
        self._table = table
        self._staging = staging

    def pending(self) -> list[str]:
        """Return the append and upsert batches that have not been mirrored yet."""
        mirrored = set(self.folder.names())
        batch_names = self._table.folder.names()
        return [
            name
            for name in batch_names
            if name.endswith(INCREMENTAL_BATCH_KINDS) and name not in mirrored
        ]

    def catch_up(self) -> None:
        """Copy the pending batches, leaving earlier records untouched."""
        for batch_name in self.pending():
            with self._staging.draft() as staging_dir:
                df = self._table.read_batches([batch_name], deletions=False)
                write_csv(df, staging_dir.path, header=False, expected_rows=df.count())
                if batch_name.endswith(CHANGES):
                    self._copy_removals(batch_name, staging_dir)
                staging_dir.move_to(self.folder / batch_name)

    def read(self) -> DataFrame:
        """Read all mirrored records, applying the table's schema by position."""
        spec = self._table.spec
        paths = [f"{self.folder.path}/{name}" for name in self.folder.names()]
        schema = spec.schema or self._table.schema()
        return read_csv(self.folder.spark, paths, schema, header=False, key=spec.key)

    def current_rows(self) -> DataFrame:
        """Return the latest record per key, excluding keys deleted by a later batch.

        If the table has no key, all records are returned. Rows dropped by a rebuild or lost with
        the table do not count as deleted.
        """
        records, key = self.read(), self._table.spec.key
        if not key or not self.folder.names():
            return records
        upserts = records.withColumns(
            {"_batch": input_batch_number(), DELETED_COLUMN: lit(False)}
        )
        tombstones = self._removals(records.select(*key).schema).withColumn(
            DELETED_COLUMN, lit(True)
        )
        events = upserts.unionByName(tombstones, allowMissingColumns=True)
        return latest(events, key, ["_batch"]).filter(~col(DELETED_COLUMN))[
            records.columns
        ]

    def restore_table(self) -> int:
        """Replace the table with the mirror's current rows, and return the row count."""
        return self._table.replace(self.current_rows())

    def _copy_removals(self, batch_name: str, staging_dir: Folder) -> None:
        deleted_keys = self._table.removed_keys([batch_name])
        if not deleted_keys.isEmpty():
            deleted_keys.write.json((staging_dir / _REMOVED).path)

    def _removals(self, key_schema: StructType) -> DataFrame:
        """Read all tombstones: each deleted key with the ``_batch`` that deleted it."""
        folders = (self.folder / f"{name}/{_REMOVED}" for name in self.folder.names())
        globs = [
            f"{folder.as_pattern()}/*.json" for folder in folders if folder.exists()
        ]
        if not globs:
            return create_literal_df(self.folder.spark, [], key_schema)
        deleted_keys = self.folder.spark.read.schema(key_schema).json(
            globs, mode="FAILFAST"
        )
        return deleted_keys.withColumn("_batch", input_batch_number(subfolders=1))
