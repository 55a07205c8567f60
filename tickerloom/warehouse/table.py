"""A Parquet table with atomic batch writes and primary key enforcement."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    concat,
    count,
    desc,
    expr,
    isnull,
    lit,
    raise_error,
    row_number,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tickerloom.folders import Folder
from tickerloom.operators.pruning import RowFilter
from tickerloom.operators.shelves import (
    CODEC,
    STORAGE_PARTITION,
    PARTITION_SORT_ORDER,
    YOUNG,
    make_partitioned_writer,
    get_date_ranges,
    with_storage_partition,
    make_date_range_filter,
    write_partitioned_history,
)
from tickerloom.operators.versions import earliest, latest
from tickerloom.session import checkpointed, create_literal_df
from tickerloom.warehouse.buckets import (
    read_bucket_count,
    read_bucketed,
    write_bucketed,
)

log = logging.getLogger(__name__)

APPEND = "append"
CHANGES = "changes"
SNAPSHOT = "snapshot"

# Compaction snapshots, which only rewrite existing rows.
COMPACTED = f"{SNAPSHOT}-compacted"
PARTITIONED_SNAPSHOT = f"{SNAPSHOT}-shelved"

# An initial load written directly in the partitioned layout.
PARTITIONED_APPEND = f"{APPEND}-{PARTITIONED_SNAPSHOT}"

# Batch kinds that insert, update or delete rows.
INCREMENTAL_BATCH_KINDS = (APPEND, CHANGES, PARTITIONED_APPEND)

DELETED_COLUMN = "_deleted"

# Between these batch counts, a table is compacted once its size has grown by 50%.
FEW_BATCHES = 16
COMPACTION_BATCH_THRESHOLD = 512

# A history table is compacted into partitions once its unpartitioned batches exceed both this
# size and this fraction of the partitioned snapshot.
SHELVING_BYTES = 32 * 2**20
PARTITIONING_THRESHOLD_RATIO = 1 / 8

_SCHEMA_FILE = "_schema.json"


class KeyViolation(ValueError):
    """An entire batch was rejected because it contained a null, duplicate or unexpected key."""


class SchemaMismatch(ValueError):
    """The schema of a batch or table spec does not match the stored schema."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema and primary key.

    If ``schema`` is omitted, it is taken from the first non-empty batch. If ``key`` is omitted, no
    key constraint is enforced. Rows appended to a ``mirrored`` table also go to a CSV mirror.

    Upserts are last-write-wins by default. If ``precedence`` lists columns, the row with the highest
    values in them wins (or the lowest, with ``keep_earliest``), regardless of write order.

    Files are sorted by ``ordered_by``, and compaction also range-partitions on it, so filters on
    that column can skip files, row groups and pages. A ``history`` table, keyed by ticker and date,
    is compacted into storage partitions instead; see :mod:`operators.shelves`.
    """

    name: str
    schema: str | None = None
    key: tuple[str, ...] = ()
    mirrored: bool = False
    precedence: tuple[str, ...] = ()
    keep_earliest: bool = False
    ordered_by: str | None = None
    history: bool = False


class Table:
    """A single-writer table stored as numbered batch directories, such as ``00000003-append``.

    Each batch is staged and then committed with an atomic rename, so an interrupted job never
    commits a partial batch. Batches are immutable: the cost of an upsert scales with its own size,
    and a DataFrame from :meth:`read` is unaffected by later writes.

    Numbering also accounts for ``mirror_folder``, so a lost table does not reuse mirrored numbers.
    """

    def __init__(
        self, spec: TableSpec, folder: Folder, mirror_folder: Folder, staging: Folder
    ) -> None:
        self.spec = spec
        self.folder = folder
        self.mirror_folder = mirror_folder
        self._staging = staging
        self._spark = folder.spark

    def create(self) -> None:
        """Create an empty table from the spec's schema, or validate the schema if it exists."""
        if self.spec.schema:
            self._declare(StructType.fromDDL(self.spec.schema))

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.folder.exists()

    def schema(self) -> StructType:
        """Return the stored schema."""
        if not self.exists():
            raise FileNotFoundError(f"table {self.spec.name} has not been created")
        return StructType.fromJson(json.loads(self.folder.read_text(_SCHEMA_FILE)))

    def batches(self) -> list[str]:
        """List the active batches, oldest first: the latest snapshot and all later batches."""
        names = self.folder.names()
        snapshot_indices = [
            index for index, name in enumerate(names) if SNAPSHOT in name
        ]
        return names[max(snapshot_indices, default=0) :]

    def read(self, key_filter: RowFilter = lambda rows: rows) -> DataFrame:
        """Read the current state of the table.

        ``key_filter`` may filter rows by key. It is applied to the scans, before changes are merged.
        """
        batches = self.batches()
        base_batches = list(takewhile(lambda name: not name.endswith(CHANGES), batches))
        if base_batches == batches:
            return key_filter(self._scan(batches).drop(DELETED_COLUMN, "_batch")).drop(
                STORAGE_PARTITION
            )
        later = batches[len(base_batches) :]
        base_df, changes_df = (
            key_filter(self._scan(names)) for names in (base_batches, later)
        )
        merge = (
            self._merge_by_ticker
            if self._is_much_changed(base_batches, later)
            else self._merge
        )
        return _drop_tombstones(
            merge(base_df.drop(STORAGE_PARTITION), changes_df)
        ).drop(DELETED_COLUMN, "_batch")

    def read_apart(self) -> tuple[DataFrame, DataFrame]:
        """Read a history table as two DataFrames: rows outside and inside the changed date ranges.

        Only rows between each ticker's first and last changed date are shuffled and merged.
        """
        batches = self.batches()
        base_batches = list(takewhile(lambda name: not name.endswith(CHANGES), batches))
        base_df = self._scan(base_batches).drop(STORAGE_PARTITION)
        changes_df = self._scan(batches[len(base_batches) :])
        ranges_df = get_date_ranges(changes_df).withColumnRenamed("ticker", "_changed")
        in_range = expr("ticker = _changed AND date BETWEEN since AND until")
        merged_df = self._winners(
            changes_df.unionByName(base_df.join(ranges_df, in_range, "left_semi"))
        )
        unchanged_df = base_df.join(ranges_df, in_range, "left_anti")
        columns = self.schema().names
        return unchanged_df[columns], _drop_tombstones(merged_df)[columns]

    def buckets(self) -> int:
        """Return the latest snapshot's bucket count, or 0 if the table is not bucketed."""
        batches = self.batches()
        return read_bucket_count(self.folder / batches[0]) if batches else 0

    def read_in_buckets(self, buckets: int) -> DataFrame:
        """Read the table, hash-partitioned by ticker into ``buckets`` partitions.

        If the snapshot has the same bucket count, only rows written after it are shuffled.
        """
        if self.buckets() != buckets:
            return self.read().repartition(buckets, "ticker")
        snapshot, *later = self.batches()
        base_df = read_bucketed(self.folder / snapshot, self.schema())
        if not later:
            return base_df
        base_df = base_df.withColumns({DELETED_COLUMN: lit(False), "_batch": lit(0)})
        return _drop_tombstones(self._merge(base_df, self._scan(later), buckets)).drop(
            DELETED_COLUMN, "_batch"
        )

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows matching ``keys_df``.

        History tables are pruned to each ticker's date range; other tables are read in full.
        """
        return (
            self.read(make_date_range_filter(get_date_ranges(keys_df)))
            if self.spec.history
            else self.read()
        )

    def read_batches(self, names: list[str], deletions: bool = True) -> DataFrame:
        """Read the given batches without merging. Exclude tombstones if ``deletions`` is false."""
        rows = self._scan(names)
        return (rows if deletions else _drop_tombstones(rows)).drop(
            DELETED_COLUMN, "_batch", STORAGE_PARTITION
        )

    def removed_keys(self, names: list[str]) -> DataFrame:
        """Return the keys deleted by the given batches."""
        return self._scan(names).filter(DELETED_COLUMN).select(*self.spec.key)

    def append(self, rows: DataFrame, within: Column | None = None) -> int:
        """Append rows whose keys are not already stored, and return the number added.

        ``within`` is a predicate that every key in ``rows`` must satisfy, such as a date range.
        Stored keys outside it are not read.
        """
        rows, within = self._conform(rows), lit(True) if within is None else within
        if self.spec.key and self.batches():
            existing_df = self.read(lambda df: df.filter(within))
            rows = rows.join(existing_df, list(self.spec.key), "left_anti").select(
                rows.columns
            )
        return self._publish(APPEND, self._with_key_check(rows, ~within))

    def fill(self, rows: DataFrame, source_bytes: int) -> int:
        """Like :meth:`append`, but for an initial load with an input size of ``source_bytes``.

        A large history table is written directly in the partitioned layout to avoid a rewrite.
        """
        if self.batches() or not self.spec.history or source_bytes <= SHELVING_BYTES:
            return self.append(rows)
        return self._publish(
            PARTITIONED_APPEND, self._with_key_check(self._conform(rows))
        )

    def fill_buckets(self, rows: DataFrame, buckets: int, within: Column) -> int:
        """Like :meth:`append`, but use a bucketed write when loading an empty history table."""
        if not self.spec.history or (self.batches() and not self.read().isEmpty()):
            return self.append(rows, within)
        return self._publish(
            PARTITIONED_APPEND,
            self._with_key_check(self._conform(rows), ~within),
            buckets,
        )

    def top_up(self, rows: DataFrame) -> int:
        """Like :meth:`append`, but for small increments; :meth:`around` prunes the key lookup."""
        rows = checkpointed(self._conform(rows))
        new_df = rows.join(self.around(rows), list(self.spec.key), "left_anti").select(
            rows.columns
        )
        return self._publish(APPEND, self._with_key_check(new_df))

    def upsert(self, rows: DataFrame, deleted: Column | None = None) -> DataFrame:
        """Insert or update rows by key, and delete those matching the ``deleted`` predicate.

        Returns the batch as written, so downstream steps do not have to recompute it.
        """
        if not self.spec.key:
            raise ValueError(f"table {self.spec.name} has no key to upsert by")
        self.compact_if_due()
        is_deleted = lit(False) if deleted is None else deleted
        changes_df = self._conform(
            rows.withColumn(DELETED_COLUMN, is_deleted), DELETED_COLUMN
        )
        row_count = self._publish(CHANGES, self._with_key_check(changes_df))
        log.info("%s: %d rows upserted", self.spec.name, row_count)
        return self.read_batches(self.batches()[-1:] if row_count else [])

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        return self._publish(SNAPSHOT, self._with_key_check(self._conform(rows)))

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite the table as one batch, so that reads have no changes to merge.

        ``buckets`` is the number of ticker buckets. It defaults to the current count, and 0
        disables bucketing.
        """
        rows = self.read()
        buckets = self.buckets() if buckets is None else buckets
        if self.spec.history or buckets:
            if not self._publish(
                PARTITIONED_SNAPSHOT if self.spec.history else COMPACTED, rows, buckets
            ):
                self._publish(COMPACTED, self.read_batches([]))
        elif self.spec.ordered_by:
            self._publish(
                COMPACTED, rows.repartitionByRange(self.spec.ordered_by, *self.spec.key)
            )
        else:
            self._publish(COMPACTED, rows)

    def shelve_if_due(self) -> None:
        """Compact a history table with too much unpartitioned data, e.g. after its initial load.

        Partitioning benefits small batches. During a backlog, every change batch is large enough
        to trigger a full rewrite, so compaction is deferred until the first small batch.
        """
        batches = self.batches()
        if not self.spec.history or not batches:
            return
        total_bytes = self._size(batches)
        latest_bytes = self._size(batches[-1:])
        partitioned_bytes = (
            self._size(batches[:1]) if batches[0].endswith(PARTITIONED_SNAPSHOT) else 0
        )
        in_backlog = batches[-1].endswith(
            CHANGES
        ) and latest_bytes > PARTITIONING_THRESHOLD_RATIO * (total_bytes - latest_bytes)
        if not in_backlog and total_bytes - partitioned_bytes > max(
            SHELVING_BYTES, PARTITIONING_THRESHOLD_RATIO * partitioned_bytes
        ):
            self.compact()

    def compact_if_due(self) -> None:
        """Compact once enough batches accumulate, avoiding large rewrites for a few changes."""
        batches = self.batches()
        if len(batches) > FEW_BATCHES:
            base_size, *later_sizes = [(self.folder / name).size() for name in batches]
            if (
                2 * sum(later_sizes) >= base_size
                or len(batches) > COMPACTION_BATCH_THRESHOLD
            ):
                self.compact()

    def truncate(self) -> None:
        """Remove all rows from the table."""
        self.create()
        if self.batches():
            self._publish(SNAPSHOT, self.read_batches([]))

    def _merge(
        self, base_df: DataFrame, changes_df: DataFrame, buckets: int = 0
    ) -> DataFrame:
        """Merge changes into the base by key. If the changes are small, only they are shuffled."""
        key_cols = list(self.spec.key)
        candidates_df = changes_df
        if self.spec.precedence:
            candidates_df = changes_df.unionByName(
                base_df.join(changes_df, key_cols, "left_semi")
            )
        # Keys are unique within a batch. Partitioning by the first key column (ticker) lets
        # downstream window functions reuse this shuffle.
        deduplicate = earliest if self.spec.keep_earliest else latest
        candidates_df = (
            candidates_df.repartition(buckets, key_cols[0])
            if buckets
            else candidates_df.repartition(key_cols[0])
        )
        deduped_df = deduplicate(
            candidates_df, key_cols, self.spec.precedence or ["_batch"]
        )
        return deduped_df.unionByName(base_df.join(changes_df, key_cols, "left_anti"))

    def _is_much_changed(self, base_batches: list[str], later: list[str]) -> bool:
        """Return whether a history table's changes are too large to avoid shuffling the base."""
        if not self.spec.history:
            return False
        return self._size(later) > min(
            SHELVING_BYTES, PARTITIONING_THRESHOLD_RATIO * self._size(base_batches)
        )

    def _merge_by_ticker(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Like :meth:`_merge`, but with a single shuffle and sort of the required columns.

        Downstream window functions reuse the resulting partitioning and ordering.
        """
        return self._winners(changes_df.unionByName(base_df).repartition("ticker"))

    def _winners(self, candidates_df: DataFrame) -> DataFrame:
        """Deduplicate by key, ranking rows by the precedence columns and then by batch number."""
        direction = asc if self.spec.keep_earliest else desc
        sort_cols = [direction(name) for name in (*self.spec.precedence, "_batch")]
        row_num = row_number().over(
            Window.partitionBy(*self.spec.key).orderBy(*sort_cols)
        )
        return (
            candidates_df.withColumn("_place", row_num)
            .filter("_place = 1")
            .drop("_place")
        )

    def _publish(self, kind: str, rows: DataFrame, buckets: int = 0) -> int:
        """Stage and commit the next batch, and return its row count from the Parquet footers."""
        with self._staging.draft() as staging_dir:
            try:
                self._write(kind, rows, staging_dir, buckets)
            except SparkRuntimeException as error:
                if error.getCondition() != "USER_RAISED_EXCEPTION":
                    raise
                raise KeyViolation(
                    error.getMessageParameters()["errorMessage"]
                ) from None
            row_count = (
                self._spark.read.schema(rows.schema).parquet(staging_dir.path).count()
            )
            # An empty partitioned or bucketed write produces no files to mark the snapshot.
            if row_count or (kind in (SNAPSHOT, COMPACTED) and not buckets):
                self._declare(rows.drop(DELETED_COLUMN).schema)
                staging_dir.move_to(self._next_batch(kind))
        return row_count

    def _write(
        self, kind: str, rows: DataFrame, staging_dir: Folder, buckets: int
    ) -> None:
        if buckets and kind.endswith(PARTITIONED_SNAPSHOT):
            partitioned_df = with_storage_partition(rows.repartition(buckets, "ticker"))
            write_bucketed(
                make_partitioned_writer(partitioned_df),
                staging_dir,
                buckets,
                PARTITION_SORT_ORDER,
            )
        elif buckets:
            write_bucketed(
                rows.repartition(buckets, "ticker").write,
                staging_dir,
                buckets,
                self.spec.key,
            )
        elif kind.endswith(PARTITIONED_SNAPSHOT):
            write_partitioned_history(rows, staging_dir.path)
        elif self.spec.ordered_by:
            sorted_df = rows.sortWithinPartitions(self.spec.ordered_by)
            sorted_df.write.parquet(staging_dir.path, compression=CODEC)
        else:
            rows.write.parquet(staging_dir.path, compression=CODEC)

    def _with_key_check(self, rows: DataFrame, *error_conditions: Column) -> DataFrame:
        """Add a check that fails on a null or duplicate key, or on any of ``error_conditions``.

        Most batches are already partitioned by key or ticker, in which case this adds no shuffle.
        """
        key_cols = self.spec.key
        if not key_cols:
            return rows
        is_duplicate = count("*").over(Window.partitionBy(*key_cols)) > 1
        is_invalid = reduce(
            Column.__or__, [is_duplicate, *error_conditions, *map(isnull, key_cols)]
        )
        error_prefix = lit(f"null, repeated or unexpected key for {self.spec.name}: ")
        error_expr = raise_error(concat(error_prefix, struct(*key_cols).cast("string")))
        key_check = when(col("_bad_key"), error_expr).otherwise(True)
        return (
            rows.withColumn("_bad_key", is_invalid).filter(key_check).drop("_bad_key")
        )

    def _conform(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the table's columns in schema order, then ``extra_cols``. Types are never cast."""
        self.create()
        if not self.exists():
            return rows
        stored_schema = self.schema()
        projected_df = rows.select(
            *[name for name in stored_schema.names if name in rows.columns], *extra_cols
        )
        self._check(projected_df.drop(*extra_cols).schema, stored_schema)
        return projected_df

    def _declare(self, schema: StructType) -> None:
        if self.exists():
            self._check(schema, self.schema())
            return
        with self._staging.draft() as staging_dir:
            staging_dir.write_text(_SCHEMA_FILE, schema.toNullable().json())
            staging_dir.move_to(self.folder)

    def _check(self, actual: StructType, expected: StructType) -> None:
        if actual.simpleString() != expected.simpleString():
            raise SchemaMismatch(
                f"{self.spec.name} holds {expected.simpleString()}, not {actual.simpleString()}"
            )

    def _size(self, batches: list[str]) -> int:
        return sum((self.folder / name).size() for name in batches)

    def _next_batch(self, kind: str) -> Folder:
        names = self.folder.names() + self.mirror_folder.names()
        batch_numbers = [int(name.split("-")[0]) for name in names]
        return self.folder / f"{max(batch_numbers, default=0) + 1:08d}-{kind}"

    def _scan(self, batches: list[str]) -> DataFrame:
        """Read the given batches, including each row's tombstone flag and batch number."""
        schema = self.schema().add(DELETED_COLUMN, "boolean")
        if not batches:
            return create_literal_df(self._spark, [], schema.add("_batch", "integer"))
        paths = [f"{self.folder.path}/{name}" for name in batches]
        if batches[0].endswith(PARTITIONED_SNAPSHOT):
            snapshot_df = self._spark.read.schema(
                schema.add(STORAGE_PARTITION, "integer")
            ).parquet(paths[0])
            incremental_df = self._scan(batches[1:]).withColumn(
                STORAGE_PARTITION, lit(YOUNG)
            )
            return snapshot_df.withColumn("_batch", lit(0)).unionByName(incremental_df)
        return (
            self._spark.read.schema(schema)
            .parquet(*paths)
            .withColumn("_batch", input_batch_number())
        )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~col(DELETED_COLUMN).eqNullSafe(True))


def input_batch_number(subfolders: int = 0) -> Column:
    """Extract the batch number from each row's input file path.

    ``subfolders`` is the number of directory levels between the batch directory and its files.
    """
    batch_path = substring_index("_metadata.file_path", "/", -2 - subfolders)
    return substring_index(batch_path, "-", 1).cast("int")
