"""Jobs that restore lost tables from their CSV mirrors and verify that mirrors are restorable.

A refresh reloads a lost table from the feeds. Once the feeds have been purged or restated by the
provider, the mirror is the only record of the table's contents.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, nullif, struct

from tickerloom.jobs.refresh import fill_tables
from tickerloom.session import run_concurrently, create_literal_df
from tickerloom.warehouse import specs
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import TableSpec

MIRRORED_TABLES = tuple(spec for spec in specs.REFRESHED_TABLES if spec.mirrored)

_RESTORE_REPORT_SCHEMA = "table_name string, rows_restored bigint, error string"
_DRIFT_CONDITIONS = {
    "equal_rows": "stored = mirrored",
    "differing_rows": "stored != mirrored",
    "only_in_table": "mirrored IS NULL",
    "only_in_mirror": "stored IS NULL",
}


def restore_lost_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rebuild each missing table using only its CSV mirror, including updates and deletes.

    Tables with existing batches are skipped, even if they were intentionally emptied. Tables with
    an empty mirror are only created. A corrupt mirror fails only the restore of its own table.

    Returns the row count and any error for each table that had records to restore.
    """
    warehouse = _open_existing_warehouse(spark, warehouse_dir)
    steps = {}
    for spec in MIRRORED_TABLES:
        table = warehouse.table(spec)
        mirror = warehouse.mirror(spec)
        if not mirror.folder.names():
            table.create()
        elif not table.batches():
            steps[spec] = mirror.restore_table
    results = fill_tables(warehouse, steps, {})
    return create_literal_df(
        spark, [results[spec] for spec in steps], _RESTORE_REPORT_SCHEMA
    )


def verify_mirrors(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Reconcile each mirrored table with the rows a restore would produce; count keys by outcome.

    This job is read-only. ``pending_batches`` counts the batches the next refresh will mirror.
    """
    warehouse = _open_existing_warehouse(spark, warehouse_dir)
    steps = [
        partial(_measure_mirror_drift, warehouse, spec)
        for spec in warehouse.existing(MIRRORED_TABLES)
    ]
    counts_schema = ", ".join(
        f"{name} bigint" for name in ("pending_batches", *_DRIFT_CONDITIONS)
    )
    return create_literal_df(
        spark, run_concurrently(spark, steps), f"table_name string, {counts_schema}"
    )


def _open_existing_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Open the warehouse, raising if it is missing so a mistyped path is not reported healthy."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.root.exists():
        raise FileNotFoundError(f"there is no warehouse at {warehouse_dir}")
    return warehouse


def _measure_mirror_drift(warehouse: Warehouse, spec: TableSpec) -> tuple:
    mirror = warehouse.mirror(spec)
    stored_df = _pack_value_columns(warehouse.read(spec), spec.key, "stored")
    joined_df = stored_df.join(
        _pack_value_columns(mirror.current_rows(), spec.key, "mirrored"),
        list(spec.key),
        "full",
    )
    counts = joined_df.select(
        *[count_if(expr(condition)) for condition in _DRIFT_CONDITIONS.values()]
    ).first()
    return spec.name, len(mirror.pending()), *counts


def _pack_value_columns(
    df: DataFrame, key_columns: tuple[str, ...], struct_name: str
) -> DataFrame:
    """Pack non-key columns into a struct, converting empty strings to null to match the mirror."""
    value_columns = [
        (nullif(column, lit("")) if dtype == "string" else col(column)).alias(column)
        for column, dtype in df.dtypes
        if column not in key_columns
    ]
    return df.select(*key_columns, struct(*value_columns).alias(struct_name))
