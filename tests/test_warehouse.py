"""Tests for warehouse key constraints, atomic batch writes, CSV mirrors and exports."""

from __future__ import annotations

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.frames import collect_sorted_rows
from tickerloom.session import create_literal_df
from tickerloom.warehouse import table as table_module
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import KeyViolation, SchemaMismatch, TableSpec

NOTES = TableSpec("notes", "ticker string, note string", ("ticker",), mirrored=True)


@pytest.fixture(scope="module")
def notes(spark):
    return lambda *rows: create_literal_df(spark, rows, NOTES.schema)


def read_csv_records(directory: str) -> list[list[list[str]]]:
    """Read the records of each part file under a directory, in path order, using ``csv.reader``."""
    files = []
    for path in sorted(Path(directory).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            files.append(list(csv.reader(file)))
    return files


def test_create_produces_empty_table_with_schema(warehouse):
    table = warehouse.table(NOTES)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create()
    assert table.read().dtypes == [("ticker", "string"), ("note", "string")]
    assert table.read().isEmpty()


def test_append_skips_existing_keys_and_empty_batches(warehouse, notes):
    assert warehouse.append(NOTES, notes(("A", "first"))) == 1
    assert warehouse.append(NOTES, notes(("A", "second"), ("B", "new"))) == 1
    assert warehouse.append(NOTES, notes(("B", "again"))) == 0
    assert collect_sorted_rows(warehouse.read(NOTES)) == [("A", "first"), ("B", "new")]
    mirror_files = read_csv_records(warehouse.mirror(NOTES).folder.path)
    assert sum(mirror_files, []) == [["A", "first"], ["B", "new"]]
    assert len(warehouse.table(NOTES).batches()) == 2
    assert warehouse.staging.names() == []


@pytest.mark.parametrize("write", ["append", "upsert", "replace"])
@pytest.mark.parametrize("offender", [None, "B"])
def test_null_or_duplicate_key_rejects_entire_batch(warehouse, notes, write, offender):
    table = warehouse.table(NOTES)
    table.append(notes(("A", "kept")))
    with pytest.raises(KeyViolation, match=f"notes: .{offender or 'null'}"):
        getattr(table, write)(notes(("B", "fine"), (offender, "not fine")))
    assert collect_sorted_rows(table.read()) == [("A", "kept")]


def test_failed_write_leaves_table_unchanged(spark, warehouse, notes):
    table = warehouse.table(NOTES)
    table.append(notes(("A", "kept")))
    failing_df = spark.range(100).selectExpr(
        "string(id) AS ticker", "string(1 / (id - 77)) AS note"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(failing_df)
    assert collect_sorted_rows(table.read()) == [("A", "kept")]


def test_rejects_mismatched_columns_or_types(spark, warehouse, notes):
    warehouse.append(NOTES, notes(("A", "kept")))
    with pytest.raises(SchemaMismatch):
        warehouse.append(NOTES, notes(("B", "")).withColumn("note", lit(1)))
    with pytest.raises(SchemaMismatch):
        warehouse.append(NOTES, notes(("B", "")).drop("note"))
    with pytest.raises(SchemaMismatch):
        warehouse.table(TableSpec("notes", "ticker string")).create()
    assert collect_sorted_rows(warehouse.read(NOTES)) == [("A", "kept")]


def test_keyless_table_infers_schema_from_first_nonempty_batch(warehouse, notes):
    table = warehouse.table(TableSpec("log"))
    table.append(notes())
    assert not table.exists()
    table.append(notes(("A", "x")))
    table.append(notes(("A", "x"), (None, None)))
    assert collect_sorted_rows(table.read()) == [(None, None), ("A", "x"), ("A", "x")]


def test_upserts_deletes_and_compaction(warehouse, notes, monkeypatch):
    monkeypatch.setattr(table_module, "FEW_BATCHES", 3)
    table = warehouse.table(NOTES)
    is_blank = col("note") == ""
    table.append(notes(("A", "1"), ("B", "1"), ("C", "1")))
    initial_df = table.read()
    table.upsert(
        notes(("A", None), ("B", ""), ("D", "2"), ("never", "")), deleted=is_blank
    )
    assert collect_sorted_rows(table.read()) == [("A", None), ("C", "1"), ("D", "2")]
    assert table.append(notes(("A", "3"), ("B", "3"))) == 1
    table.upsert(notes(("D", "")), deleted=is_blank)
    table.upsert(notes(("C", "5")))
    assert collect_sorted_rows(table.read()) == [("A", None), ("B", "3"), ("C", "5")]
    assert [name.split("-")[1] for name in table.batches()] == ["snapshot", "changes"]
    table.truncate()
    assert table.read().isEmpty()
    assert collect_sorted_rows(initial_df) == [("A", "1"), ("B", "1"), ("C", "1")]


@pytest.mark.parametrize(("keep_earliest", "winners"), [(False, "79"), (True, "13")])
def test_precedence_overrides_write_order(warehouse, notes, keep_earliest, winners):
    table = warehouse.table(
        replace(NOTES, precedence=("note",), keep_earliest=keep_earliest)
    )
    table.upsert(notes(("A", "7"), ("B", "3"), ("C", "5")))
    table.compact()
    table.upsert(notes(("A", "1"), ("B", "9")))
    table.upsert(notes(("A", "4"), ("B", "4")))
    assert collect_sorted_rows(table.read()) == [
        ("A", winners[0]),
        ("B", winners[1]),
        ("C", "5"),
    ]
    assert collect_sorted_rows(table.read(lambda df: df.filter("ticker = 'B'"))) == [
        ("B", winners[1])
    ]


def test_restore_keeps_latest_record_per_key(warehouse, notes):
    table = warehouse.table(NOTES)
    for batch_df in (notes(("A", "old"), ("B", "only")), notes(("A", "new"))):
        warehouse.append(NOTES, batch_df)
        table.truncate()
    assert warehouse.mirror(NOTES).restore_table() == 2
    assert collect_sorted_rows(table.read()) == [("A", "new"), ("B", "only")]


EDGE_CASE_TEXT = st.text(" \t\r\n,;\"'\\#0aé😀", max_size=6)


@given(
    st.dictionaries(
        EDGE_CASE_TEXT, st.none() | EDGE_CASE_TEXT, min_size=40, max_size=80
    )
)
def test_mirror_round_trips_special_characters(spark, notes, notes_by_ticker):
    warehouse = Warehouse(spark)
    warehouse.append(NOTES, notes(*notes_by_ticker.items()))
    expected = {ticker: note or None for ticker, note in notes_by_ticker.items()}
    assert dict(warehouse.mirror(NOTES).read().collect()) == expected


def test_export_overwrites_previous_export_and_preserves_row_order(spark, warehouse):
    warehouse.export_csv("numbers", spark.range(-5, 0))
    sorted_df = spark.range(300).repartitionByRange(3, "id").sortWithinPartitions("id")
    export = warehouse.export_csv("numbers", sorted_df)
    files = read_csv_records(export.path)
    assert collect_sorted_rows(export.rows) == collect_sorted_rows(sorted_df)
    assert [records[0] for records in files] == [["id"]] * 3
    assert [int(value) for records in files for (value,) in records[1:]] == list(
        range(300)
    )
    assert (warehouse.root / "archive/exports/numbers").names() == ["00000001"]


def test_sql_resolves_warehouse_tables_by_name(warehouse, notes):
    warehouse.append(NOTES, notes(("A", "x"), ("B", "x")))
    assert collect_sorted_rows(
        warehouse.sql("SELECT note, count(*) FROM notes GROUP BY 1", NOTES)
    ) == [("x", 2)]


def test_sql_binds_parameters_and_preserves_existing_temp_views(spark):
    session = spark.newSession()
    warehouse = Warehouse(session)
    warehouse.append(
        NOTES,
        create_literal_df(session, [("A", "x' OR '{1}"), ("B", "y")], NOTES.schema),
    )
    for name in ("notes", "own"):
        session.range(2).createTempView(name)
    query = """WITH picked AS (SELECT ticker FROM notes WHERE note = :note) -- no ; here
        SELECT ticker, id FROM picked, own ORDER BY id DESC;"""
    result_df = warehouse.sql(query, NOTES, args={"note": "x' OR '{1}"})
    assert result_df.collect() == [("A", 1), ("A", 0)]
    assert collect_sorted_rows(session.table("notes")) == [(0,), (1,)]
    assert session.sql("SHOW VIEWS").count() == 2


def test_export_splits_large_partition_into_ordered_files(spark, warehouse):
    export = warehouse.export_csv("numbers", spark.range(600_000, numPartitions=1))
    files = read_csv_records(export.path)
    assert len(files) > 2 and all(records[0] == ["id"] for records in files)
    assert [int(number) for records in files for (number,) in records[1:]] == list(
        range(600_000)
    )
