"""Lost tables are restored to their latest state from mirrors alone. All test data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import isnull

from tests.frames import DAYS, collect_sorted_rows
from tests.markets import EDGE_CASE_TICKERS
from tickerloom.folders import Folder
from tickerloom.jobs.recovery import restore_lost_tables, verify_mirrors
from tickerloom.session import create_literal_df
from tickerloom.warehouse import specs
from tickerloom.warehouse.store import Warehouse

CSV_EDGE_CASE_TICKERS = sorted({*EDGE_CASE_TICKERS, "", " a\r\n", 'q"\\,'})


def labels(spark, returns: dict[str, float | None]):
    rows = [(ticker, DAYS[0], value, value, 1, 1) for ticker, value in returns.items()]
    return create_literal_df(spark, rows, specs.TARGETS.schema)


def change(warehouse: Warehouse, returns: dict[str, float | None]) -> None:
    """Upsert labels for the given tickers, deleting those with a null return."""
    updates_df = labels(warehouse.spark, returns)
    warehouse.table(specs.TARGETS).upsert(
        updates_df, deleted=isnull("future_return_5d")
    )


def simulate_table_loss(warehouse: Warehouse, *table_specs) -> None:
    for spec in table_specs:
        warehouse.table(spec).folder.move_to(warehouse.root / f"lost/{spec.name}")


def test_restore_excludes_deleted_rows_unless_reinserted(spark, warehouse):
    tickers = ["kept", "corrected", "returned", *CSV_EDGE_CASE_TICKERS]
    warehouse.append(specs.TARGETS, labels(spark, dict.fromkeys(tickers, 1.0)))
    change(
        warehouse,
        dict.fromkeys(["returned", "never", *CSV_EDGE_CASE_TICKERS])
        | {"corrected": 2.0},
    )
    warehouse.table(specs.TARGETS).compact()
    warehouse.append(specs.TARGETS, labels(spark, {"returned": 3.0}))
    assert warehouse.mirror(specs.TARGETS).read().count() == len(tickers) + 2
    simulate_table_loss(warehouse, specs.TARGETS)

    assert collect_sorted_rows(restore_lost_tables(spark, warehouse.root.path)) == [
        ("targets", 3, None)
    ]
    expected = labels(spark, {"kept": 1.0, "corrected": 2.0, "returned": 3.0})
    assert collect_sorted_rows(warehouse.read(specs.TARGETS)) == collect_sorted_rows(
        expected
    )
    assert restore_lost_tables(spark, warehouse.root.path).isEmpty()


def test_interrupted_mirror_update_reports_drift_until_retried(
    spark, warehouse, monkeypatch
):
    def fail_move(source: Folder, target: Folder) -> None:
        raise ConnectionError("staged outage")

    warehouse.append(specs.TARGETS, labels(spark, dict.fromkeys("ABCDEFGHI", 1.0)))
    change(warehouse, dict.fromkeys("ABC", 2.0) | dict.fromkeys("DE") | {"Z": 2.0})
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move_to", fail_move)
        warehouse.update_mirror(specs.TARGETS)
    assert collect_sorted_rows(verify_mirrors(spark, warehouse.root.path)) == [
        ("targets", 1, 4, 3, 1, 2)
    ]
    warehouse.update_mirror(specs.TARGETS)
    assert collect_sorted_rows(verify_mirrors(spark, warehouse.root.path)) == [
        ("targets", 0, 8, 0, 0, 0)
    ]


def test_nulls_empty_strings_and_empty_tables_report_no_drift(spark, warehouse):
    warehouse.root.make()
    assert verify_mirrors(spark, warehouse.root.path).isEmpty()
    warehouse.table(specs.MACRO).create()
    warehouse.append(
        specs.ASSETS,
        create_literal_df(spark, [("A", ""), ("", None)], specs.ASSETS.schema),
    )
    report = collect_sorted_rows(verify_mirrors(spark, warehouse.root.path))
    assert report == [("assets", 0, 2, 0, 0, 0), ("macro", 0, 0, 0, 0, 0)]


def test_restore_isolates_corrupt_mirror_and_leaves_truncated_table_empty(
    spark, warehouse
):
    warehouse.append(specs.TARGETS, labels(spark, {"A": 1.0}))
    warehouse.append(
        specs.MACRO, create_literal_df(spark, [(DAYS[0], 1, 2, 3)], specs.MACRO.schema)
    )
    warehouse.append(
        specs.ASSETS, create_literal_df(spark, [("A",)], specs.ASSETS.schema)
    )
    warehouse.table(specs.ASSETS).truncate()
    simulate_table_loss(warehouse, specs.TARGETS, specs.MACRO)
    # Deliberately write a corrupt record to the macro mirror.
    Path(warehouse.root.path, "mirrors/macro/00000001-append/torn.csv").write_text(
        "2021-0,x\n"
    )

    macro, targets = collect_sorted_rows(
        restore_lost_tables(spark, warehouse.root.path)
    )
    assert targets == ("targets", 1, None)
    assert macro[:2] == ("macro", 0) and macro[2]
    assert warehouse.table(specs.MACRO).batches() == []
    assert warehouse.read(specs.ASSETS).isEmpty()


def test_restore_recreates_lost_empty_table(spark, warehouse):
    warehouse.table(specs.TARGETS).create()
    simulate_table_loss(warehouse, specs.TARGETS)
    assert restore_lost_tables(spark, warehouse.root.path).isEmpty()
    assert warehouse.read(specs.TARGETS).dtypes == labels(spark, {}).dtypes


@pytest.mark.parametrize("job", [restore_lost_tables, verify_mirrors])
def test_missing_warehouse_raises_file_not_found(spark, warehouse, job):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        job(spark, warehouse.root.path)
    assert not warehouse.root.exists()
