"""Large exports and loads preserve rows and sort order while limiting shuffle and output size."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_sql
from tickerloom.definitions import definition
from tickerloom.jobs.loader import Loader
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.warehouse import specs
from tickerloom.warehouse.store import Warehouse


@pytest.fixture
def large(spark, tmp_path) -> Warehouse:
    """Return a warehouse whose session uses the large-input code paths on small test data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.tickerloom.csv.plainRows", "100")
    return Warehouse(session, str(tmp_path / "warehouse"))


def read_compressed_parts(warehouse: Warehouse, folder: str, **options) -> pd.DataFrame:
    """Read a folder's CSV part files in filename order, asserting that all are gzipped."""
    parts = sorted(Path(warehouse.root.path, folder).rglob("part-*"))
    assert parts and all(part.name.endswith(".csv.gz") for part in parts)
    return pd.concat(
        pd.read_csv(part, dtype=str, na_filter=False, **options) for part in parts
    )


def assert_exported_in_order(
    warehouse: Warehouse, name: str, df, data_dir: str
) -> None:
    expected = run_sql(data_dir, definition(name))
    exported = read_compressed_parts(warehouse, f"exports/{name}")
    assert (list(exported.columns), len(exported)) == (df.columns, len(expected))
    assert exported.set_index(["ticker", "date"]).index.is_monotonic_increasing
    assert_same_rows(df, expected)


def test_large_batch_and_mirror_are_compressed(large, small_dir):
    loader = Loader(MarketPlanBuilder.at(large.spark, small_dir), large)
    rows_added = loader.targets(loader.market.prices())
    assert (
        len(
            read_compressed_parts(
                large, "mirrors/targets", names=large.read(specs.TARGETS).columns
            )
        )
        == rows_added
    )
    assert_same_rows(
        large.mirror(specs.TARGETS).current_rows(), loader.market.targets()
    )
    footers = map(
        pq.read_metadata, Path(large.root.path, "tables/targets").rglob("*.parquet")
    )
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
