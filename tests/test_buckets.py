"""Test that bucketing preserves rows and avoids shuffling historical data in joins."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql.functions import col

from tests.frames import closes, collect_sorted_rows
from tickerloom.warehouse.buckets import BUCKET_BYTES, MAX_BUCKETS, choose_bucket_count
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import TableSpec

COLUMNS = "ticker string, date date, close double"
KEY = ("ticker", "date")


def make_synthetic_rows(warehouse: Warehouse, spec: TableSpec, series: dict):
    """Create the table and return rows with all non-key columns set from the ticker's series."""
    table = warehouse.table(spec)
    table.create()
    value_columns = [
        col("close").cast(field.dataType).alias(field.name)
        for field in table.schema()[2:]
    ]
    return closes(warehouse.spark, **series).select(*KEY, *value_columns)


def get_shuffled_batch_kinds(df) -> set[str]:
    """Return the batch kinds scanned below a shuffle exchange in the physical plan."""

    def iter_shuffled_paths(node, is_shuffled: bool) -> Iterator[str]:
        if is_shuffled and node.nodeName().startswith("Scan parquet"):
            yield node.relation().location().rootPaths().mkString(" ")
        for i in range(node.children().size()):
            child = node.children().apply(i)
            yield from iter_shuffled_paths(
                child, is_shuffled or node.nodeName() == "Exchange"
            )

    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    return set(
        re.findall(r"/\d{8}-([a-z]+)", " ".join(iter_shuffled_paths(plan, False)))
    )


def test_bucket_count_scales_with_table_size_and_cores():
    assert [choose_bucket_count(0, cores) for cores in (1, 6, 8)] == [1, 8, 8]
    assert choose_bucket_count(64 * BUCKET_BYTES + 1, 8) == 128
    assert choose_bucket_count(10**15, 8) == MAX_BUCKETS
