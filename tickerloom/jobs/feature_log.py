"""Append-only logs of proxy indicators that retain the output of every run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.loader import Loader
from tickerloom.plans.proxies import PROXY_KINDS, ProxyKind, union_proxy_kinds
from tickerloom.session import create_literal_df
from tickerloom.warehouse import specs
from tickerloom.warehouse.table import TableSpec

DEFAULT_RUN_DATES = (date(2023, 12, 1), date(2024, 2, 1))

# Separate from the refresh job's keyed tables, where duplicate rows would violate key uniqueness.
FEATURE_LOGS = {
    kind: TableSpec(f"{spec.name}_log", mirrored=True)
    for kind, spec in specs.PROXY_FEATURES.items()
}


def log_proxy_features(
    loader: Loader, kind: ProxyKind, run_dates: Sequence[date]
) -> int:
    """Append each run date's indicators to the log for ``kind``; return the appended row count."""
    appended_count = 0
    for run_date in run_dates:
        market = replace(
            loader.market, dates=replace(loader.market.dates, run_date=run_date)
        )
        indicators_df = replace(loader, market=market).proxy_indicators(kind)
        appended_count += loader.warehouse.append(FEATURE_LOGS[kind], indicators_df)
    return appended_count


def append_unkeyed_features(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_dates: Sequence[date] = DEFAULT_RUN_DATES,
) -> DataFrame:
    """Append the proxy indicators for several run dates to unkeyed tables, one per proxy kind.

    Each table's schema is set by its first write. Dates covered by two runs are not deduplicated.
    """
    loader = Loader.at(spark, data_dir, warehouse_dir)
    loader.assets()
    loader.run(
        *[partial(log_proxy_features, loader, kind, run_dates) for kind in PROXY_KINDS]
    )

    def read_feature_log(kind: ProxyKind) -> DataFrame:
        table = loader.warehouse.table(FEATURE_LOGS[kind])
        return (
            table.read()
            if table.exists()
            else create_literal_df(spark, [], specs.FEATURES.schema)
        )

    return union_proxy_kinds(read_feature_log)
