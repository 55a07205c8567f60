"""Jobs that parse text files into typed rows and quarantine malformed records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerloom.functions.text import parse_date, parse_decimal
from tickerloom.plans.macro import undated_lines
from tickerloom.plans.proxies import resolve_lookup, union_proxy_kinds
from tickerloom.session import run_concurrently
from tickerloom.sources.bar_files import parse_lines
from tickerloom.sources.landing import BAR_SCHEMA, BAR_VALUES, LandingReader
from tickerloom.sources.lookup_files import read_lookup_lines
from tickerloom.sources.macro_files import RECORD_SCHEMA, read_series_records
from tickerloom.warehouse import specs
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import TableSpec

FILE_BARS = TableSpec(
    "file_bars", f"file_id bigint, line_no int, {BAR_SCHEMA}", ("file_id", "line_no")
)
QUARANTINED_FILE_LINES = TableSpec(
    "quarantined_file_lines",
    "file_id bigint, line_no int, ticker string, status string, raw_text string",
    ("file_id", "line_no"),
)
QUARANTINED_SERIES_RECORDS = TableSpec(
    "quarantined_series_records", f"series_id string, {RECORD_SCHEMA}"
)


def parse_bar_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV downloads, store valid lines as typed bars and quarantine invalid ones.

    Returns all lines from both tables with their status.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lines = parse_lines(LandingReader(spark, data_dir).read("bar_files"))
    is_valid = col("status") == "ok"
    run_concurrently(
        spark,
        [
            partial(warehouse.append, FILE_BARS, lines.filter(is_valid)),
            partial(
                warehouse.quarantine, QUARANTINED_FILE_LINES, lines.filter(~is_valid)
            ),
        ],
    )
    valid_df = warehouse.read(FILE_BARS).withColumn("status", lit("ok"))
    all_lines = valid_df.unionByName(
        warehouse.read(QUARANTINED_FILE_LINES), allowMissingColumns=True
    )
    return all_lines.select(
        "file_id", "line_no", "ticker", "status", "date", *BAR_VALUES
    )


def read_macro_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read a directory of economic series files, parsing dates strictly and numbers leniently.

    Revisions and duplicates are retained. Records without a valid date are excluded and written
    to the quarantine table, overwriting those from the previous run.
    """
    records = read_series_records(spark, data_dir).drop("fetched_at")
    Warehouse(spark, warehouse_dir).quarantine(
        QUARANTINED_SERIES_RECORDS, undated_lines(records)
    )
    parsed_df = records.withColumns(
        {"date": parse_date("date"), "value": parse_decimal("value")}
    )
    return parsed_df.filter(col("date").isNotNull())


def read_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three lookup CSV files into a single mapping from names to proxy symbols."""
    return union_proxy_kinds(
        lambda kind: resolve_lookup(
            read_lookup_lines(spark, f"{data_dir}/{kind.lookup}.csv")
        )
    )


def restore_assets(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rebuild the assets table using only its CSV mirror, keeping the latest record per ticker."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.mirror(specs.ASSETS).restore_table()
    return warehouse.read(specs.ASSETS)
