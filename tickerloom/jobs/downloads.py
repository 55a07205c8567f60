"""Incrementally ingest downloads into the landing folder, loading each file version exactly once.

New files are detected by comparison with the lineage table. All tables of a batch are written to
one temporary folder and staged with a single rename. They are then moved into place, the lineage
table last, so a run that finds a staged batch after an interruption only has to finish the moves.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, when, zeroifnull
from pyspark.sql.types import StructType

from tickerloom.folders import Folder
from tickerloom.operators.ranking import with_position
from tickerloom.session import (
    checkpointed,
    clone_session,
    run_concurrently,
    create_literal_df,
)
from tickerloom.sources.bar_files import parse_lines
from tickerloom.sources.downloads import (
    MAX_FILE_BYTES,
    TICKER_FEEDS,
    FILE_VERSION_COLUMNS,
    list_downloads,
    read_downloads,
    scan_downloads,
    read_snapshot_tables,
)
from tickerloom.sources.landing import SCHEMAS, LandingReader, get_column_names
from tickerloom.warehouse.journal import (
    fetch_days,
    last_batch,
    next_batch,
    write_by_fetch_day,
)
from tickerloom.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# A record's ID is ``file_no * LINES_PER_FILE + line_no``. IDs are unique because no file within
# the size limit can have this many lines.
LINES_PER_FILE = MAX_FILE_BYTES + 1

_LINEAGE_SCHEMA = (
    "file_no bigint, file_id bigint, path string, modified_at timestamp_ntz, length bigint, "
    "deliveries bigint"
)
_SUFFIX = ".parquet"

# With the default open cost of 4 MB per file, Spark would create one task, and later one output
# file, for every 32 downloads of a few kilobytes each.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "16KB"}


def land_downloads(spark: SparkSession, data_dir: str, landing_dir: str) -> DataFrame:
    """Ingest new CSV and JSON downloads into a landing folder and report row counts per table.

    Macro series, lookups and the watchlist are fully reloaded on every run.
    """
    landing = Warehouse(spark, landing_dir)
    entry_names = Folder(spark, data_dir).names()

    def overwrite_table(name: str, df: DataFrame) -> None:
        with landing.overwriting(name + _SUFFIX) as temp_folder:
            df.write.parquet(temp_folder.path)

    def count_rows(name: str) -> tuple[str, int]:
        df = spark.read.schema(StructType()).parquet(f"{landing_dir}/{name}")
        return name.removesuffix(_SUFFIX), df.count()

    feeds = [feed for feed in TICKER_FEEDS if feed in entry_names]
    steps = [partial(land_feed, landing, data_dir, feed) for feed in feeds]
    steps += [
        partial(overwrite_table, *table)
        for table in read_snapshot_tables(spark, data_dir)
    ]
    run_concurrently(spark, steps)
    count_steps = [
        partial(count_rows, name)
        for name in landing.root.names()
        if name.endswith(_SUFFIX)
    ]
    return create_literal_df(
        spark,
        run_concurrently(spark, count_steps),
        "table_name string, row_count bigint",
    )


def land_feed(landing: Warehouse, data_dir: str, feed: str) -> None:
    """Ingest a feed's files that are new or have been modified since they were last ingested.

    Alongside the feed table, ``<feed>_origins`` tracks file lineage, ``quarantined_<feed>`` holds
    lines that could not be parsed as bars, and ``passed_over_<feed>`` records why a file currently
    in the folder produced no rows. Unreadable files are retried on the next run.
    """
    landing = Warehouse(
        clone_session(landing.spark, _SMALL_FILES_CONF), landing.root.path
    )
    download_folder = Folder(landing.spark, f"{data_dir}/{feed}")
    reader = LandingReader(landing.spark, landing.root.path)
    _commit_staged_batch(landing, feed)
    files = scan_downloads(download_folder)
    file_listing = checkpointed(
        list_downloads(download_folder, files, TICKER_FEEDS[feed])
    )
    ingested_files = read_file_lineage(reader, feed)
    new_files = file_listing.filter("problem IS NULL").join(
        ingested_files, FILE_VERSION_COLUMNS, "left_anti"
    )
    (max_file_no,) = ingested_files.select(zeroifnull(F.max("file_no"))).first()
    numbered_files = with_position(new_files, ["file_id", "path"]).withColumn(
        "file_no", col("position") + max_file_no
    )
    if not numbered_files.isEmpty():
        _stage_batch(landing, feed, checkpointed(read_downloads(files, numbered_files)))
        _commit_staged_batch(landing, feed)
    _report_skipped_files(
        landing,
        feed,
        file_listing.join(
            read_file_lineage(reader, feed), FILE_VERSION_COLUMNS, "left"
        ),
    )


def read_file_lineage(landing: LandingReader, feed: str) -> DataFrame:
    """Return every ingested file version of a feed, with its record count in ``deliveries``."""
    if not landing.has(f"{feed}_origins"):
        return create_literal_df(landing.spark, [], _LINEAGE_SCHEMA)
    lineage_df = landing.spark.read.schema(_LINEAGE_SCHEMA).parquet(
        landing.path(f"{feed}_origins")
    )
    return lineage_df.drop("batch")


def read_feed_with_lineage(landing: LandingReader, feed: str) -> DataFrame:
    """Read a feed with the source ``path``, ``file_id`` and ``line_no`` of each record."""
    line_no = (
        (col(get_column_names(feed)[0]) % LINES_PER_FILE).cast("int").alias("line_no")
    )
    lineage_df = read_file_lineage(landing, feed).select("file_no", "file_id", "path")
    records = landing.read(feed).select("*", _file_no(feed), line_no)
    return records.join(lineage_df, "file_no").drop("file_no")


def _file_no(feed: str) -> Column:
    return expr(f"{get_column_names(feed)[0]} DIV {LINES_PER_FILE}").alias("file_no")


def _get_staging_folder(landing: Warehouse, feed: str) -> Folder:
    batch_id = last_batch(landing.root / f"{feed}_origins{_SUFFIX}") + 1
    return landing.root / f"_parcels/{feed}/{batch_id}"


def _stage_batch(landing: Warehouse, feed: str, files: DataFrame) -> None:
    """Write all tables for a batch of files, then stage them as the feed's next batch."""
    spark, (_, last_fetch_day) = landing.spark, fetch_days(files)
    if last_fetch_day is None:
        return
    records, aux_tables = _build_feed_tables(feed, files)
    with landing.staging.draft() as temp_folder:
        steps = [
            partial(df.write.parquet, (temp_folder / name).path)
            for name, df in aux_tables.items()
        ]
        steps.append(
            partial(
                write_by_fetch_day, records, last_fetch_day, (temp_folder / feed).path
            )
        )
        run_concurrently(spark, steps)
        written_df = spark.read.schema(SCHEMAS[feed]).parquet((temp_folder / feed).path)
        counts = written_df.groupBy(_file_no(feed)).agg(
            F.count("*").alias("deliveries")
        )
        lineage_df = files.select("file_no", "file_id", *FILE_VERSION_COLUMNS).join(
            counts, "file_no", "left"
        )
        lineage_df.fillna(0, "deliveries").write.parquet(
            (temp_folder / f"{feed}_origins").path
        )
        temp_folder.move_to(_get_staging_folder(landing, feed))


def _commit_staged_batch(landing: Warehouse, feed: str) -> None:
    staging_folder = _get_staging_folder(landing, feed)
    for name in sorted(
        staging_folder.names(), key=lambda name: name == f"{feed}_origins"
    ):
        (staging_folder / name).move_to(next_batch(landing.root / (name + _SUFFIX)))


def _build_feed_tables(
    feed: str, files: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the feed records in ``files`` and the rows to append to each auxiliary table."""

    def build_records(df: DataFrame, line_no: Column | int) -> DataFrame:
        id_col, *data_cols = get_column_names(feed)
        return df.select(
            (col("file_no") * LINES_PER_FILE + line_no).alias(id_col), *data_cols
        )

    if feed == "company_profiles":
        return build_records(files.withColumnRenamed("content", "info"), 1), {}
    lines = parse_lines(files)
    invalid_lines = lines.filter("status != 'ok'").select(
        "path", "file_id", "line_no", "status", "raw_text"
    )
    aux_tables = {f"quarantined_{feed}": invalid_lines}
    if feed == "price_bars":
        aux_tables["bar_files"] = files.withColumn("file_id", col("file_no"))[
            get_column_names("bar_files")
        ]
    return build_records(lines.filter("status = 'ok'"), col("line_no")), aux_tables


def _report_skipped_files(landing: Warehouse, feed: str, files: DataFrame) -> None:
    fallback_reason = when(isnull("deliveries"), "unreadable").when(
        col("deliveries") == 0, "no_rows"
    )
    skipped_files = files.select(
        "path", coalesce("problem", fallback_reason).alias("reason")
    ).dropna()
    with landing.overwriting(f"passed_over_{feed}{_SUFFIX}") as temp_folder:
        skipped_files.write.parquet(temp_folder.path)
        if (
            count := landing.spark.read.schema(skipped_files.schema)
            .parquet(temp_folder.path)
            .count()
        ):
            log.warning(
                "%s: %d files passed over; see passed_over_%s", feed, count, feed
            )
