"""SparkSession setup and helpers for checkpointing, concurrency and serialization."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Tuning only: job results do not depend on any of these settings.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "64MB",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "33554432",
    "spark.sql.execution.arrow.maxBytesPerBatch": "3MB",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default config; ``spark-submit`` sets the default master."""
    builder = SparkSession.builder.appName("tickerloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    ).getOrCreate()


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Clone a session with config overrides, leaving the original unchanged."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **conf_overrides}.items():
        if session.conf.isModifiable(name) or name.startswith("spark.tickerloom."):
            session.conf.set(name, value)
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tickerloom-"))
    return sc.getCheckpointDir()


def make_unique_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, so Spark knows its size and starts no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs use cores large ones leave idle.

    Results are returned in the order of ``actions``, which inherit the caller's job group and tags.
    """
    wrapped = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(wrapped), 1)) as pool:
        return [
            future.result() for future in [pool.submit(action) for action in wrapped]
        ]


def memoize(func: Callable[..., Result]) -> Callable[..., Result]:
    """Wrap ``func`` in a thread-safe cache so it runs once per distinct set of arguments."""
    lock, cached_func = Lock(), cache(func)

    def wrapper(*args: object) -> Result:
        with lock:
            return cached_func(*args)

    return wrapper


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
