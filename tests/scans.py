"""Count the Parquet rows a block of code actually reads, using Spark's event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class ScanMetrics(Counter):
    """Rows read per scan location, plus total tasks and shuffle records written."""

    tasks = 0
    shuffled = 0

    def of(self, folder: str) -> int:
        """Return the total rows read by scans whose location contains ``/<folder>``."""
        return sum(
            row_count
            for location, row_count in self.items()
            if f"/{folder}" in location
        )


@contextmanager
def counted_scans(spark: SparkSession, log_dir: Path) -> Iterator[ScanMetrics]:
    """Log the block's Spark events to a new directory and populate the yielded metrics on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    metrics = ScanMetrics()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    locations, row_counts = {}, Counter()
    for event in map(json.loads, (log_dir / "events").read_bytes().splitlines()):
        locations.update(_iter_row_metrics(event.get("sparkPlanInfo", {})))
        task_info = (
            event["Task Info"] if event["Event"] == "SparkListenerTaskEnd" else {}
        )
        if task_info and "Task Metrics" in event:
            metrics.tasks += 1
            shuffle_metrics = event["Task Metrics"]["Shuffle Write Metrics"]
            metrics.shuffled += shuffle_metrics["Shuffle Records Written"]
        for accumulator in task_info.get("Accumulables", ()):
            if accumulator.get("Name") == "number of output rows":
                row_counts[accumulator["ID"]] += int(accumulator["Update"])
    for accumulator, location in locations.items():
        metrics[location] += row_counts[accumulator]


def _iter_row_metrics(node: dict) -> Iterator[tuple[int, str]]:
    if node.get("nodeName", "").startswith("Scan parquet"):
        for metric in node["metrics"]:
            yield metric["accumulatorId"], node["metadata"]["Location"]
    for child in node.get("children", ()):
        yield from _iter_row_metrics(child)
