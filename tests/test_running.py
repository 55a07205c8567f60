"""Tests for the CLI, run dates and Spark session helpers."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest

from tests.frames import collect_sorted_rows
from tickerloom.cli import build_parser, run
from tickerloom.periods import Period, RunDates
from tickerloom.session import get_shared_dir, run_concurrently


class StubSparkContext:
    """A SparkContext stub that starts without a checkpoint directory."""

    def __init__(self, master: str) -> None:
        self.master, self.folder = master, None

    def getCheckpointDir(self) -> str | None:
        return self.folder

    def setCheckpointDir(self, checkpoint_dir: str) -> None:
        self.folder = checkpoint_dir


def test_refresh_exits_with_error_when_tables_fail(spark, tmp_path, capsys):
    args = build_parser().parse_args(["run_refresh", "--data", str(tmp_path)])
    assert run(spark, args) == 1
    assert "PATH_NOT_FOUND" in capsys.readouterr().out


def test_job_rejects_unsupported_options():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["monthly_bars", "--data", "x", "--warehouse", "y"])


def test_trailing_period_handles_leap_day():
    assert Period.trailing(date(2024, 2, 29), 3).first == date(2021, 2, 28)


def test_run_dates_reject_empty_period():
    with pytest.raises(ValueError, match="must come before"):
        RunDates(start=date(2024, 1, 1), end=date(2024, 1, 1))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=StubSparkContext(master), conf={}))
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    session = SimpleNamespace(sparkContext=StubSparkContext(master), conf=conf)
    assert get_shared_dir(session) == "hdfs:///shared"


def test_concurrent_steps_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    try:
        steps = [lambda: context.getLocalProperty("owner"), spark.range(3).count]
        assert run_concurrently(spark, steps) == ["nightly", 3]
    finally:
        context.setLocalProperty("owner", None)
