"""Command-line interface: ``python -m tickerloom <job> --data <landing folder> ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.catalog import Job, all_jobs, summary
from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.session import build_session

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_TIMESTAMP_ARG_KWARGS = {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"}

# Maps each supported job parameter to its flag and argparse settings.
_OPTIONS = {
    "data_dir": ("--data", {"help": "folder of the input"}),
    "warehouse_dir": (
        "--warehouse",
        {"help": "warehouse folder; a new one if left out"},
    ),
    "landing_dir": ("--landing", {"help": "landing folder to create or add to"}),
    "kinds": ("--kinds", {"nargs": "+", "help": "any of sector, industry and market"}),
    "sql": ("--sql", {"help": "a Spark SQL query over the stored tables"}),
    "args": (
        "--args",
        {"type": json.loads, "help": "the query's :markers, as a JSON object"},
    ),
    "database": ("--database", {"help": "where to publish; else the current database"}),
    "buckets": (
        "--buckets",
        {"type": int, "help": "number of buckets; else it follows the size"},
    ),
    "watchlist_path": (
        "--watchlist",
        {"help": "Parquet table or .txt file of the tickers"},
    ),
    "take_over": (
        "--take-over",
        {"action": "store_true", "help": "the input has all history"},
    ),
    "cutoff": (
        "--cutoff",
        {**_DATE_ARG_KWARGS, "help": "first fetch day of the increment"},
    ),
    "run_dates": (
        "--run-dates",
        {**_DATE_ARG_KWARGS, "nargs": "+", "help": "the runs to append"},
    ),
    "stream": ("--stream", {"help": "the stream's job, such as stream_features"}),
    "interval": (
        "--interval",
        {"help": "time between micro-batches, such as '1 minute'"},
    ),
    "instants": (
        "--instants",
        {**_TIMESTAMP_ARG_KWARGS, "nargs": "+", "help": "past instants, in UTC"},
    ),
    "ticker": ("--ticker", {"help": "show this company alone"}),
    "favoured_sectors": (
        "--favoured-sectors",
        {"nargs": "+", "help": "sectors to prefer"},
    ),
}
_DATE_HELP = {
    "start": "first day of the study period",
    "end": "day after the study period",
    "run_date": "day that proxies and macro values trail",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's parameters."""
    parser = argparse.ArgumentParser(
        prog="tickerloom", description="Stock-market data on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in all_jobs().items():
        help_text = summary(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=help_text, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--output", help="new Parquet folder for the result; else it is shown"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the selected job and return the exit code: 1 if any row has an ``error``, else 0."""
    options = dict(vars(args))
    job = options.pop("job")
    output = options.pop("output")
    if "start" in options:
        options["dates"] = RunDates(**{name: options.pop(name) for name in _DATE_HELP})
    result: DataFrame = job(spark, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
    return int(
        "error" in result.columns and not result.filter("error IS NOT NULL").isEmpty()
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the job in the session configured by ``spark-submit``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    return run(build_session(), args)


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.name == "dates":
            for name, default in asdict(DEFAULT_DATES).items():
                flag = f"--{name.replace('_', '-')}"
                help_text = f"{_DATE_HELP[name]} ({default})"
                subparser.add_argument(
                    flag, default=default, help=help_text, **_DATE_ARG_KWARGS
                )
        else:
            flag, settings = _OPTIONS[parameter.name]
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                dest=parameter.name,
                required=required,
                default=parameter.default,
                **settings,
            )
