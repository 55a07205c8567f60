"""Command-line interface: ``python -m tickerloom.llm <job> --data <corpus folder> ...``."""

from __future__ import annotations

import argparse
import inspect

from tickerloom.catalog import summary
from tickerloom.llm import queries

JOBS = (
    queries.page_texts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.filter_interactions,
    queries.deduplicated_lines,
    queries.simhash_groups,
    queries.document_sketches,
    queries.hamming_neighbours,
    queries.training_triples,
    queries.source_mix,
    queries.token_counts,
    queries.bpe_round_trip,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, for use with :func:`tickerloom.cli.run`."""
    parser = argparse.ArgumentParser(
        prog="tickerloom.llm", description="Text corpora on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=summary(job), description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="the corpus folder"
        )
        if "tokenizer_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--tokenizer-dir", help="tokenizer files; else TOKENIZER_DIR"
            )
        subparser.add_argument(
            "--output", help="new Parquet folder for the result; else it is shown"
        )
    return parser
