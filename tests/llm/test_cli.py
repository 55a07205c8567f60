"""Tests for running the corpus jobs from the command line."""

from __future__ import annotations

import pytest

from tests.frames import collect_sorted_rows
from tests.llm.corpora import documents, prose
from tickerloom.cli import run
from tickerloom.llm.cli import JOBS, build_parser


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_output(spark, tmp_path):
    texts = [prose(1, 200), prose(1, 200), prose(2, 200), None, "one"]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    argv = ["document_sketches", "--data", str(tmp_path), "--output", f"{tmp_path}/out"]
    assert run(spark, build_parser().parse_args(argv)) == 0
    _, sketches, fallback_flags = zip(
        *collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"))
    )
    assert sketches[0] == sketches[1] != sketches[2]
    assert sketches[3] == []
    assert (
        fallback_flags == (False, False, False, False, True) and sketches[4][0] >= 2**60
    )


def test_only_tokenizer_jobs_accept_tokenizer_dir(spark, small_dir, tmp_path):
    options = ["--data", small_dir, "--tokenizer-dir", str(tmp_path)]
    with pytest.raises(FileNotFoundError, match=tmp_path.name):
        run(spark, build_parser().parse_args(["token_counts", *options]))
    with pytest.raises(SystemExit):
        build_parser().parse_args(["simhash_groups", *options])
