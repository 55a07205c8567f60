"""Convert raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All stages except the last return only ``DOCUMENT_COLUMNS``.
In every stage, null text is treated as empty, long text is never truncated, nulls in other columns
pass through, and empty input produces empty output.

    spark-submit corpus_pipeline.py <corpus folder> <new output folder> [--work <folder>]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tickerloom.folders import Folder
from tickerloom.llm.labelled import get_training_labels
from tickerloom.llm.line_dedup import delete_repeated_runs
from tickerloom.llm.mixing import mix_documents
from tickerloom.llm.quality import QUALITY_THRESHOLD, fit_quality_model, quality_score
from tickerloom.llm.queries import TRAINING_MIX, encoded_with_digests, read_table
from tickerloom.llm.simhash import drop_near_duplicates
from tickerloom.llm.texts import WORD_PATTERN
from tickerloom.session import build_session, make_unique_shared_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with no words.

    The classifier is trained on the corpus labels, excluding the holdout set. Duplicate rows are
    either all kept or all dropped.
    """
    model = fit_quality_model(
        docs, get_training_labels(read_table(spark, sf_dir, "labels"), "quality")
    )
    return docs.select(*DOCUMENT_COLUMNS).filter(
        quality_score(model) >= QUALITY_THRESHOLD
    )


def delete_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence.

    Modified documents get an updated ``n_chars``, or are dropped if no words remain. Rows with the
    same ID and text are not deduplicated against each other.
    """
    deduped_df = delete_repeated_runs(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = size("deleted_runs") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the lowest ID."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the training mix, preserving its ID.

    Duplicate rows each count towards their source's size, tie in the sampling order, and are
    sampled the same number of times.
    """
    return mix_documents(docs.select(*DOCUMENT_COLUMNS), TRAINING_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ``ids``, plus digests of the IDs and the decoded text.

    Rows are not ranked, so no tie-breaking is needed. Duplicate rows each produce an output row.
    """
    return encoded_with_digests(docs.select(*DOCUMENT_COLUMNS))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_copied_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the corpus documents, checkpointing each stage's output to ``work_dir``.

    ``work_dir`` defaults to a new shared directory. Pass the directory of an interrupted run over
    the same corpus to resume it and skip completed stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = Folder(spark, work_dir or make_unique_shared_path(spark, "corpus"))
    for name, stage in PIPELINE_STAGES:
        if not (checkpoint_dir / name).exists():
            with (checkpoint_dir / "_staging").draft() as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
                staging_dir.move_to(checkpoint_dir / name)
        docs = spark.read.parquet((checkpoint_dir / name).path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded mix")
    parser.add_argument(
        "--work", help="folder for the stages; name it again to resume a run"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.work).write.parquet(
        arguments.output
    )
