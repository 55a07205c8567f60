"""Queries that run each operator with its production settings on a table in a corpus directory.

The corpus holds ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet``
(doc_id, quality, toxic), ``pages.parquet`` (page_id, url, html) and ``embeddings.parquet`` (vec_id,
embedding, label). Tokenizer files are read from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, lpad, sha2, size

from tickerloom.llm import bpe
from tickerloom.llm.byte_pairs import Vocabulary
from tickerloom.llm.filter_audit import audit_filters
from tickerloom.llm.hamming_search import find_nearest_codes, sign_code
from tickerloom.llm.hard_negatives import mine_hard_negatives
from tickerloom.llm.labelled import is_held_out, get_training_labels
from tickerloom.llm.line_dedup import delete_repeated_runs
from tickerloom.llm.main_text import with_main_text
from tickerloom.llm.mixing import MixConfig, round_robin_weights, mix_plan
from tickerloom.llm.quality import QUALITY_THRESHOLD, fit_quality_model, quality_score
from tickerloom.llm.secret_scan import (
    RANDOM_KIND,
    SECRET_PATTERNS,
    find_secrets,
    format_spans,
)
from tickerloom.llm.simhash import near_duplicate_groups
from tickerloom.llm.sketches import Sketcher, with_sketch
from tickerloom.llm.token_counts import UnigramVocabulary, with_token_count
from tickerloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    toxicity_score,
)

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
NEIGHBOURS = 10
QUERY_STRIDE = 20
ANCHOR_STRIDE = 50
TRAINING_MIX = MixConfig(round_robin_weights(3, 1, 2), total_share=1.5, max_epochs=2)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path, which only needs to be readable on the submitting machine."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    return _classify_documents(
        documents,
        toxicity_score(fit_toxicity_model(documents, labels)),
        TOXICITY_THRESHOLD,
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest other embeddings by sign-code Hamming distance for every twentieth id.

    A code has one bit per component, so each embedding dimension is searched separately.
    """
    embeddings = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id AS id", "embedding"
    )
    is_query = col("id") % QUERY_STRIDE == 0
    sizes_df = (
        embeddings.filter(is_query)
        .select(size("embedding").alias("bits"))
        .filter("bits > 0")
    )

    def find_neighbours(num_bits: int) -> DataFrame:
        codes_df = embeddings.withColumn("code", sign_code(col("embedding"), num_bits))
        return find_nearest_codes(
            codes_df, codes_df.filter(is_query), num_bits, NEIGHBOURS
        )

    dimensions = [row.bits for row in sizes_df.distinct().collect()] or [1]
    return reduce(DataFrame.union, map(find_neighbours, dimensions)).withColumnRenamed(
        "id", "vec_id"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    return _classify_documents(
        documents,
        quality_score(fit_quality_model(documents, labels)),
        QUALITY_THRESHOLD,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mix and its source's target."""
    return mix_plan(read_table(spark, data_dir, "documents"), TRAINING_MIX)


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sketch of each document for estimating its overlap with other texts."""
    sketches_df = with_sketch(read_table(spark, data_dir, "documents")).select(
        "doc_id", "sketch"
    )
    return sketches_df.withColumn("is_fallback", Sketcher().is_fallback(col("sketch")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping first occurrences and reporting the removed runs."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return delete_repeated_runs(documents).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and both digests."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encoded_with_digests(documents, tokenizer_dir, keep_ids=False)


def encoded_with_digests(
    documents: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = True
) -> DataFrame:
    """Encode documents, adding ``n_tokens`` and SHA-256 digests of token ids and decoded text."""
    vocabulary = Vocabulary.load(tokenizer_path(BPE_FILE, tokenizer_dir))
    encoded_df = bpe.encode(documents, vocabulary)
    digests_df = encoded_df.withColumn(
        "digests", bpe.compute_round_trip_digests(col("ids"), vocabulary, keep_ids)
    )
    return digests_df.drop("ids").select("*", "digests.*").drop("digests")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page and report its length."""
    pages = with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document, using the scored pieces of ``PIECE_FILE`` as a unigram model."""
    vocabulary = UnigramVocabulary.load(tokenizer_path(PIECE_FILE, tokenizer_dir))
    counts_df = with_token_count(read_table(spark, data_dir, "documents"), vocabulary)
    return counts_df.select("doc_id", "n_tokens")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five standard filters removes per source, for every filter order."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(documents, labels)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of known-pattern spans."""
    secrets_df = find_secrets(read_table(spark, data_dir, "documents"))

    def count_secrets(kind: str) -> Column:
        matching_spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return secrets_df.select(
        "doc_id",
        *[count_secrets(rule.kind) for rule in SECRET_PATTERNS],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine positives and hard negatives for every fiftieth embedding."""
    return mine_hard_negatives(read_table(spark, data_dir, "embeddings"), is_anchor())


def is_anchor() -> Column:
    """Return whether an embedding is an anchor for hard negative mining."""
    return col("vec_id") % ANCHOR_STRIDE == 0


def _classify_documents(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored_df = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
