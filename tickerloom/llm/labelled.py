"""Select labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, sha2, xxhash64

from tickerloom.llm.texts import sanitise_text
from tickerloom.session import checkpointed


def is_held_out() -> Column:
    """Return whether a row is in the evaluation holdout set, about a third of all ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` (from ``label_col``) for rows outside the holdout set."""
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` documents for each of the labels 0 and 1.

    The result has ``label``, ``text`` and ``draw``, a hash of the id. The smallest hashes are
    selected, so the sample is deterministic. Null ids and other labels are ignored. Duplicate ids
    keep their maximum label and text, and identical texts are deduplicated within each label.

    Only the sampled ids are broadcast, and only their texts are shuffled. The shuffle is keyed on
    ``draw`` so that duplicate texts do not cause skew.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("label").cast("int").isin(0, 1)
    )
    by_id = valid_labels.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )
    by_id = by_id.withColumn("draw", xxhash64("doc_id"))
    negative, positive = (
        by_id.filter(col("label") == label).orderBy("draw").limit(max_per_class)
        for label in (0, 1)
    )
    sampled = documents.select("doc_id", "text").join(
        broadcast(negative.union(positive)), "doc_id"
    )
    texts = checkpointed(
        sampled.groupBy("draw", "label").agg(F.max(sanitise_text()).alias("text"))
    )
    deduped_keys = texts.groupBy("label", sha2("text", 256)).agg(
        F.min("draw").alias("draw")
    )
    return texts.join(broadcast(deduped_keys), "draw", "left_semi").select(
        "label", "text", "draw"
    )
