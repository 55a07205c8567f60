"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, xxhash64
from xxhash import xxh64_intdigest

from tickerloom.llm.batches import apply_kernel
from tickerloom.llm.pigeonring import BUCKET_ROWS, find_spanning_edges
from tickerloom.llm.texts import document_key, sanitise_text
from tickerloom.operators.components import component_roots
from tickerloom.operators.skew import salted_join
from tickerloom.session import checkpointed

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLES_PER_BATCH = 65_535


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a non-null text's 64-bit SimHash: the bits set in over half of its shingle hashes.

    A shingle is ``shingle_words`` ASCII-lowercased words, joined by spaces and hashed with XXH64.
    Duplicate shingles count. Shorter texts form one shingle, and texts without words return zero.
    """
    return apply_kernel(
        text, lambda: partial(_compute_fingerprints, shingle_words), "bigint"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and the ``component_id`` of its group.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is labelled with its minimum id. Texts without words have fingerprint zero and link normally.
    Rows with a null id link too, but never label a group. Duplicate rows are preserved, and other
    columns are ignored. Long texts are hashed in full, and empty input gives empty output.
    """
    fingerprint = simhash(sanitise_text(), shingle_words).alias("fingerprint")
    fingerprints = checkpointed(
        documents.select(col("doc_id").alias("member"), fingerprint)
    )
    groups_df = salted_join(
        fingerprints,
        find_group_representatives(fingerprints, max_distance),
        ["fingerprint"],
    )
    return groups_df.select(
        col("member").alias("doc_id"),
        "fingerprint",
        col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the minimum id is kept, and a null id only if the group has no other. Ties on id
    are broken by row content, so the result is deterministic.
    """
    member_key = document_key().alias("member")
    fingerprint = simhash(sanitise_text(), shingle_words).alias("fingerprint")
    representatives_df = find_group_representatives(
        documents.select(member_key, fingerprint), max_distance
    )
    representatives_df = representatives_df.select(
        col("leader").alias("member")
    ).distinct()
    keyed_df = documents.select(member_key, struct("*").alias("row"))
    # Partial aggregation reduces duplicate rows before the shuffle, so they cannot cause skew.
    deduplicated_df = keyed_df.groupBy("member").agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return deduplicated_df.join(representatives_df, "member", "left_semi").select(
        "row.*"
    )


def find_group_representatives(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the minimum ``member`` of its group, as ``leader``.

    Fingerprints are deduplicated first, so exact duplicates cost no more than one document.
    """
    distinct_df = checkpointed(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    roots_df = component_roots(
        find_spanning_edges(distinct_df, max_distance, max_bucket_rows)
    )
    components_df = distinct_df.join(
        roots_df, col("fingerprint") == col("node"), "left"
    )
    components_df = checkpointed(
        components_df.withColumn("root", coalesce("root", "fingerprint")).drop("node")
    )
    representatives_df = checkpointed(
        components_df.groupBy("root").agg(F.min("member").alias("leader"))
    )
    return salted_join(components_df, representatives_df, ["root"]).select(
        "fingerprint", "leader"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text, shingle_words)
        for text in texts.cast("binary").to_pylist()
    )
    return pa.array(np.frombuffer(packed, np.int64))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
