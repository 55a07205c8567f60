"""Link 64-bit fingerprints within a small Hamming distance using the pigeonring principle.

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, the ring has
a start from which every chain of l consecutive segments differs in at most l * d / m bits (Qin and
Xiao, 2018). The first segments of the chain become shuffle keys, the rest filter the candidate
pairs that share a key, and only pairs that pass every filter get the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tickerloom.operators.skew import broadcast_if_small
from tickerloom.session import checkpointed

BUCKET_ROWS = 512

_KEY_CHAIN_LENGTH = 5
_SAMPLES_PER_BUCKET = 32


@dataclass(frozen=True)
class Ring:
    """Segments and thresholds for a Hamming distance; 3 gives 8 segments and 24 32-bit keys."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 32:
            raise ValueError("max_distance must lie between 0 and 31")

    @property
    def size(self) -> int:
        """The number of segments."""
        return 2 * (self.max_distance + 1)

    @property
    def masks(self) -> np.ndarray:
        """The bitmask of each segment."""
        bounds = [64 * segment // self.size for segment in range(self.size + 1)]
        return np.array(
            [(1 << end) - (1 << start) for start, end in pairwise(bounds)], np.uint64
        )

    def budget(self, length: int) -> int:
        """Return the number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.size

    def keys(self) -> Iterator[tuple[int, int]]:
        """Yield (start, mask of matching bits) for each way a chain prefix can meet its budget."""
        chain = range(min(_KEY_CHAIN_LENGTH, self.size))
        for differing in combinations(chain, self.budget(len(chain))):
            if all(
                errors <= self.budget(offset + 1)
                for errors, offset in enumerate(differing, 1)
            ):
                matching = np.array(
                    [offset for offset in chain if offset not in differing]
                )
                for start in range(self.size):
                    mask = np.bitwise_or.reduce(
                        self.masks[(start + matching) % self.size]
                    )
                    yield start, int(mask.view(np.int64))

    def viable(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of pairs within budget at every chain length below the ring size."""
        masks = self.masks
        candidates = np.arange(len(differences))
        distances = np.zeros(len(differences), np.uint8)
        for offset in range(self.size - 1):
            distances += np.bitwise_count(
                differences[candidates]
                & masks[(starts[candidates] + offset) % self.size]
            )
            within_budget = distances <= self.budget(offset + 1)
            candidates = candidates[within_budget]
            distances = distances[within_budget]
        return candidates


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges that span each connected component of near-duplicate ``fingerprint`` values.

    Buckets larger than about ``max_bucket_rows`` are split without losing a pair, and a task emits
    at most one edge per input row. ``fingerprints`` holds distinct values and is read repeatedly.
    """
    ring = Ring(max_distance)
    keys = [
        struct(
            lit(start).cast("tinyint").alias("start"),
            lit(mask).cast("bigint").alias("mask"),
        )
        for start, mask in ring.keys()
    ]
    keyed_df = fingerprints.select("fingerprint", inline(array(*keys)))
    bucketed_df = _split_oversized_buckets(
        _assign_buckets(keyed_df, "start"), ring, max_bucket_rows
    )
    sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_df.mapInArrow(
        partial(_find_partition_edges, ring), "node bigint, root bigint"
    )


def _assign_buckets(df: DataFrame, parent_col: str) -> DataFrame:
    bucket = xxhash64(parent_col, "mask", col("fingerprint").bitwiseAND(col("mask")))
    return df.select(bucket.alias("bucket"), "start", "fingerprint")


def _split_oversized_buckets(
    df: DataFrame, ring: Ring, max_bucket_rows: int
) -> DataFrame:
    """Repeatedly split oversized buckets until none remain.

    The bits that vary in a bucket are split across d + 1 masks, so a pair within distance d matches
    on at least one. Sizes and varying bits come from a sample, which does not affect connectivity.
    """
    stride = max(1, max_bucket_rows // _SAMPLES_PER_BUCKET)
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    is_oversized = (col("rows") > max_bucket_rows) & (
        bit_count("varying") > ring.max_distance
    )
    completed_dfs = []
    while True:
        sample_df = df.filter(pmod(xxhash64("fingerprint"), lit(stride)) == 0)
        sizes_df = sample_df.groupBy("bucket").agg(
            (F.count("*") * stride).alias("rows"), varying_bits
        )
        masks = _split_bits_into_masks(col("varying"), ring.max_distance + 1).alias(
            "masks"
        )
        oversized_df = checkpointed(
            sizes_df.filter(is_oversized).select("bucket", masks)
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, df)
        oversized_df = broadcast_if_small(oversized_df)
        completed_dfs.append(df.join(oversized_df, "bucket", "left_anti"))
        exploded_df = df.join(oversized_df, "bucket").withColumn(
            "mask", explode("masks")
        )
        df = checkpointed(_assign_buckets(exploded_df, "bucket"))


def _split_bits_into_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of a number round-robin across ``num_masks`` masks."""
    zero = lit(0).cast("bigint")
    one = lit(1).cast("bigint")
    powers = transform(
        sequence(lit(0), lit(63)), lambda n: call_function("shiftleft", one, n)
    )
    set_bits = F.filter(powers, lambda power: bits.bitwiseAND(power) != 0)

    def build_mask(mask_index: int) -> Column:
        mask_bits = F.filter(set_bits, lambda _, index: index % num_masks == mask_index)
        return aggregate(mask_bits, zero, lambda acc, bit: acc.bitwiseOR(bit))

    return array(*map(build_mask, range(num_masks)))


def _find_partition_edges(
    ring: Ring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield bucket edges, buffering each batch's last bucket as it may continue in the next."""
    pending = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _find_bucket_edges(ring, *complete)
    yield _find_bucket_edges(ring, *pending)


def _find_bucket_edges(
    ring: Ring, buckets: np.ndarray, starts: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    rows = np.arange(len(buckets))
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    for offset in count(1):
        rows = rows[rows + offset < bucket_ends[rows]]
        if not rows.size:
            break
        candidates = rows[roots[node_ids[rows]] != roots[node_ids[rows + offset]]]
        differences = (
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        ).view(np.uint64)
        viable = ring.viable(differences, starts[candidates])
        matches = candidates[
            viable[np.bitwise_count(differences[viable]) <= ring.max_distance]
        ]
        roots = _union_pairs(roots, node_ids[matches], node_ids[matches + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs by union-find with path compression and return each node's minimum root."""
    while (roots[left] != roots[right]).any():
        min_roots, max_roots = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, max_roots, min_roots)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
