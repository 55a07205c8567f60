"""Exact nearest-neighbour search over binary codes by multi-index hashing (Norouzi et al., 2012).

Codes are split into m segments of about log2(rows) bits, each indexed in its own hash table.
Probing every table up to radius r finds all codes within Hamming distance m * (r + 1) - 1. Each
Spark pass increments the radius for the queries whose k-th distance is not yet within that range.

Tables are partitioned into cells by the leading bits of their segment, and a query probes only the
cells within its radius. Each task loads one bounded shard of a cell and streams queries through it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    forall,
    from_json,
    get,
    isnan,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.batches import spread
from tickerloom.operators.shards import probe_shards
from tickerloom.operators.skew import broadcast_if_small, salted_join
from tickerloom.session import checkpointed

CELL_ROWS = 32_768

_CANDIDATE_BATCH_SIZE = 1 << 20
_MATCHES_TYPE = "array<struct<distance: int, id: bigint>>"
_SHARD_KEY = ("segment", "cell", "shard")


def sign_code(vector: Column, bits: int) -> Column:
    """Encode a vector as an array of 64-bit words, setting one bit per positive component.

    Returns null unless the vector has exactly ``bits`` components, none of them null or NaN.
    """

    def pack_word(start: int) -> Column:
        def append_bit(acc: Column, component: Column) -> Column:
            return shiftleft(acc, 1).bitwiseOR((component > 0).cast("bigint"))

        return aggregate(
            F.slice(vector, start + 1, 64), lit(0).cast("bigint"), append_bit
        )

    is_valid = (size(vector) == bits) & forall(
        vector, lambda x: x.isNotNull() & ~isnan(x)
    )
    return when(is_valid, array(*map(pack_word, range(0, bits, 64))))


class Segment(NamedTuple):
    """A ``width``-bit slice of one code word: ``cell_bits`` leading bits, then the slot bits."""

    word: int
    shift: int
    width: int
    cell_bits: int

    @property
    def slot_bits(self) -> int:
        """The number of bits that address a code within its cell."""
        return self.width - self.cell_bits

    def cell(self, code: Column) -> Column:
        """Return the cell index of a code."""
        leading_bits = shiftrightunsigned(code[self.word], self.shift + self.slot_bits)
        return leading_bits.bitwiseAND((1 << self.cell_bits) - 1)

    def low_bits(self, codes: np.ndarray, bits: int) -> np.ndarray:
        """Extract the lowest ``bits`` bits of this segment from each row of ``codes``."""
        return (codes[:, self.word] >> self.shift).view(np.int64) & ((1 << bits) - 1)


def plan_segments(bits: int, num_rows: int, cell_rows: int) -> list[Segment]:
    """Plan segments narrow enough to leave few empty slots, with about ``cell_rows`` rows per cell."""
    max_width = min(max(num_rows.bit_length(), 4), 32)
    cell_bits = (max(num_rows - 1, 0) // cell_rows).bit_length()
    segments = []
    for word, start in enumerate(range(0, bits, 64)):
        word_bits = min(64, bits - start)
        num_segments = math.ceil(word_bits / max_width)
        for low, high in pairwise(
            word_bits * i // num_segments for i in range(num_segments + 1)
        ):
            segments.append(Segment(word, low, high - low, min(cell_bits, high - low)))
    return segments


def find_nearest_codes(
    rows: DataFrame, queries: DataFrame, bits: int, k: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Find the ``k`` nearest rows to each query by Hamming distance.

    Both inputs need an integer ``id`` and a ``code`` of ``bits`` bits; other columns are ignored.
    The result has ``query_id``, ``rank``, ``id`` and ``distance``. Ties are broken by id, and a
    query never matches its own id.

    Rows with a null id or code are dropped from both inputs, and duplicate ids keep their smallest
    code. If there are fewer than ``k`` other rows, all of them are returned. If either input is
    empty, the result is empty.
    """
    rows = _deduplicate_codes(rows)
    queries = checkpointed(_deduplicate_codes(queries))
    # Ties are broken by id, so only the first k + 1 rows with the same code can be returned.
    row_num = row_number().over(Window.partitionBy("code").orderBy("id"))
    index = checkpointed(
        rows.withColumn("copy", row_num).filter(col("copy") <= k + 1).drop("copy")
    )
    results = _search(index, queries.select("code").distinct(), bits, k + 1, cell_rows)
    neighbours = F.slice(
        F.filter("matches", lambda match: match["id"] != col("query_id")), 1, k
    )
    joined = salted_join(queries.withColumnRenamed("id", "query_id"), results, ["code"])
    ranked = joined.select("query_id", posexplode(neighbours).alias("place", "match"))
    return ranked.select(
        "query_id", (col("place") + 1).alias("rank"), "match.id", "match.distance"
    )


def _deduplicate_codes(df: DataFrame) -> DataFrame:
    valid_rows = df.select(col("id").cast("bigint").alias("id"), "code").filter(
        "id IS NOT NULL"
    )
    return (
        valid_rows.groupBy("id")
        .agg(F.min("code").alias("code"))
        .filter("code IS NOT NULL")
    )


def _search(
    index: DataFrame, codes: DataFrame, bits: int, k: int, cell_rows: int
) -> DataFrame:
    """Return the sorted top-k ``matches`` for each distinct query ``code``."""
    num_rows = index.count()
    segments = plan_segments(bits, num_rows, cell_rows)
    k = min(k, num_rows)
    entries, cells = _build_sharded_tables(index, segments, cell_rows)
    pending = codes.withColumns(
        {"matches": array().cast(_MATCHES_TYPE), "bound": lit(bits)}
    )
    pending = checkpointed(pending.withColumn("query", monotonically_increasing_id()))
    completed = []
    for radius in count():
        probe = _Probe(segments, radius, k)
        merged = pending.join(
            _find_new_matches(pending, entries, cells, probe), "query", "left"
        )
        matches = concat("matches", coalesce("new", array().cast(_MATCHES_TYPE)))
        merged = merged.withColumn("matches", F.slice(sort_array(matches), 1, k)).drop(
            "new"
        )
        bound = coalesce(get("matches.distance", k - 1), lit(bits if k else 0))
        merged = checkpointed(merged.withColumn("bound", bound))
        is_complete = col("bound") < len(segments) * (radius + 1)
        completed.append(merged.filter(is_complete))
        pending = merged.filter(~is_complete)
        if pending.isEmpty():
            return reduce(DataFrame.union, completed).select("code", "matches")


def _assign_cells(codes: DataFrame, segments: Sequence[Segment]) -> DataFrame:
    cells = array(*[segment.cell(col("code")) for segment in segments])
    return codes.select("*", posexplode(cells).alias("segment", "cell"))


def _build_sharded_tables(
    index: DataFrame, segments: Sequence[Segment], cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sharded hash table entries and the number of ``shards`` per non-empty cell."""
    entries = _assign_cells(index, segments)
    num_shards = ceil(F.count("*") / (2 * cell_rows)).alias("shards")
    cells = broadcast_if_small(
        checkpointed(entries.groupBy("segment", "cell").agg(num_shards))
    )
    shard = pmod(xxhash64("id"), col("shards")).alias("shard")
    sharded = entries.join(cells, ["segment", "cell"]).select(
        "segment", "cell", shard, "code", "id"
    )
    return sharded, cells


@dataclass(frozen=True)
class _Probe:
    """Parameters of one pass: find the top ``k`` codes exactly ``radius`` bits away in a segment."""

    segments: Sequence[Segment]
    radius: int
    k: int


def _find_new_matches(
    pending: DataFrame, entries: DataFrame, cells: DataFrame, probe: _Probe
) -> DataFrame:
    """Return the top-k ``new`` matches per ``query``, excluding those seen at a smaller radius."""
    # A code first found in segment j at radius r has a Hamming distance of at least m * r + j.
    min_distance = len(probe.segments) * probe.radius + col("segment")
    lookups = _assign_cells(pending, probe.segments).filter(
        min_distance <= col("bound")
    )
    masks = np.arange(1 << max(segment.cell_bits for segment in probe.segments))
    masks = masks[np.bitwise_count(masks) <= probe.radius]
    lookups = lookups.withColumn(
        "flip", explode(from_json(lit(str(masks.tolist())), "array<bigint>"))
    )
    lookups = lookups.withColumn("cell", col("cell").bitwiseXOR(col("flip")))
    lookups = lookups.join(cells, ["segment", "cell"]).select(
        "segment",
        "cell",
        explode(sequence(lit(0), col("shards") - 1)).alias("shard"),
        "code",
        "query",
        "bound",
        (probe.radius - bit_count("flip")).alias("slot_radius"),
    )
    schema = "query bigint, distance int, id bigint"
    matches = probe_shards(
        entries, lookups, _SHARD_KEY, partial(_HashTableShard, probe), schema
    )
    rank = row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    top_k = matches.withColumn("place", rank).filter(col("place") <= probe.k)
    return top_k.groupBy("query").agg(
        collect_list(struct("distance", "id")).alias("new")
    )


def _extract_code_words(batch: pa.RecordBatch) -> np.ndarray:
    return batch["code"].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)


class _HashTableShard:
    """One shard of a segment's hash table, with codes sorted by slot for direct addressing."""

    def __init__(self, probe: _Probe, shard: pa.Table) -> None:
        (entries,), segment_idx = shard.to_batches(), shard["segment"][0].as_py()
        self._probe = probe
        self._segment = probe.segments[segment_idx]
        self._turn = len(probe.segments) * probe.radius + segment_idx
        slots = self._slots(_extract_code_words(entries))
        order = np.argsort(slots)
        self._codes = _extract_code_words(entries)[order]
        self._ids = entries["id"].to_numpy()[order]
        self._sizes = np.bincount(slots, minlength=1 << self._segment.slot_bits)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def __call__(self, lookups: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        radii = lookups["slot_radius"].to_numpy()
        for radius in np.unique(radii):
            yield from self._search(lookups.filter(radii == radius), radius)

    def _search(
        self, lookups: pa.RecordBatch, slot_radius: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top-k verified matches per lookup, in batches that bound the candidate count."""
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(self._sizes))) == slot_radius
        )
        max_candidates = len(masks) + min(
            len(masks) * self._sizes.max(), len(self._ids)
        )
        batch_size = max(1, _CANDIDATE_BATCH_SIZE // max(max_candidates, 1))
        for start in range(0, len(lookups), batch_size):
            yield self._matches(lookups[start : start + batch_size], masks)

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return self._segment.low_bits(codes, self._segment.slot_bits)

    def _matches(self, lookups: pa.RecordBatch, masks: np.ndarray) -> pa.RecordBatch:
        codes = _extract_code_words(lookups)
        slots = (self._slots(codes)[:, None] ^ masks).ravel()
        probe_idx, offsets = spread(self._sizes[slots])
        lookup_idx = probe_idx // max(len(masks), 1)
        entry_idx = self._starts[slots[probe_idx]] + offsets
        diff_bits = codes[lookup_idx] ^ self._codes[entry_idx]
        distance = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int32)
        hits = np.flatnonzero(distance <= lookups["bound"].to_numpy()[lookup_idx])
        hits = hits[self._first_turn(diff_bits[hits]) == self._turn]
        hits = hits[
            np.lexsort((self._ids[entry_idx[hits]], distance[hits], lookup_idx[hits]))
        ]
        hits = hits[spread(np.bincount(lookup_idx[hits]))[1] < self._probe.k]
        query_ids = lookups["query"].take(lookup_idx[hits])
        return pa.record_batch(
            {
                "query": query_ids,
                "distance": distance[hits],
                "id": self._ids[entry_idx[hits]],
            }
        )

    def _first_turn(self, diff_bits: np.ndarray) -> np.ndarray:
        """Return the first probe step that finds each pair, ordered by radius and then segment.

        Only that step emits the pair, which avoids duplicate matches.
        """
        segments = self._probe.segments
        radii = [
            np.bitwise_count(seg.low_bits(diff_bits, seg.width)) for seg in segments
        ]
        return (
            len(segments) * np.array(radii, np.int64).T + np.arange(len(segments))
        ).min(axis=1)
