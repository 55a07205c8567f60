"""Mine hard negatives: rows with a different label that score close to an anchor's positives.

Rows are hash-partitioned into bounded shards, so a skewed label simply spans more shards. Each task
loads the sorted lists of one shard and runs the threshold algorithm on batches of anchors. The
first pass searches the shards of an anchor's own label for positives. The second searches all
shards for negatives, covering every positive's score window at once. The result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from tickerloom.llm.batches import spread
from tickerloom.llm.threshold_search import SortedLists
from tickerloom.operators.shards import probe_shards
from tickerloom.operators.skew import is_broadcastable, salted_join
from tickerloom.session import checkpointed

# Total vector components per shard, e.g. 16,384 rows of 64 dimensions.
SHARD_COMPONENTS = 1 << 20

_MAX_PAIRS_PER_BATCH = 1 << 20
_SCORE_LIMIT = 2**62
_MATCH_SCHEMA = "anchor_id bigint, window bigint, id bigint, score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Each component x is quantised to floor(``scale`` * x). An anchor has up to ``positives``
    positives, each with up to ``negatives`` negatives scoring between ``low_percent`` and
    ``high_percent`` of the positive's score. The upper bound excludes rows so similar that they
    are probably mislabelled.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95

    def __post_init__(self) -> None:
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the percentages must rise, from 0 to at most 100")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Build training triplets from rows with ``vec_id``, ``embedding`` and an integer ``label``.

    The result has ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Scores are integer inner products with the anchor,
    ranked in descending order with ties broken by ascending id. Positives are the top-scoring other
    rows with the anchor's label. A positive with no negative in its score window yields no triplet.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped, as are
    vectors whose squared norm would exceed 2^62. Shorter vectors are zero-padded. Duplicate ids
    keep the row with the smallest (label, vector). Other columns are ignored, and empty input
    returns an empty result.
    """
    rows = checkpointed(_quantise_embeddings(embeddings, is_anchor, config.scale))
    search = partial(_top_k_per_window, rows, shard_components=shard_components)
    anchors = rows.filter("is_anchor")

    unbounded = {"lows": lit([-_SCORE_LIMIT]), "highs": lit([_SCORE_LIMIT])}
    positive_matches = search(
        anchors.withColumns(unbounded), config.positives, same_label=True
    )
    positives_agg = collect_list(struct("id", "score")).alias("positives")
    positives = checkpointed(positive_matches.groupBy("anchor_id").agg(positives_agg))

    scores = col("positives.score")
    score_windows = positives.select(
        col("anchor_id").alias("id"),
        transform(
            scores, lambda score: -_floor_percent(-score, config.low_percent)
        ).alias("lows"),
        transform(
            scores, lambda score: _floor_percent(score, config.high_percent)
        ).alias("highs"),
    )
    negatives = search(
        anchors.join(score_windows, "id"), config.negatives, same_label=False
    )
    positive = get("positives", col("window").cast("int"))
    return negatives.join(positives, "anchor_id").select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        "rank",
        col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        col("score").alias("negative_score"),
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    # Null, NaN and infinite components all fail this comparison.
    is_scorable = (
        aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < _SCORE_LIMIT * 0.99
    )
    valid_rows = embeddings.filter(
        isnotnull("vec_id") & isnotnull("label") & is_scorable
    )
    row = struct(
        col("label").cast("bigint").alias("label"),
        transform(scaled, lambda component: floor(component)).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    by_id = valid_rows.groupBy(col("vec_id").cast("bigint").alias("id"))
    return by_id.agg(F.min(row).alias("row")).select("id", "row.*")


def _floor_percent(score: Column, percent: int) -> Column:
    """Compute floor(score * percent / 100) using decimals to avoid overflow and rounding error."""
    return floor(score.cast("decimal(19, 0)") * percent / 100).cast("bigint")


def _top_k_per_window(
    rows: DataFrame, anchors: DataFrame, k: int, same_label: bool, shard_components: int
) -> DataFrame:
    """Return the top-k matches (``id``, ``score``, ``rank``) per ``anchor_id`` and ``window``."""
    assign_pool = _make_pool_assigner(rows, same_label, shard_components)
    hash_shard = pmod(xxhash64("id"), col("shards")).alias("shard")
    all_shards = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    common_cols = ("pool", "id", "label", "vector")
    entries = assign_pool(rows).select(hash_shard, *common_cols)
    lookups = assign_pool(anchors).select(all_shards, *common_cols, "lows", "highs")
    build_index = partial(_ShardIndex, k, same_label)
    matches = probe_shards(
        entries, lookups, ("pool", "shard"), build_index, _MATCH_SCHEMA
    )
    rank_window = Window.partitionBy("anchor_id", "window").orderBy(desc("score"), "id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _make_pool_assigner(
    rows: DataFrame, by_label: bool, shard_components: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds each row's ``pool`` and that pool's number of ``shards``.

    There is one pool per label if ``by_label`` is set, and a single pool otherwise.
    """
    num_components = count("*") * greatest(F.max(size("vector")), lit(1))
    num_shards = ceil(num_components / shard_components).alias("shards")
    if not by_label:
        total_shards = lit(rows.agg(num_shards).first().shards).cast("bigint")
        return lambda df: df.withColumns({"pool": lit(0), "shards": total_shards})
    pools = rows.groupBy("label").agg(count("*").alias("count"), num_shards)
    pools = checkpointed(pools.withColumn("pool", col("label")))
    if is_broadcastable(pools):
        return lambda df: df.join(broadcast(pools), "label")
    return lambda df: salted_join(df, pools, ["label"], sizes=pools)


def _to_padded_matrix(
    lists: pa.ListArray, width: int = 0, missing: int = 0
) -> np.ndarray:
    """Stack lists into a matrix, padded or truncated to ``width`` (default: the longest list)."""
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), width or max(lengths.max(), 1)), missing, np.int64)
    row_idx, col_idx = spread(lengths)
    in_bounds = col_idx < matrix.shape[1]
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = lists.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


class _ShardIndex:
    """An index of one shard's rows, sorted by id and queried with bounded batches of anchors."""

    def __init__(self, k: int, same_label: bool, entries: pa.Table) -> None:
        (rows,) = entries.sort_by("id").combine_chunks().to_batches()
        self._k, self._same_label = k, same_label
        self._ids = rows["id"].to_numpy()
        self._labels = rows["label"].to_numpy()
        vectors = _to_padded_matrix(rows["vector"])
        self._lists = SortedLists(vectors)
        self._width = vectors.shape[1]

    def __call__(self, anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch_size = max(1, _MAX_PAIRS_PER_BATCH // (len(self._ids) + self._width))
        for start in range(0, len(anchors), batch_size):
            yield self._matches(anchors[start : start + batch_size])

    def _matches(self, anchors: pa.RecordBatch) -> pa.RecordBatch:
        ids = anchors["id"].to_numpy()
        labels = anchors["label"].to_numpy()
        allowed = (labels[:, None] == self._labels) == self._same_label
        allowed &= ids[:, None] != self._ids
        # Anchors with fewer score windows are padded with empty ones (low > high).
        lows = _to_padded_matrix(anchors["lows"], missing=1)
        highs = _to_padded_matrix(anchors["highs"])
        vectors = _to_padded_matrix(anchors["vector"], self._width)
        anchor_idx, window_idx, row_idx, score = self._lists.best(
            vectors, lows, highs, allowed, self._k
        )
        return pa.record_batch(
            {
                "anchor_id": ids[anchor_idx],
                "window": window_idx,
                "id": self._ids[row_idx],
                "score": score,
            }
        )
