"""Mix sources to target weights by Efraimidis-Spirakis sampling, using built-in Spark functions.

Each source gets a word budget, filled first with full epochs and then with a weighted sample
without replacement. A document's sampling key is an exponential variate divided by its quality
weight, and documents are selected in key order until the budget is met. This reduces to one cutoff
key per source, so sampling never shuffles the texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tickerloom.llm.texts import WORD_PATTERN, let, sanitise_text, words
from tickerloom.operators.ranking import rank_in_slices
from tickerloom.operators.skew import is_broadcastable, salted_join
from tickerloom.session import checkpointed

# Quality weights are clamped to this range, which bounds the number of key buckets.
LEAST_WEIGHT, GREATEST_WEIGHT = 1e-9, 1e9

# The probability density of log(key) is below 1/e for any weights, so a fine bucket holds under
# 0.01 percent of its source. No window partition exceeds that share, however large the source is.
_COARSE_BUCKETS_PER_UNIT = 16
_FINE_BUCKETS_PER_COARSE = 256

SourceWeights = Callable[[DataFrame], DataFrame]


def round_robin_weights(*weights: float) -> SourceWeights:
    """Assign weights to sources round-robin, in code-point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = rank_in_slices(sources, [], [col("source").asc_nulls_last()])
        weight_idx = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_idx]
        )

    return assign_weights


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> SourceWeights:
    """Assign weights by source name, using ``default`` for null and unlisted sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        entries = [
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
        mapped_weight = try_element_at(create_map(*entries), "source").cast("double")
        return sources.withColumn(
            "weight", coalesce(mapped_weight, lit(float(default)))
        )

    return assign_weights


def prose_weight() -> Column:
    """Return a quality weight in [0, 1] favouring lexical diversity and few capitals or symbols."""
    text = sanitise_text()
    plain_ratio = 1 - try_divide(
        regexp_count(text, lit(r"[!-@A-Z\[-`{-~]")), length(text)
    )

    def lexical_diversity(all_words: Column) -> Column:
        distinct_words = array_distinct(all_words)
        return try_divide(log1p(size(distinct_words)), log1p(size(all_words)))

    return F.pow(plain_ratio * let(words(text), lexical_diversity), 4)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    The total budget is ``total_share`` times the corpus word count, split by ``source_weights``.
    Each source is capped at ``max_epochs`` times its own word count, and the excess is
    redistributed to the others by weight. ``quality`` must return a deterministic column with each
    document's sampling weight in the fractional epoch. Null, NaN and non-positive weights are
    treated as ``LEAST_WEIGHT``.
    """

    source_weights: SourceWeights
    total_share: float = 1.0
    max_epochs: float = 2.0
    quality: Callable[[], Column] = prose_weight
    seed: int = 0


def mix_plan(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute how many times each row appears in the mix, along with its source's budget.

    The result has ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, the
    words ``taken`` from the row, ``copies`` and ``source``; other columns are ignored. Documents
    are never split, so a source misses its target by at most half a document. Rows with the same
    id, text and weight are all counted, but share a key and are selected or skipped together. At
    the cutoff they may increase the error to half of their combined size.

    Null sources and ids are treated like any other value. Texts without words are never selected,
    and texts of any length are counted in full. Empty input returns an empty result.
    """
    doc_stats = _measure_documents(documents, recipe)
    keyed = doc_stats.withColumn("pool", struct("source"))
    copies = _copy_count(col("size") > 0, col("epochs"), col("key") <= col("last_key"))
    planned = _with_pool_values(
        keyed, _compute_source_budgets(doc_stats, recipe)
    ).withColumn("copies", copies)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def mix_documents(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """Build the mix by repeating each row, with all its columns, according to :func:`mix_plan`.

    Joining the plan to the texts would shuffle them, so each row's sampling key is recomputed. The
    quality weight is re-evaluated only if the row's variate could qualify for the fractional epoch.
    """
    doc_stats = _measure_documents(
        documents, recipe, _exponential_variate(recipe).alias("draw")
    )
    budgets = _with_sampling_cutoff(
        _compute_source_budgets(doc_stats, recipe), doc_stats
    )
    rows = documents.select(struct("*").alias("row"), struct(_source()).alias("pool"))
    # The quality weight may read any input column, so use a unique name to avoid collisions.
    temp_col = f"budget_{uuid.uuid4().hex}"
    budget = col(temp_col)
    budget_struct = struct("epochs", "last_key", "last_draw").alias(temp_col)
    planned = _with_pool_values(rows, budgets).select("row.*", budget_struct)
    is_sampled = when(
        _exponential_variate(recipe) <= budget.last_draw,
        _sampling_key(recipe) <= budget.last_key,
    )
    copies = _copy_count(
        sanitise_text().rlike(WORD_PATTERN), budget.epochs, is_sampled
    ).cast("int")
    with_copies = planned.select(
        struct("*").dropFields(temp_col).alias("row"), copies.alias("copies")
    )
    return with_copies.select(inline(array_repeat("row", col("copies"))))


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _exponential_variate(recipe: MixConfig) -> Column:
    """Return a standard exponential variate, derived from a hash so retries are deterministic."""
    bits = shiftrightunsigned(xxhash64(lit(recipe.seed), "doc_id", "text"), 12)
    return -log((bits + 0.5) / 2.0**52)


def _sampling_key(recipe: MixConfig) -> Column:
    """Return the row's exponential variate divided by its clamped quality weight."""
    weight = nanvl(recipe.quality().cast("double"), lit(LEAST_WEIGHT))
    weight = least(greatest(weight, lit(LEAST_WEIGHT)), lit(GREATEST_WEIGHT))
    return (_exponential_variate(recipe) / weight).alias("key")


def _measure_documents(
    documents: DataFrame, recipe: MixConfig, *extra_cols: Column
) -> DataFrame:
    word_count = size(words(sanitise_text())).cast("bigint").alias("size")
    return checkpointed(
        documents.select(
            "doc_id", _source(), word_count, _sampling_key(recipe), *extra_cols
        )
    )


def _compute_source_budgets(doc_stats: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each source's ``target``, full ``epochs`` and fractional-epoch cutoff ``last_key``."""
    aggs = (F.sum("size").alias("source_size"), count("*").alias("count"))
    sizes = checkpointed(doc_stats.groupBy("source").agg(*aggs))
    targets = _with_targets(checkpointed(recipe.source_weights(sizes)), recipe)
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    pool = struct("source").alias("pool")
    targets = targets.select(
        pool, "count", "source_size", "target", epochs.alias("epochs")
    )

    fine_bucket = floor(
        log("key") * _COARSE_BUCKETS_PER_UNIT * _FINE_BUCKETS_PER_COARSE
    )
    coarse_bucket = floor(fine_bucket / _FINE_BUCKETS_PER_COARSE)
    bucketed = doc_stats.select(
        pool, coarse_bucket.alias("wide"), fine_bucket.alias("narrow"), "key", "size"
    )
    running_totals = _prefix_sums(bucketed, ["pool", "wide", "narrow", "key"])
    remainder = col("target") - col("epochs") * col("source_size")
    within_budget = col("before") + col("size") / 2 < remainder
    sampled = _with_pool_values(running_totals, targets).filter(within_budget)
    cutoffs = sampled.groupBy("pool").agg(F.max("key").alias("last_key"))
    return checkpointed(targets.join(cutoffs, "pool", "left"))


def _with_sampling_cutoff(budgets: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Add ``last_draw``, the maximum ``draw`` in each source's fractional epoch (null if none)."""
    rows = _with_pool_values(doc_stats.withColumn("pool", struct("source")), budgets)
    cutoffs = (
        rows.filter("key <= last_key")
        .groupBy("pool")
        .agg(F.max("draw").alias("last_draw"))
    )
    return checkpointed(budgets.join(cutoffs, "pool", "left"))


def _with_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add each source's ``target`` by water-filling, moving excess budget to uncapped sources."""
    cap = col("source_size") * float(recipe.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        capped_words = when(is_capped, cap).otherwise(0.0)
        remaining_words = F.sum("source_size") * recipe.total_share - F.sum(
            capped_words
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        (next_words_per_weight,) = sources.agg(
            try_divide(remaining_words, uncapped_weight)
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _prefix_sums(rows: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Sum ``size`` by ``levels`` and add ``before``, its exclusive prefix sum in the first level.

    To keep window partitions small, each one sums a single level within one parent group.
    """
    *partition_cols, order_col = levels
    totals = rows.groupBy(*levels).agg(F.sum("size").alias("size"))
    local_offset = F.sum("size").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - col("size")
    if len(partition_cols) == 1:
        return totals.withColumn("before", local_offset)
    offsets = _prefix_sums(rows, partition_cols).drop("size")
    return totals.join(offsets, partition_cols).withColumn(
        "before", col("before") + local_offset
    )


def _with_pool_values(rows: DataFrame, pools: DataFrame) -> DataFrame:
    """Left-join per-source values, using a salted join if they are too large to broadcast."""
    if is_broadcastable(pools):
        return rows.join(broadcast(pools), "pool", "left")
    return salted_join(rows, pools, ["pool"], "left", sizes=pools)


def _copy_count(has_words: Column, epochs: Column, is_sampled: Column) -> Column:
    return when(has_words, epochs + when(is_sampled, 1).otherwise(0)).otherwise(0)
