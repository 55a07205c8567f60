"""Distributed suffix array construction and repeat detection over multiple sequences.

Prefix doubling ranks the first 1, 2, 4, ... symbols of each suffix until that prefix is unique or
covers the whole suffix. The ``path`` column holds a suffix's ranks so far. Paths sort in suffix
order even when their lengths differ, so resolved suffixes never need to be ranked again, and the
leading ranks shared by two paths bound the longest common prefix (LCP) of their suffixes.

Windows and tasks cover one sequence or one block of the array, never all occurrences of a symbol.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tickerloom.folders import Folder
from tickerloom.operators.ranking import with_position
from tickerloom.operators.skew import salted_join
from tickerloom.session import checkpointed, get_shared_dir

BLOCK_ROWS = 2_048

_SUFFIX_COLUMNS = ("sequence", "offset", "remaining", "path")


def find_longest_previous_factors(
    sequences: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the longest previous factor (LPF) ``length`` for each ``sequence`` and ``offset``.

    The LPF is the longest substring starting at that offset that also starts earlier. ``sequences``
    needs a unique ``sequence`` column of any sortable type, which defines the order, and an integer
    array column ``symbols``. The length is 0 at the first occurrence of a symbol.
    """
    suffixes = rank_suffixes(sequences)
    lpf_lengths = _find_deepest_lcp_intervals(build_suffix_array(suffixes), block_rows)
    # A suffix missing from the suffix array is an exact duplicate of an earlier one.
    length = coalesce("length", "remaining").alias("length")
    return suffixes.join(lpf_lengths, ["sequence", "offset"], "left").select(
        "sequence", "offset", length
    )


def rank_suffixes(sequences: DataFrame) -> DataFrame:
    """Return each suffix's ``sequence``, ``offset``, ``remaining`` length and rank ``path``."""
    with_size = sequences.withColumn("size", size("symbols"))
    suffixes = with_size.select(
        "sequence", "size", posexplode("symbols").alias("offset", "symbol")
    )
    suffixes = suffixes.withColumns(
        {
            "remaining": col("size") - col("offset"),
            "path": array("symbol"),
            "open": lit(True),
        }
    )
    prefix_length = 1
    state = _with_rank_pairs(suffixes, 1)
    resolved = [state.where("NOT needed")]
    while not state.where("open").isEmpty():
        prefix_length *= 2
        state = _prefix_doubling_step(state, prefix_length)
        resolved.append(state.where("NOT needed"))
    return checkpointed(
        reduce(DataFrame.union, resolved).select(*_SUFFIX_COLUMNS).hint("rebalance")
    )


def build_suffix_array(suffixes: DataFrame) -> DataFrame:
    """Deduplicate suffixes, keeping the earliest, and assign a 1-based sorted ``position``.

    ``lcp`` is the length of the longest common prefix with the suffix at the previous position.
    """
    distinct = suffixes.groupBy("path").agg(
        F.min(struct(*_SUFFIX_COLUMNS[:-1])).alias("first")
    )
    suffix_array = with_position(distinct.select("first.*", "path"), ["path"])
    current = suffix_array.select(
        "position", "sequence", "offset", struct(*_SUFFIX_COLUMNS).alias("one")
    )
    previous = suffix_array.select(
        (col("position") + 1).alias("position"), struct(*_SUFFIX_COLUMNS).alias("other")
    )
    pairs = current.join(previous, "position", "left").withColumn("lcp", lit(0))
    resolved = []
    while True:
        pairs = checkpointed(_extend_lcp(pairs))
        resolved.append(
            pairs.where("done").select("position", "sequence", "offset", "lcp")
        )
        pairs = pairs.where("NOT done")
        if pairs.isEmpty():
            return reduce(DataFrame.union, resolved)
        pairs = _advance_suffix(
            _advance_suffix(pairs, "one", suffixes), "other", suffixes
        )


def _with_rank_pairs(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Add the sort keys for twice ``prefix_length``, and flag rows of unresolved sequences."""
    offset_window = Window.partitionBy("sequence").orderBy("offset")
    sequence_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    second_half = coalesce(
        lead("path", prefix_length).over(offset_window), array().cast("array<bigint>")
    )
    rank_pair = (
        element_at("path", -1).alias("first_half"),
        second_half.alias("second_half"),
    )
    needed = F.max("open").over(sequence_window).alias("needed")
    return checkpointed(suffixes.select(*_SUFFIX_COLUMNS, "open", *rank_pair, needed))


def _prefix_doubling_step(state: DataFrame, prefix_length: int) -> DataFrame:
    """Rank the first ``prefix_length`` symbols of each unresolved suffix by its rank pair."""
    spark = state.sparkSession
    unresolved = state.where("open")
    rank_keys = ["first_half", "second_half"]
    prefixes = unresolved.groupBy(*rank_keys).agg((F.count("*") > 1).alias("shared"))
    ranks = prefixes.orderBy(*rank_keys).withColumn(
        "name", monotonically_increasing_id()
    )
    # Write to Parquet for accurate size statistics. A checkpoint's estimate would square each pass.
    with Folder(spark, get_shared_dir(spark)).draft() as folder:
        ranks.write.parquet(folder.path)
        ranked = salted_join(
            unresolved, spark.read.schema(ranks.schema).parquet(folder.path), rank_keys
        )
        is_unresolved = col("shared") & (col("remaining") >= prefix_length)
        ranked = ranked.withColumns(
            {"path": array_append("path", col("name")), "open": is_unresolved}
        )
        carried_over = state.where("needed AND NOT open")
        return _with_rank_pairs(
            ranked.select(*state.columns).union(carried_over), prefix_length
        )


def _common_path_prefix_length(left: Column, right: Column) -> Column:
    """Return the number of leading ranks shared by two unequal paths."""
    return (
        array_position(zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False) - 1
    )


def _extend_lcp(pairs: DataFrame) -> DataFrame:
    """Add the known match length ``step`` to ``lcp``: n shared ranks imply 2^(n-1) symbols."""
    current, previous = col("one"), col("other")
    paths_equal = current["path"].eqNullSafe(previous["path"])
    shared_ranks = coalesce(
        _common_path_prefix_length(current["path"], previous["path"]), lit(0)
    )
    step = when(paths_equal, current["remaining"]).otherwise(
        F.pow(2, shared_ranks - 1).cast("int")
    )
    is_exhausted = col("step") == least(current["remaining"], previous["remaining"])
    return pairs.withColumn("step", step).withColumns(
        {"lcp": col("lcp") + col("step"), "done": is_exhausted | (col("step") <= 1)}
    )


def _advance_suffix(pairs: DataFrame, side: str, suffixes: DataFrame) -> DataFrame:
    """Replace one side of each pair with the suffix that starts ``step`` symbols later."""
    next_offset = (col(f"{side}.offset") + col("step")).alias("offset")
    keyed_pairs = pairs.withColumn(
        "place", struct(f"{side}.sequence", next_offset)
    ).drop(side)
    lookup = suffixes.select(
        struct(*_SUFFIX_COLUMNS[:2]).alias("place"),
        struct(*_SUFFIX_COLUMNS).alias(side),
    )
    return keyed_pairs.join(lookup, "place").drop("place")


def _find_deepest_lcp_intervals(suffix_array: DataFrame, block_rows: int) -> DataFrame:
    """Return the depth of each suffix's innermost LCP interval that contains an earlier suffix.

    Each block resolves the intervals it fully contains. The few suffixes whose intervals reach a
    block boundary are regrouped into progressively larger blocks, until one block spans the array.
    """
    if block_rows < 2:
        raise ValueError("a block needs at least two rows")
    num_suffixes, resolved = suffix_array.count(), []
    rows = suffix_array.withColumns({"length": lit(0), "at_edge": lit(True)})
    schema = rows.schema.toNullable()

    def scan(block: pa.Table) -> pa.Table:
        return _scan_block(block).cast(to_arrow_schema(schema))

    for level in count(1):
        blocks = rows.groupBy(
            expr(f"(position - 1) DIV {block_rows**level}").alias("block")
        )
        rows = checkpointed(blocks.applyInArrow(scan, schema))
        if block_rows**level >= num_suffixes:
            return reduce(DataFrame.union, resolved, rows).select(
                "sequence", "offset", "length"
            )
        resolved.append(rows.where("NOT at_edge"))
        rows = rows.where("at_edge")


def _scan_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("position")
    corpus_order = pc.sort_indices(
        block, [("sequence", "ascending"), ("offset", "ascending")]
    )
    corpus_ranks = np.argsort(corpus_order.to_numpy())
    lcp = block["lcp"].to_numpy().copy()
    left_lcp, unresolved_left = _lcp_with_nearest_earlier(corpus_ranks, lcp)
    right_lcp, unresolved_right = _lcp_with_nearest_earlier(
        corpus_ranks[::-1], np.append(1, lcp[:0:-1])
    )
    at_edge = unresolved_left | unresolved_right[::-1]
    at_edge[[0, -1]] = True
    edge_indices = np.flatnonzero(at_edge)
    if len(edge_indices) > 1:
        lcp[edge_indices[1:]] = np.minimum.reduceat(lcp, edge_indices[:-1] + 1)
    length = np.maximum.reduce([block["length"].to_numpy(), left_lcp, right_lcp[::-1]])
    key_columns = {name: block[name] for name in ("position", "sequence", "offset")}
    return pa.table({**key_columns, "lcp": lcp, "length": length, "at_edge": at_edge})


def _lcp_with_nearest_earlier(
    corpus_ranks: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each suffix's LCP with the nearest earlier suffix to its left, via a monotonic stack.

    Also flag suffixes that have no such neighbour but share a prefix across the left boundary.
    """
    lengths = np.zeros(len(corpus_ranks), np.int32)
    unresolved = np.zeros(len(corpus_ranks), bool)
    stack: list[tuple[int, int]] = []
    for row, (rank, min_lcp) in enumerate(zip(corpus_ranks.tolist(), lcp.tolist())):
        while stack and stack[-1][0] > rank:
            min_lcp = min(min_lcp, stack.pop()[1])
        if stack:
            lengths[row] = min_lcp
        else:
            unresolved[row] = min_lcp > 0
        stack.append((rank, min_lcp))
    return lengths, unresolved
