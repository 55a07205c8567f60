"""Audit document filter overlap: what each filter removes, and at what cost, in every ordering.

Each text is read once and reduced to a bitmask of failed filters. All metrics for all orderings are
derived from the document count per bitmask, so no filter runs twice and no text is shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from tickerloom.llm.batches import apply_kernel
from tickerloom.llm.byte_transducer import COUNT_COLUMNS, text_counts
from tickerloom.llm.texts import sanitise_text
from tickerloom.session import checkpointed

# Maps each filter name to its failure condition, in SQL over the count columns and ``is_copy``.
STANDARD_FILTERS = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 2 * code_points",
    "D": "symbols > 0",
    "E": "is_copy",
}

# The report covers every permutation of the filters; seven filters have 5,040 permutations.
MAX_FILTERS = 7


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = STANDARD_FILTERS,
    group_col: str = "source",
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``part`` holds the value of ``group_col``. ``kept`` counts documents remaining after the step
    and ``removed`` those it drops. ``redundant`` counts documents that fail its ``filter`` but were
    dropped earlier, and ``unique_fails`` those that fail only that filter. ``good_lost`` and
    ``toxic_lost`` count removed documents whose ``quality`` or ``toxic`` label is 1. ``shapley`` is
    the filter's removals summed over all orderings. A null condition counts as a pass.

    Rows come from :func:`compute_document_stats`, so duplicate rows are each counted and empty
    input returns an empty DataFrame. An id with multiple label rows has a label if any of them is
    1, and a null id has no labels. Other columns of either DataFrame are ignored.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"give from 1 to {MAX_FILTERS} filters")
    failure_bits = [
        when(expr(condition), 1 << i).otherwise(0)
        for i, condition in enumerate(filters.values())
    ]
    masks_df = compute_document_stats(documents, group_col).select(
        "doc_id", "part", sum(failure_bits).alias("failed")
    )
    # Pre-aggregate so that heavily duplicated or null ids do not skew the join.
    counts_df = masks_df.groupBy(*masks_df.columns).count()
    label_flags_df = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    label_aggs = [
        F.sum(when(col(name), col("count"))).alias(name) for name in ("good", "toxic")
    ]
    mask_counts_df = (
        counts_df.join(label_flags_df, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.sum("count").alias("documents"), *label_aggs)
    )
    return _build_permutation_report(mask_counts_df.fillna(0), list(filters))


def compute_document_stats(
    documents: DataFrame, group_col: str = "source"
) -> DataFrame:
    """Return each row's ``doc_id``, ``part``, full-text ``COUNT_COLUMNS`` and ``is_copy``.

    ``is_copy`` flags rows whose text has the same SHA-256 as a row with a smaller id. Null ids sort
    last, and rows with equal ids are not duplicates of each other. A null in ``text`` or
    ``group_col`` is treated as an empty string.
    """
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    sort_key = struct(
        isnull("doc_id").alias("is_last"), zeroifnull("doc_id").alias("id")
    )
    stats_df = checkpointed(
        documents.select(
            "doc_id",
            coalesce(col(group_col).cast("string"), lit("")).alias("part"),
            apply_kernel(sanitise_text(), lambda: text_counts, schema).alias("counts"),
            unhex(sha2(sanitise_text(), 256)).alias("digest"),
        )
    ).withColumn("place", sort_key)
    canonical_df = stats_df.groupBy("digest").agg(F.min("place").alias("place"))
    # Including the id in the join key spreads duplicates of one text across partitions.
    flagged_df = stats_df.join(
        canonical_df.withColumn("is_copy", lit(False)), ["digest", "place"], "left"
    )
    return flagged_df.select("doc_id", "part", "counts.*", "is_copy").fillna(
        True, "is_copy"
    )


def _build_permutation_report(
    mask_counts_df: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Build the report from the counts per ``part`` and ``failed`` bitmask."""
    groups = collect_list(struct("failed", "documents", "good", "toxic")).alias(
        "groups"
    )
    steps_df = (
        mask_counts_df.groupBy("part")
        .agg(groups)
        .select("*", inline(_steps(filter_names)))
    )

    def sum_where(condition: str, value: str = "g.documents") -> Column:
        return expr(
            f"aggregate(groups, 0L, (sum, g) -> sum + if({condition}, {value}, 0))"
        )

    is_removed = "g.failed & earlier = 0 AND g.failed & own != 0"
    # Among the filters a document fails, each comes first in an equal share of the permutations.
    shapley_weight = f"{math.factorial(len(filter_names))} DIV bit_count(g.failed)"
    metrics = {
        "kept": sum_where("g.failed & (earlier | own) = 0"),
        "removed": sum_where(is_removed),
        "redundant": sum_where("g.failed & earlier != 0 AND g.failed & own != 0"),
        "unique_fails": sum_where("g.failed = own"),
        "good_lost": sum_where(is_removed, "g.good"),
        "toxic_lost": sum_where(is_removed, "g.toxic"),
        "shapley": sum_where(
            "g.failed & own != 0", f"g.documents * ({shapley_weight})"
        ),
    }
    return steps_df.withColumns(metrics).select(
        "part", "filter_order", "step", *metrics, "filter"
    )


def _steps(filter_names: Sequence[str]) -> Column:
    """Return each step of each permutation, with bitmasks for its ``own`` and ``earlier`` filters."""
    separator = "" if all(len(name) == 1 for name in filter_names) else ","
    steps = [
        {
            "filter_order": separator.join(filter_names[i] for i in order),
            "step": position + 1,
            "filter": filter_names[filter_index],
            "own": 1 << filter_index,
            "earlier": sum(1 << i for i in order[:position]),
        }
        for order in permutations(range(len(filter_names)))
        for position, filter_index in enumerate(order)
    ]
    fields = "filter_order: string, step: int, filter: string, own: int, earlier: int"
    return from_json(lit(json.dumps(steps)), f"array<struct<{fields}>>")
