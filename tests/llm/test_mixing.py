"""Tests for source targets, full epochs and weighted sampling against a sequential reference."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, expr, lit, shiftrightunsigned, xxhash64

from tests.llm.corpora import (
    documents,
    junk,
    make_edge_case_documents,
    prose,
    split_words,
)
from tickerloom.llm.mixing import (
    MixConfig,
    round_robin_weights,
    mix_documents,
    mix_plan,
    named_weights,
    prose_weight,
)
from tickerloom.llm.queries import TRAINING_MIX, read_table, source_mix


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"B": 10, "a": 300, "é": 110, None: 580}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    plan_df = mix_plan(documents(spark, rows), TRAINING_MIX)
    # 1,500 words are allocated by weights 3, 1, 2, 3; "B" and "é" are capped at twice their size.
    assert {row.source: row.target for row in plan_df.collect()} == {
        "B": 20,
        "a": 315,
        "é": 220,
        None: 945,
    }


def test_source_mix_matches_sequential_reference(spark, medium_dir):
    bits = shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 12).alias("bits")
    weighted_df = read_table(spark, medium_dir, "documents").select(
        "*", bits, prose_weight().alias("weight")
    )
    docs_by_source = defaultdict(list)
    for row in weighted_df.collect():
        sampling_key = -math.log((row.bits + 0.5) / 2**52) / row.weight
        docs_by_source[row.source].append(
            (sampling_key, row.doc_id, len(split_words(row.text)))
        )
    plan_df = source_mix(spark, medium_dir)
    plan = {row.doc_id: row for row in plan_df.collect()}
    targets = {row.source: row.target for row in plan.values()}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in plan.values())
    )
    for source, docs in docs_by_source.items():
        total = sum(size for *_, size in docs)
        epochs, remaining = divmod(targets[source], total)
        for _, doc_id, size in sorted(docs):
            row = plan[doc_id]
            assert (row.size, row.source_size, row.taken) == (
                size,
                total,
                size * (epochs + (size / 2 < remaining)),
            )
            assert row.copies <= 2
            remaining -= size


def test_samples_documents_in_proportion_to_weight(spark):
    config = MixConfig(
        round_robin_weights(1),
        total_share=0.05,
        quality=lambda: 1 + 3 * (col("doc_id") % 2),
    )
    mixed = mix_documents(
        documents(spark, [(n, "word") for n in range(8000)]), config
    ).collect()
    assert len(mixed) == 400
    assert sum(row.doc_id % 2 for row in mixed) / 400 == pytest.approx(0.8, abs=0.06)


def test_excludes_unlisted_sources_and_ranks_invalid_quality_weights_last(spark):
    quality = array(*map(lit, [None, float("nan"), -1.0, 0.0, float("inf"), 1.0]))[
        col("doc_id") % 6
    ]
    config = MixConfig(
        named_weights({"kept": 1}), total_share=2 / 8, quality=lambda: quality
    )
    rows = [
        *((n, "word", "kept") for n in range(6)),
        (10, "word", "other"),
        (11, "word", None),
    ]
    mixed = mix_documents(documents(spark, rows), config).collect()
    assert sorted(row.doc_id for row in mixed) == [4, 5]


def test_quality_weight_can_use_columns_that_collide_with_internal_names(spark):
    df = documents(
        spark, [(n, "word " * (1 + n % 3), "abc"[n % 3]) for n in range(900)]
    )
    df = df.withColumns(
        dict.fromkeys(["draw", "last_key", "pool"], 1 + col("doc_id") % 7)
    )
    config = MixConfig(
        round_robin_weights(3, 1, 2),
        1.1,
        quality=lambda: expr("draw * last_key * pool"),
    )
    planned_copies = Counter(
        {row.doc_id: row.copies for row in mix_plan(df, config).collect()}
    )
    assert set(planned_copies.values()) == {0, 1, 2}
    assert (
        Counter(row.doc_id for row in mix_documents(df, config).collect())
        == planned_copies
    )


def test_prose_has_higher_weight_than_junk(spark):
    rows = enumerate([prose(0, 200), junk(0, 200), junk(1, 200), junk(2, 200)])
    good, *bad = (
        row[0] for row in documents(spark, rows).select(prose_weight()).collect()
    )
    assert good > 2 * max(bad)


def test_mixing_edge_case_rows_follows_plan_and_preserves_columns(spark):
    edge_cases_df = make_edge_case_documents(spark)
    plan = mix_plan(edge_cases_df, TRAINING_MIX).collect()
    mixed_df = mix_documents(edge_cases_df, TRAINING_MIX)
    assert len(plan) == 12
    assert {row.doc_id for row in plan if not row.copies} == {0, 1, 2}
    assert mixed_df.columns == edge_cases_df.columns
    rows = mixed_df.collect()
    assert set(rows) <= set(edge_cases_df.collect())
    planned_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in rows) == planned_copies


def test_empty_corpus_returns_empty_plan(spark):
    assert mix_plan(documents(spark, []), TRAINING_MIX).collect() == []


@pytest.mark.parametrize(("share", "copies"), [(1.4, 1), (1.6, 2)])
def test_rows_tied_at_cutoff_get_same_copy_count(spark, share, copies):
    tied_df = documents(spark, [(1, prose(1, 10))] * 8)
    plan = mix_plan(tied_df, MixConfig(round_robin_weights(1), share)).collect()
    assert [row.copies for row in plan] == [copies] * 8
