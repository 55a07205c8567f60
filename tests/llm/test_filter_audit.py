"""Test the byte transducer against regexes, and the audit against every filter permutation."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.frames import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    make_edge_case_documents,
    prose,
    split_words,
    run_sql_on_frames,
    add_conflicting_columns,
)
from tickerloom.definitions import definition
from tickerloom.llm import byte_transducer
from tickerloom.llm.filter_audit import audit_filters, compute_document_stats
from tickerloom.llm.queries import filter_interactions, read_table
from tickerloom.session import create_literal_df

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
TEXT_FRAGMENTS = [*"aAZ[@#|é日🙂\x00\x1c\x85\xa0 \t\n\x0b\r", "eightchr", "eightchs"]


def plain_counts(text: str) -> tuple[int, ...]:
    words = split_words(text)
    n_uppercase, n_symbols = (
        len(re.findall(pattern, text)) for pattern in ("[A-Z]", "[#$%&*|]")
    )
    return len(text), n_uppercase, n_symbols, len(words), len(set(words))


def run_transducer(texts: list[str]) -> list[tuple[int, ...]]:
    sliced = pa.array(["not part of the batch", *texts])[1:]
    return [
        tuple(row.values()) for row in byte_transducer.text_counts(sliced).to_pylist()
    ]


def reference_filter_audit(
    rows: list[tuple], high_quality_ids: set[int], toxic_ids: set[int]
) -> list[tuple]:
    def get_failed_filters(doc_id: int, text: str) -> set[str]:
        n_chars, n_uppercase, n_symbols, n_words, n_distinct = plain_counts(text)
        is_duplicate = any(
            other_id < doc_id and (other_text or "") == text
            for other_id, other_text, _ in rows
        )
        failure_flags = [
            n_words < 200,
            2 * n_distinct < n_words,
            50 * n_uppercase > n_chars,
            n_symbols,
            is_duplicate,
        ]
        return {name for name, failed in zip("ABCDE", failure_flags) if failed}

    report, shapley = [], Counter()
    for group_key in {source or "" for _, _, source in rows}:
        failures_by_id = {
            n: get_failed_filters(n, text or "")
            for n, text, source in rows
            if (source or "") == group_key
        }
        for order in permutations("ABCDE"):
            remaining = set(failures_by_id)
            for step, name in enumerate(order, 1):
                failing = {n for n in failures_by_id if name in failures_by_id[n]}
                removed = remaining & failing
                remaining = remaining - failing
                exclusive_failures = [n for n in failing if len(failures_by_id[n]) == 1]
                id_sets = [
                    remaining,
                    removed,
                    failing - removed,
                    exclusive_failures,
                    removed & high_quality_ids,
                    removed & toxic_ids,
                ]
                report.append(
                    (group_key, "".join(order), step, *map(len, id_sets), name)
                )
                shapley[group_key, name] += len(removed)
    return sorted((*row, shapley[row[0], name], name) for *row, name in report)


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_transducer_matches_regex_counts(texts):
    assert run_transducer(texts) == list(map(plain_counts, texts))


def test_counts_edge_case_and_long_texts_without_truncation():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        prose(1, 200_000),
        " ".join("y" * 9_000 + suffix for suffix in "aba"),
    ]
    assert run_transducer(texts) == list(map(plain_counts, texts))


def test_distinct_word_count_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        byte_transducer, "scrambled", lambda values: np.zeros(len(values), "u8")
    )
    texts = [
        "a b a\x00 a longer-than-eight-1 longer-than-eight-2 longer-than-eight-1",
        "b a",
        "",
    ]
    assert run_transducer(texts) == list(map(plain_counts, texts))


def test_audit_matches_reference_for_all_filter_orders(spark):
    boundary_texts = [
        prose(1, 199),
        prose(2, 200),
        "a b a b",
        "a b a b a",
        "A" + "b" * 49,
        "A" * 2,
    ]
    texts = [*boundary_texts, None, "", *(junk(n, 150 + 20 * n) for n in range(9))]
    texts += [*texts[::2], *[prose(3, 300)] * 12, (prose(4, 250) + " #").upper()]
    rows = [
        (100 - n, text, ["web", None, "", "news"][n % 4])
        for n, text in enumerate(texts)
    ]
    labels = [
        (n, n % 2, None if n % 5 == 0 else int(n % 3 == 0)) for n in range(70, 120)
    ]
    high_quality_ids, toxic_ids = (
        {row[0] for row in labels if row[column]} for column in (1, 2)
    )
    duplicate_labels_df = create_literal_df(
        spark, [*labels, *labels, (99, 0, 0), (None, 1, 1)], LABEL_SCHEMA
    )
    report_df = audit_filters(
        documents(spark, rows), add_conflicting_columns(duplicate_labels_df)
    )
    assert collect_sorted_rows(report_df) == reference_filter_audit(
        rows, high_quality_ids, toxic_ids
    )


def test_tied_ids_are_not_duplicates_and_null_ids_sort_last(spark):
    rows = [
        (None, "a"),
        (2, "a"),
        (1, "a"),
        (1, "a"),
        (None, "b"),
        (None, "b"),
        (3, None),
        (4, ""),
    ]
    stats_df = compute_document_stats(documents(spark, rows))
    assert stats_df.count() == len(rows)
    assert collect_sorted_rows(stats_df.filter("is_copy").select("doc_id")) == [
        (None,),
        (2,),
        (4,),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark)
    labels_df = create_literal_df(spark, [(60, 1, 1)], LABEL_SCHEMA)
    expected = run_sql_on_frames(
        definition("filter_interactions"), documents=edge_case_df, labels=labels_df
    )
    conflicting_df = edge_case_df.withColumns(
        dict.fromkeys(["part", "words", "digest", "is_copy"], edge_case_df.lang)
    )
    assert_same_rows(audit_filters(conflicting_df, labels_df), expected)
    assert audit_filters(edge_case_df.limit(0), labels_df.limit(0)).collect() == []


def test_supports_custom_filters_and_grouping_column(spark):
    corpus_df = documents(spark, enumerate(["a", "B", "B C"]))
    labels_df = create_literal_df(spark, [], LABEL_SCHEMA)
    report_df = audit_filters(
        corpus_df, labels_df, {"short": "words < 2", "loud": "capitals > 0"}, "lang"
    )
    assert collect_sorted_rows(
        report_df.select("filter_order", "filter", "removed", "shapley")
    ) == [
        ("loud,short", "loud", 2, 3),
        ("loud,short", "short", 1, 3),
        ("short,loud", "loud", 1, 3),
        ("short,loud", "short", 2, 3),
    ]
    with pytest.raises(ValueError, match="from 1 to 7"):
        audit_filters(corpus_df, labels_df, dict.fromkeys("ABCDEFGH", "is_copy"))


def test_query_matches_reference_sql(spark, medium_dir):
    tables = {
        name: read_table(spark, medium_dir, name) for name in ("documents", "labels")
    }
    expected = run_sql_on_frames(definition("filter_interactions"), **tables)
    assert_same_rows(filter_interactions(spark, medium_dir), expected)
