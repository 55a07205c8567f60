"""Test the suffix array and line deduplication against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from os.path import commonprefix

from tests.frames import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_documents, prose
from tickerloom.llm.line_dedup import delete_repeated_runs
from tickerloom.llm.queries import deduplicated_lines, read_table
from tickerloom.llm.suffix_array import (
    find_longest_previous_factors,
    rank_suffixes,
    build_suffix_array,
)
from tickerloom.session import create_literal_df

SEQUENCE_SCHEMA = "sequence int, symbols array<bigint>"


def reference_repeated_runs(sequences: list[list]) -> list[tuple[int, int, int]]:
    runs, seen_suffixes = [], defaultdict(list)
    for sequence_id, symbols in enumerate(sequences):
        for offset, symbol in enumerate(symbols):
            lcp_lengths = (
                len(commonprefix([symbols[offset:], suffix]))
                for suffix in seen_suffixes[symbol]
            )
            runs.append((sequence_id, offset, max(lcp_lengths, default=0)))
            seen_suffixes[symbol].append(symbols[offset:])
    return runs


def reference_line_dedup(texts: list[str]) -> list[str]:
    lines_by_doc = [text.split("\n") for text in texts]
    deleted = set()
    for doc_idx, start, length in reference_repeated_runs(lines_by_doc):
        if "".join(lines_by_doc[doc_idx][start : start + length]).strip():
            deleted.update(
                (doc_idx, line_idx) for line_idx in range(start, start + length)
            )
    return [
        "\n".join(
            line for line_idx, line in enumerate(lines) if (n, line_idx) not in deleted
        )
        for n, lines in enumerate(lines_by_doc)
    ]


def random_sequences(seed: int) -> list[list[int]]:
    rng = random.Random(seed)
    return [rng.choices([-5, 0, 7], [5, 2, 1], k=rng.randrange(25)) for _ in range(30)]


def test_suffix_array_sorts_distinct_suffixes_and_computes_lcp(spark):
    sequences = random_sequences(0)
    suffix_array_df = build_suffix_array(
        rank_suffixes(create_literal_df(spark, enumerate(sequences), SEQUENCE_SCHEMA))
    )
    sorted_suffixes = sorted(
        {tuple(seq[offset:]) for seq in sequences for offset in range(len(seq))}
    )
    expected = [
        (current, len(commonprefix([current, previous])))
        for current, previous in zip(sorted_suffixes, [(), *sorted_suffixes])
    ]
    assert [
        (tuple(sequences[n][offset:]), lcp)
        for _, n, offset, lcp in collect_sorted_rows(suffix_array_df)
    ] == expected


def test_longest_previous_factors_handle_block_boundaries_and_periodic_sequences(spark):
    sequences = [
        *random_sequences(1),
        [1] * 47,
        [1, 2] * 16,
        [3, *[1, 2] * 16],
        [1] * 32,
    ]
    runs_df = find_longest_previous_factors(
        create_literal_df(spark, enumerate(sequences), SEQUENCE_SCHEMA), block_rows=7
    )
    assert collect_sorted_rows(runs_df) == reference_repeated_runs(sequences)


def test_removes_maximal_runs_but_keeps_first_occurrences_and_short_duplicates(spark):
    long_line = "a line that is long enough alone"
    rows = [
        (None, f"{long_line}\nlast of all"),
        (3, f"own\n{long_line}\n}}\nmore\n}}"),
        (1, f"{long_line}\n}}\nfirst part\n\nsecond part"),
        (2, "x\nfirst part\n\nsecond part\ny\nfirst part"),
        (4, "twice within the same text\nz\ntwice within the same text"),
        *((doc_id, long_line) for doc_id in range(10, 300)),
    ]
    actual = {
        row.doc_id: (row.text, row.deleted_runs)
        for row in delete_repeated_runs(documents(spark, rows), min_chars=20).collect()
    }
    assert actual == {
        1: (rows[2][1], []),
        2: ("x\ny\nfirst part", [(1, 3)]),
        3: ("own\nmore\n}", [(1, 2)]),
        4: ("twice within the same text\nz", [(2, 1)]),
        None: ("last of all", [(0, 1)]),
    } | dict.fromkeys(range(10, 300), ("", [(0, 1)]))


def test_removes_short_duplicates_and_keeps_blank_runs_by_default(spark):
    rows = [
        (n, f"first {n}\n \nsecond {n}\nAccept cookies\nthird {n}\n}}")
        for n in range(50)
    ]
    expected = [
        rows[0],
        *((n, f"first {n}\n \nsecond {n}\nthird {n}") for n in range(1, 50)),
    ]
    assert (
        collect_sorted_rows(
            delete_repeated_runs(documents(spark, rows)).select("doc_id", "text")
        )
        == expected
    )


def test_edge_case_rows_without_duplicate_runs_are_unchanged(spark):
    edge_case_df = make_edge_case_documents(spark)
    result_df = delete_repeated_runs(edge_case_df)
    assert result_df.columns == edge_case_df.columns
    assert Counter(result_df.drop("deleted_runs").collect()) == Counter(
        edge_case_df.drop("deleted_runs").collect()
    )
    assert delete_repeated_runs(documents(spark, [])).collect() == []


def test_removes_long_duplicate_as_single_run(spark):
    long_text = prose(1, 100_000, line_words=10)
    result_df = delete_repeated_runs(
        documents(spark, [(1, long_text), (2, f"before\n{long_text}\nafter")])
    )
    assert collect_sorted_rows(result_df.select("doc_id", "text", "deleted_runs")) == [
        (1, long_text, []),
        (2, "before\nafter", [(1, 10_000)]),
    ]


def test_keeps_one_occurrence_of_repeated_line(spark):
    result_df = delete_repeated_runs(
        documents(spark, [(1, "\n".join(["again"] * 3000))])
    )
    assert collect_sorted_rows(result_df.select("text", "deleted_runs")) == [
        ("again", [(1, 2999)])
    ]


def test_query_matches_reference_implementation(spark, medium_dir):
    rows = read_table(spark, medium_dir, "documents").orderBy("doc_id").collect()
    actual = deduplicated_lines(spark, medium_dir).orderBy("doc_id").collect()
    assert [row.text for row in actual] == reference_line_dedup(
        [row.text for row in rows]
    )
