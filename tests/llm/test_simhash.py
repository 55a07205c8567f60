"""Tests for SimHash and pigeonring filtering against bitwise majority and all-pairs references."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import documents, make_edge_case_documents, prose, split_words
from tickerloom.llm.pigeonring import Ring
from tickerloom.llm.queries import read_table, simhash_groups
from tickerloom.llm.simhash import (
    drop_near_duplicates,
    find_group_representatives,
    near_duplicate_groups,
)
from tickerloom.session import create_literal_df


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: list[int], max_distance: int
) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (next_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        < labels
    ).any():
        labels = next_labels
    return labels.tolist()


def test_pigeonring_has_no_false_negatives_within_three_bits():
    ring = Ring(3)
    flips = (bits for size in range(4) for bits in combinations(range(64), size))
    differences = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64)
    found = np.zeros(len(differences), bool)
    for start, mask in ring.keys():
        candidates = np.flatnonzero(differences.view(np.int64) & mask == 0)
        found[
            candidates[
                ring.viable(differences[candidates], np.full(len(candidates), start))
            ]
        ] = True
    assert found.all()


def test_chain_filter_prunes_false_positive_candidates():
    start, mask = next(Ring(3).keys())
    differences = np.random.default_rng(0).integers(0, 2**63, 10_000) & ~mask
    assert len(Ring(3).viable(differences.view(np.uint64), np.full(10_000, start))) < 5


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(3, 512), (3, 32), (5, 512), (0, 512)]
)
def test_dense_clusters_and_chains_match_reference_components(
    spark, max_distance, bucket_rows
):
    rng = random.Random(max_distance)
    centre = rng.getrandbits(64)
    noisy_bits = rng.sample(range(64), 24)
    fingerprints = [
        centre ^ sum(1 << bit for bit in rng.sample(noisy_bits, 4)) for _ in range(700)
    ]
    fingerprints += [centre] * 500 + [rng.getrandbits(64) for _ in range(200)]
    for _ in range(40):
        fingerprints.append(
            fingerprints[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([3, 3, 3, 4])))
        )
    rng.shuffle(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = create_literal_df(
        spark, enumerate(signed), "member bigint, fingerprint bigint"
    )
    representatives = dict(
        find_group_representatives(df, max_distance, bucket_rows).collect()
    )
    assert [
        representatives[value] for value in signed
    ] == reference_connected_components(fingerprints, max_distance)


def test_groups_edge_case_rows(spark):
    edge_cases_df = make_edge_case_documents(spark)
    expected = [
        (
            row.doc_id,
            reference_simhash(row.text),
            row.doc_id if split_words(row.text) else 0,
        )
        for row in edge_cases_df.collect()
    ]
    actual = [
        (n, value % 2**64, group)
        for n, value, group in near_duplicate_groups(edge_cases_df).collect()
    ]
    assert Counter(actual) == Counter(expected)
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_deduplication_keeps_one_full_row_per_group(spark):
    edge_cases_df = make_edge_case_documents(spark)
    near_duplicates_df = documents(
        spark, [(70, prose(50, 60_000).upper() + " more"), (None, prose(61, 40))]
    )
    deduplicated = drop_near_duplicates(
        edge_cases_df.unionByName(near_duplicates_df, allowMissingColumns=True)
    ).collect()
    assert Counter(deduplicated) == Counter(
        {row for row in edge_cases_df.collect() if row.doc_id not in (1, 2)}
    )


def test_simhash_groups_matches_all_pairs_reference(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    fingerprints = [reference_simhash(row.text) for row in rows]
    expected = [
        (row.doc_id, f"{value:016x}", rows[component].doc_id)
        for row, value, component in zip(
            rows, fingerprints, reference_connected_components(fingerprints, 3)
        )
    ]
    assert sorted(map(tuple, simhash_groups(spark, small_dir).collect())) == expected
