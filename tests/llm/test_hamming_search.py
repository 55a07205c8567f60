"""Test that multi-index hashing exactly matches brute-force nearest-neighbour search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.frames import collect_sorted_rows
from tests.llm.corpora import add_conflicting_columns
from tickerloom.llm.hamming_search import find_nearest_codes, plan_segments, sign_code
from tickerloom.llm.queries import hamming_neighbours, read_table
from tickerloom.session import create_literal_df


def brute_force_neighbours(
    signs: dict[int, np.ndarray], query_ids, k: int
) -> list[tuple]:
    neighbours = []
    for query_id in sorted(query_ids):
        candidates = sorted(
            (int((signs[query_id] != s).sum()), n)
            for n, s in signs.items()
            if n != query_id
        )
        neighbours += [
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(candidates[:k], 1)
        ]
    return neighbours


def make_sign_codes_df(spark, rows, bits: int):
    vectors_df = create_literal_df(spark, rows, "id bigint, vector array<double>")
    return vectors_df.withColumn("code", sign_code(col("vector"), bits))


@pytest.mark.parametrize(("bits", "cell_rows"), [(64, 40), (100, 1000), (5, 4)])
def test_handles_clusters_duplicates_and_ties_across_cells(spark, bits, cell_rows):
    rng = np.random.default_rng(bits)
    vectors = rng.normal(size=(600, bits))
    vectors[:200] = vectors[0]
    vectors[200:400] = vectors[200] + 0.2 * vectors[400:]
    codes_df = make_sign_codes_df(spark, enumerate(vectors.tolist()), bits)
    neighbours_df = find_nearest_codes(
        codes_df, codes_df.filter("id % 7 = 0"), bits, 5, cell_rows
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(
        dict(enumerate(vectors > 0)), range(0, 600, 7), 5
    )


def test_outlier_query_expands_to_max_radius(spark):
    vectors = np.random.default_rng(0).normal(2.2, 1, (3000, 64))
    vectors[0] = -1
    codes_df = make_sign_codes_df(spark, enumerate(vectors.tolist()), 64)
    neighbours_df = find_nearest_codes(codes_df, codes_df.filter("id < 2"), 64, 3)
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(
        dict(enumerate(vectors > 0)), [0, 1], 3
    )


def test_handles_edge_case_rows_and_fewer_than_k_neighbours(spark):
    rows = [
        (1, [1, 1]),
        (1, [1, 1]),
        (2, [1, -1]),
        (2, [1, 1]),
        (3, [0, 0]),
        (None, [1, 1]),
    ]
    rows += [(4, None), (5, []), (6, [1, None]), (7, [1, float("nan")]), (8, [1, 1, 1])]
    codes_df = add_conflicting_columns(make_sign_codes_df(spark, rows, 2))
    signs = {1: np.array([1, 1]), 2: np.array([1, 0]), 3: np.array([0, 0])}
    assert collect_sorted_rows(
        find_nearest_codes(codes_df, codes_df, 2, 10)
    ) == brute_force_neighbours(signs, signs, 10)


def test_empty_corpus_or_queries_return_no_neighbours(spark):
    codes_df = make_sign_codes_df(spark, [(1, [1.0]), (2, [1.0])], 1)
    empty_df = make_sign_codes_df(spark, [], 1)
    assert (
        collect_sorted_rows(find_nearest_codes(empty_df, codes_df, 1, 3))
        == collect_sorted_rows(find_nearest_codes(codes_df, empty_df, 1, 3))
        == []
    )


@pytest.mark.parametrize("rows", [0, 500, 10**6, 10**11])
def test_segments_cover_all_bits_with_bounded_slot_bits(rows):
    segments = plan_segments(150, rows, 32_768)
    assert sum(segment.width for segment in segments) == 150
    assert max(segment.slot_bits for segment in segments) <= 16


def test_query_finds_neighbours_for_every_twentieth_embedding(spark, small_dir):
    rows = read_table(spark, small_dir, "embeddings").collect()
    signs = {row.vec_id: np.array(row.embedding) > 0 for row in rows}
    expected = brute_force_neighbours(signs, [n for n in signs if n % 20 == 0], 10)
    assert collect_sorted_rows(hamming_neighbours(spark, small_dir)) == expected


def test_only_compares_embeddings_of_same_dimension(spark, tmp_path):
    rows = [
        (0, [1, 1]),
        (1, [1, -1]),
        (2, [1, 1]),
        (20, [1, 1, 1]),
        (21, [-1, -1, 1]),
        (22, [1]),
    ]
    embeddings_df = create_literal_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    neighbours_df = hamming_neighbours(spark, str(tmp_path))
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 2, 0),
        (0, 2, 1, 1),
        (20, 1, 21, 2),
    ]
