"""Test that hard negative mining with the threshold algorithm exactly matches brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_same_rows
from tests.frames import collect_sorted_rows
from tests.llm.corpora import run_sql_on_frames, add_conflicting_columns
from tickerloom.definitions import definition
from tickerloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tickerloom.llm.queries import read_table, training_triples
from tickerloom.llm.threshold_search import SortedLists
from tickerloom.operators import skew
from tickerloom.session import create_literal_df

SCHEMA = "vec_id bigint, embedding array<double>, label int"
UNBOUNDED_RANGE = np.array([[-(2**62)]]), np.array([[2**62]])


def brute_force_hard_negatives(
    rows: list[tuple], stride: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    vectors = {
        n: [math.floor(config.scale * x) for x in vector] for n, vector, _ in rows
    }
    triples = []
    for anchor, _, anchor_label in (row for row in rows if row[0] % stride == 0):
        scores = {
            n: sum(x * y for x, y in zip(vectors[anchor], vectors[n])) for n in vectors
        }
        ranked = sorted((-scores[n], n, label) for n, _, label in rows if n != anchor)
        for positive in [n for _, n, label in ranked if label == anchor_label][
            : config.positives
        ]:
            low, high = (
                scores[positive] * percent
                for percent in (config.low_percent, config.high_percent)
            )
            negatives = [n for _, n, label in ranked if label != anchor_label]
            hard_negatives = [n for n in negatives if low <= 100 * scores[n] <= high]
            for rank, n in enumerate(hard_negatives[: config.negatives], 1):
                triples.append((anchor, positive, rank, n, scores[positive], scores[n]))
    return sorted(triples)


def collect_hard_negatives(
    spark, rows: list[tuple], stride: int, *mining_args
) -> list[tuple]:
    embeddings_df = add_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA).withColumnRenamed("label", "id")
    )
    embeddings_df = embeddings_df.withColumns(
        {"label": col("id"), "vector": lit("extra")}
    )
    return collect_sorted_rows(
        mine_hard_negatives(embeddings_df, col("vec_id") % stride == 0, *mining_args)
    )


@pytest.mark.parametrize(("width", "scale"), [(1, 3), (3, 2), (40, 256), (4, 10**8)])
def test_handles_ties_duplicates_and_label_skew_across_shards(spark, width, scale):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(400, width))
    vectors[:130] = vectors[0]
    labels = np.maximum(rng.integers(-3, 6, 400), 0)
    rows = list(
        zip(
            rng.permutation(range(-50, 350)).tolist(), vectors.tolist(), labels.tolist()
        )
    )
    expected = brute_force_hard_negatives(rows, 9, MiningConfig(scale))
    assert (
        expected
        and collect_hard_negatives(spark, rows, 9, MiningConfig(scale), 60 * width)
        == expected
    )


def test_joins_high_cardinality_labels_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "CROWDED_ROWS", 10)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    vectors = np.random.default_rng(0).normal(size=(150, 5)).tolist()
    rows = [(n, vector, max(n // 4, 12)) for n, vector in enumerate(vectors)]
    config = MiningConfig(positives=2, negatives=4, low_percent=0, high_percent=100)
    assert collect_hard_negatives(
        spark, rows, 5, config, 100
    ) == brute_force_hard_negatives(rows, 5, config)


def test_search_terminates_early():
    vectors = np.random.default_rng(1).integers(-256, 256, (50_000, 3))
    anchor = np.array([[200, -90, 40]])
    index = SortedLists(vectors)
    *_, rows, _ = index.best(
        anchor, *UNBOUNDED_RANGE, np.ones((1, len(vectors)), bool), k=5
    )
    assert rows.tolist() == np.argsort(-vectors @ anchor[0], kind="stable")[:5].tolist()
    assert index.rows_scored < len(vectors) / 5


@pytest.mark.parametrize("sign", [1, -1])
def test_search_continues_when_threshold_equals_kth_score(sign):
    index = SortedLists(np.full((500, 2), 7))
    *_, rows, _ = index.best(
        np.array([[sign, sign]]), *UNBOUNDED_RANGE, np.ones((1, 500), bool), k=3
    )
    assert rows.tolist() == [0, 1, 2]


def test_score_range_bounds_are_inclusive(spark):
    scores = {0: (1, 0), 1: (100, 0), 2: (96, 1), 3: (95, 1), 4: (50, 1), 5: (49, 1)}
    scores |= {6: (0, 0), 7: (0, 1), 8: (-100, 0), 9: (-70, 1)}
    rows = [(n, [score / 256], label) for n, (score, label) in scores.items()]
    expected = [(0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 50), (0, 6, 1, 7, 0, 0)]
    assert collect_hard_negatives(spark, rows, 100) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (0, [1, 1], 0),
        (1, [1, 0.5, 9], 0),
        (2, [1], 1),
        (3, [], 0),
        (4, [0, 0], 1),
    ]
    valid_rows += [(5, [0.6] * 3000, 1)]
    invalid_rows = [
        (None, [1, 0], 1),
        (6, None, 1),
        (7, [1, 0], None),
        (8, [1, None], 1),
        (9, [1e30], 1),
    ]
    invalid_rows += [
        (10, [1, math.nan], 1),
        (11, [1, -math.inf], 1),
        valid_rows[0],
        (2, [5, 5], 2),
    ]
    expected = brute_force_hard_negatives(valid_rows, 1)
    assert (
        expected
        and collect_hard_negatives(spark, valid_rows + invalid_rows, 1) == expected
    )
    assert (
        collect_hard_negatives(spark, [], 1)
        == collect_hard_negatives(spark, valid_rows[:2], 1)
        == []
    )


def test_query_matches_reference_sql(spark, medium_dir):
    embeddings_df = read_table(spark, medium_dir, "embeddings")
    expected = run_sql_on_frames(
        definition("training_triples"), embeddings=embeddings_df
    )
    assert expected.num_rows
    assert_same_rows(training_triples(spark, medium_dir), expected)
