"""Tests for the additive quality model, feature extraction and training label selection."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    junk,
    make_edge_case_documents,
    prose,
    split_words,
    add_conflicting_columns,
)
from tickerloom.llm.additive_model import (
    BoostingConfig,
    _fit_univariate_tree,
    _fit_interaction_tree,
    fit,
)
from tickerloom.llm.labelled import sample_labelled_documents, get_training_labels
from tickerloom.llm.quality import fit_quality_model, quality_score
from tickerloom.llm.queries import quality_scores, read_table
from tickerloom.llm.text_features import FEATURES, extract_text_features
from tickerloom.session import create_literal_df

LABEL_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (prose if n % 2 else junk)(n, 30 + n)) for n in range(200)]
    labels_df = create_literal_df(spark, [(n, n % 2) for n in range(200)], LABEL_SCHEMA)
    return fit_quality_model(add_conflicting_columns(documents(spark, rows)), labels_df)


def test_text_features_match_hand_computed_values():
    text = "Go go go go go.\n\nA1 #!\nA1 #!"
    features = dict(
        zip(FEATURES, extract_text_features(pa.array(["go go", text, ""]))[1])
    )
    assert features == pytest.approx(
        {
            "letter_share": 9 / 28,
            "capital_share": 3 / 28,
            "digit_share": 2 / 28,
            "space_share": 9 / 28,
            "punctuation_share": 1 / 28,
            "exclamation_share": 2 / 28,
            "symbol_share": 2 / 28,
            "words": 9,
            "mean_word_length": 19 / 9,
            "word_length_spread": 8**0.5 / 9,
            "short_word_share": 1,
            "word_variety": np.log(6) / np.log(10),
            "top_word_share": 3 / 9,
            "stutter_share": 2 / 9,
            "repeated_trigram_share": 0,
            "words_per_line": 3,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 1,
        }
    )
    repeated_trigram_share = extract_text_features(pa.array(["a b c a b c a"]))[
        0, FEATURES.index("repeated_trigram_share")
    ]
    assert repeated_trigram_share == 2 / 7


def test_main_effects_fit_interval_and_interaction_requires_pairwise_terms():
    rows = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    interval_labels = abs(rows[:, 0]) < 0.4
    interaction_labels = rows[:, 1] * rows[:, 3] > 0

    def compute_accuracy(labels: np.ndarray, pairs: int) -> float:
        fitted = fit(
            rows[:3000], labels[:3000].astype(int), BoostingConfig(pairs=pairs)
        )
        return ((fitted.probabilities(rows[3000:]) >= 0.5) == labels[3000:]).mean()

    assert compute_accuracy(interval_labels, pairs=0) > 0.98
    assert compute_accuracy(interaction_labels, pairs=0) < 0.6
    assert compute_accuracy(interaction_labels, pairs=1) > 0.95


def test_classifies_unseen_documents_using_full_text(model):
    good = [prose(seed, 100) for seed in range(500, 530)] + [prose(1, 50_000)]
    bad = [junk(seed, 100) for seed in range(500, 530)] + [
        f"{prose(1, 2000)} {junk(1, 50_000)}"
    ]
    assert (model.probabilities(extract_text_features(pa.array(good))) >= 0.5).all()
    assert (model.probabilities(extract_text_features(pa.array(bad))) < 0.5).all()


def test_edge_case_batch_scores_match_single_row_scores(spark, model):
    rows = (
        make_edge_case_documents(spark)
        .withColumn("score", quality_score(model))
        .collect()
    )
    assert len(rows) == 12
    for row in rows:
        expected = model.probabilities(
            extract_text_features(pa.array([row.text or ""]))
        )[0]
        assert row.score == (expected if split_words(row.text) else 0)
    assert documents(spark, []).select(quality_score(model)).collect() == []


def test_score_defaults_to_half_without_training_data(spark):
    fitted = fit_quality_model(
        documents(spark, []),
        create_literal_df(spark, [(1, 1), (None, 0)], LABEL_SCHEMA),
    )
    assert fitted.probabilities(extract_text_features(pa.array(["any words"]))) == [0.5]


def test_sample_is_bounded_and_excludes_held_out_and_invalid_labels(spark):
    labels = [(n, n % 2) for n in range(100)] * 2 + [(None, 1), (100, None), (101, 7)]
    train_labels_df = get_training_labels(
        create_literal_df(spark, labels, "doc_id bigint, good int"), "good"
    )
    docs_df = documents(spark, [(n, str(n)) for n in range(102)] * 2)
    sampled_ids = {
        int(row.text)
        for row in sample_labelled_documents(docs_df, train_labels_df, 100).collect()
    }
    assert sampled_ids == {
        n for n in range(100) if zlib.crc32(str(n).encode()) % 3 != 1
    }
    assert sorted(
        row.label
        for row in sample_labelled_documents(docs_df, train_labels_df, 2).collect()
    ) == [0, 0, 1, 1]


def test_quality_scores_are_accurate_on_held_out_documents(spark, medium_dir):
    scored_df = quality_scores(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.97


def test_logit_is_intercept_plus_one_lookup_per_term():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(300, 3))
    fitted = fit(
        rows, (rows[:, 0] * rows[:, 1] > rows[:, 2]).astype(int), BoostingConfig(10, 5)
    )
    for row, probability in zip(2 * rows, fitted.probabilities(2 * rows)):
        logit = fitted.intercept
        for term in fitted.terms:
            bins = [
                sum(edges < row[feature])
                for feature, edges in zip(term.features, term.edges)
            ]
            logit += term.table[tuple(bins)]
        assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


@pytest.mark.parametrize("seed", range(10))
def test_tree_gain_matches_exhaustive_split_search(seed):
    rng = np.random.default_rng(seed)
    hist_2d = np.stack([rng.normal(size=(5, 5)), rng.uniform(0.1, 3, (5, 5))])

    def gain(*leaves: np.ndarray) -> float:
        return sum(leaf[0].sum() ** 2 / (leaf[1].sum() + 1) for leaf in leaves)

    hist_1d = hist_2d[:, 0]
    first_split = max(range(6), key=lambda split: gain(*np.split(hist_1d, [split], 1)))
    best_gain = max(
        gain(*np.split(hist_1d, sorted([first_split, split]), 1)) for split in range(6)
    )
    assert hist_1d[0] @ _fit_univariate_tree(hist_1d, 3) == pytest.approx(best_gain)
    best_gain = max(
        gain(
            *np.split(grid[:, :split], [upper], 2),
            *np.split(grid[:, split:], [lower], 2),
        )
        for grid in (hist_2d, hist_2d.transpose(0, 2, 1))
        for split, upper, lower in product(range(6), repeat=3)
    )
    assert (hist_2d[0] * _fit_interaction_tree(hist_2d)).sum() == pytest.approx(
        best_gain
    )
