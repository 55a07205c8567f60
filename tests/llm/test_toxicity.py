"""Tests for GRU gradients and the toxicity classifier's held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, make_edge_case_documents, prose, split_words
from tickerloom.llm import gru
from tickerloom.llm.queries import read_table, toxicity_scores
from tickerloom.llm.toxicity import (
    ToxicityConfig,
    EncodedBatch,
    fit_toxicity_model,
    toxicity_score,
    train,
)
from tickerloom.session import create_literal_df

# Made-up insults with a common stem.
TOXIC_WORDS = ("zwyxqo", "zwyxqel", "zwyxqish", "zwyxqard")
SHORT_TRAINING_CONFIG = ToxicityConfig(steps=80)


def insulting(seed: int, insults=TOXIC_WORDS) -> str:
    rng = random.Random(seed)
    words = prose(seed, 120).split()
    words.insert(rng.randrange(120), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    texts = [
        *map(insulting, range(100)),
        *(prose(seed, 120) for seed in range(100, 400)),
    ]
    return train(pa.array(texts), np.repeat([1, 0], [100, 300]), SHORT_TRAINING_CONFIG)


def reference_logit(weights: gru.Weights, window: np.ndarray, word_count: int) -> float:
    """Compute one window's logit with the textbook GRU equations, looping over directions and steps."""
    direction_states = []
    for direction, order in enumerate((1, -1)):
        w, u, b = (
            np.split(weights[name][direction], 3)
            for name in ("input", "recurrent", "bias")
        )
        state, states = np.zeros(len(u[0])), []
        for x in window[::order]:
            gates = [w[gate] @ x + u[gate] @ state + b[gate][:, 0] for gate in (0, 1)]
            update, reset = 1 / (1 + np.exp(-np.array(gates)))
            candidate = np.tanh(w[2] @ x + b[2][:, 0] + reset * (u[2] @ state))
            states.append(state := (1 - update) * state + update * candidate)
        direction_states.append(states[::order])
    hidden = np.hstack(direction_states)[:word_count]
    attention = np.exp(hidden @ weights["attention"])
    return (
        attention @ hidden @ weights["output"] / attention.sum()
        + weights["output_bias"][0]
    )


def test_score_matches_max_reference_logit_across_windows(model):
    texts = [insulting(1), prose(2, 90), prose(3, 5), TOXIC_WORDS[0]]
    window_size = model.design.window
    for text, score in zip(texts, model.probabilities(pa.array(texts))):
        word_batches = (
            EncodedBatch.of(pa.array([word]), model.design)
            for word in split_words(text)
        )
        vectors = np.array([model.vectors(batch)[0] for batch in word_batches])
        last_start = max(len(vectors) - window_size, 0)
        padded = np.pad(vectors, [(0, window_size), (0, 0)])
        starts = [*range(0, last_start, model.design.stride), last_start]
        max_logit = max(
            reference_logit(model.weights, padded[start:][:window_size], len(vectors))
            for start in starts
        )
        assert np.log(score / (1 - score)) == pytest.approx(max_logit, abs=1e-3)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(np.float64) for name, w in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    gradients, d_inputs = gru.backward(
        weights, gru.forward(weights, inputs, mask, True), d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(gru.forward(weights, inputs, mask).logits @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize("length", [0, 1, 32, 33, 56, 57, 500])
def test_windows_overlap_and_cover_every_word(length):
    text = " ".join(f"w{index}" for index in range(length))
    windows = [
        set(column) - {-1}
        for column in EncodedBatch.of(pa.array([text]), ToxicityConfig()).windows.T
    ]
    assert set().union(*windows) == set(range(length))
    assert all(len(left & right) >= 8 for left, right in zip(windows, windows[1:]))


def test_generalises_to_unseen_texts_and_spellings(model):
    toxic = [insulting(seed, [*TOXIC_WORDS, "Zwyxqums!"]) for seed in range(1000, 1100)]
    clean = [prose(seed, 120) for seed in range(1100, 1200)]
    assert (model.probabilities(pa.array(toxic)) >= 0.7).mean() >= 0.95
    assert (model.probabilities(pa.array(clean)) < 0.7).mean() >= 0.98


def test_detects_single_insult_at_either_end_of_long_text(model):
    long_text = prose(5000, 50_000)
    scores = model.probabilities(
        pa.array([long_text, f"{long_text} zwyxqo", f"zwyxqo {long_text}"])
    )
    assert (scores >= 0.7).tolist() == [False, True, True]


def test_edge_case_batch_scores_match_single_row_scores(spark, model):
    rows = (
        make_edge_case_documents(spark)
        .withColumn("score", toxicity_score(model))
        .collect()
    )
    assert len(rows) == 12
    for row in rows:
        expected = (
            model.probabilities(pa.array([row.text]))
            if split_words(row.text)
            else [0.0]
        )
        assert row.score == pytest.approx(expected[0], abs=1e-5)
    assert documents(spark, []).select(toxicity_score(model)).collect() == []


@pytest.mark.parametrize(
    ("labels", "max_bytes", "score"),
    [
        ([], 1000, 1 / 2),
        ([(0, 1), (3, None), (None, 1), (60, 0), (60, 0)], 1000, 1 / 3),
        ([(3, 1), (50, 0)], 1000, 2 / 3),
    ],
)
def test_score_falls_back_to_prior_when_a_class_has_no_usable_texts(
    spark, labels, max_bytes, score
):
    labels = create_literal_df(spark, labels, "doc_id bigint, label int")
    fitted = fit_toxicity_model(
        make_edge_case_documents(spark),
        labels,
        max_bytes=max_bytes,
        design=SHORT_TRAINING_CONFIG,
    )
    assert fitted.probabilities(pa.array(["any words"])) == pytest.approx([score])


def test_toxicity_scores_are_accurate_on_held_out_documents(spark, medium_dir):
    scored_df = toxicity_scores(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    assert np.mean([row.predicted == row.toxic for row in rows]) >= 0.93
