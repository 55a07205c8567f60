"""A toxicity classifier that runs a recurrent network over overlapping windows of a text.

Each word has two learnt embeddings: one for the word itself and one pooled from its character
n-grams, which generalises to unseen spellings. A text's score is the maximum over its windows.
Labels do not locate the toxic span, so each training step likewise uses only the highest-scoring
window of each text.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from tickerloom.llm import gru
from tickerloom.llm.batches import (
    DictionaryEncodedTokens,
    apply_kernel,
    flatten_string_bytes,
    slice_batches,
    scrambled,
    sigmoid,
    spread,
)
from tickerloom.llm.labelled import sample_labelled_documents
from tickerloom.llm.texts import WORD_PATTERN, sanitise_text
from tickerloom.session import checkpointed

TOXICITY_THRESHOLD = 0.7
EXAMPLES_PER_CLASS = 4_000
MAX_TRAINING_BYTES = 48_000_000

_NGRAM_BYTES = 5
_PUNCTUATION = string.punctuation + "“”‘’«»¿¡…"
_WINDOWS_PER_BATCH = 1_024

# For this fraction of the steps, train on the window containing the highest-scoring word. An
# untrained network may rank that window last, and would then never learn from it.
_WARM_UP_FRACTION = 0.25


@dataclass(frozen=True)
class ToxicityConfig:
    """Architecture and training hyperparameters. ``window`` and ``stride`` are in words."""

    window: int = 32
    stride: int = 24
    buckets: int = 1 << 19
    embedding: int = 4
    hidden: int = 8
    steps: int = 300
    texts_per_class: int = 16
    learning_rate: float = 0.02
    embedding_rate: float = 10.0
    word_dropout: float = 0.1
    input_noise: float = 0.3
    label_noise: float = 0.02
    seed: int = 0


class EncodedBatch(NamedTuple):
    """A batch of texts encoded as embedding table indices and sliding windows of word ids.

    ``windows`` has one column per window, padded with -1 past the end of a short text.
    """

    word_rows: np.ndarray
    gram_rows: np.ndarray
    grams_per_word: np.ndarray
    windows: np.ndarray
    text_of: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, design: ToxicityConfig) -> EncodedBatch:
        """Encode texts without truncation. Each text's last window ends at its last word."""
        words = DictionaryEncodedTokens.words(texts)
        word_counts = np.bincount(words.text_of, minlength=len(texts))
        last_starts = np.maximum(word_counts - design.window, 0)
        text_ids, window_idx = spread(
            -(-last_starts // design.stride) + (word_counts > 0)
        )
        offsets = np.minimum(window_idx * design.stride, last_starts[text_ids])
        offsets = offsets + np.arange(design.window)[:, None]
        word_ids = words.numbers.take(
            offsets + (np.cumsum(word_counts) - word_counts)[text_ids], mode="clip"
        )
        windows = np.where(offsets < word_counts[text_ids], word_ids, -1)
        return cls(
            *_hash_word_features(words.distinct, design.buckets), windows, text_ids
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A GRU classifier with hashed word and n-gram embeddings."""

    design: ToxicityConfig
    embeddings: np.ndarray
    weights: gru.Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum window probability of each non-null text, or 0 if it has no words."""
        batch = EncodedBatch.of(texts, self.design)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_logits, batch.text_of, self.logits(self.vectors(batch), batch.windows)
        )
        return sigmoid(max_logits)

    def vectors(self, batch: EncodedBatch) -> np.ndarray:
        """Concatenate word and max-pooled n-gram embeddings per distinct word; add a padding row."""
        starts = np.cumsum(batch.grams_per_word) - batch.grams_per_word
        pooled = np.maximum.reduceat(
            self.embeddings.take(batch.gram_rows, axis=0), starts
        )
        vectors = np.hstack([self.embeddings.take(batch.word_rows, axis=0), pooled])
        return np.pad(vectors, [(0, 1), (0, 0)])

    def logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Compute the logit of every window, in chunks of bounded size."""
        chunks = np.array_split(
            windows, windows.shape[1] // _WINDOWS_PER_BATCH + 1, axis=1
        )
        traces = (
            gru.forward(self.weights, vectors.take(chunk, axis=0), chunk >= 0)
            for chunk in chunks
        )
        return np.concatenate([trace.logits for trace in traces])


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = EXAMPLES_PER_CLASS,
    max_bytes: int = MAX_TRAINING_BYTES,
    design: ToxicityConfig = ToxicityConfig(),
) -> ToxicityModel:
    """Train on at most ``max_per_class`` documents per ``label``, joined on ``doc_id``.

    Full texts are collected in sampling order, skipping those that have no words or would push
    the total size over ``max_bytes``.
    """
    sample = checkpointed(
        sample_labelled_documents(documents, labels, max_per_class).filter(
            col("text").rlike(WORD_PATTERN)
        )
    )
    skipped_keys = []
    for sample_key, size in sorted(
        sample.select("draw", octet_length("text")).collect()
    ):
        if size > max_bytes:
            skipped_keys.append(sample_key)
        else:
            max_bytes -= size
    examples = sample.filter(~col("draw").isin(skipped_keys)).toArrow().sort_by("draw")
    return train(
        examples["text"].combine_chunks(), examples["label"].to_numpy(), design
    )


def toxicity_score(model: ToxicityModel, text_column: str = "text") -> Column:
    """Return the probability that any part of a text is toxic, or 0 if it is null or has no words.

    Each text is scored independently and in full, so other columns, ties and duplicate rows have no
    effect. The result is a column expression, so it causes no name collisions and adds no rows.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return apply_kernel(sanitise_text(text_column), lambda: score, "double")


def train(
    texts: pa.Array, labels: np.ndarray, design: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit a model by gradient descent on class-balanced batches. Every text must contain a word.

    If either class is missing, the model predicts the smoothed proportion of label 1.
    """
    rng = np.random.default_rng(design.seed)
    weights = gru.init_weights(2 * design.embedding, design.hidden, rng)
    model = ToxicityModel(
        design, np.zeros((2 * design.buckets, design.embedding), np.float32), weights
    )
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        weights["output"][:] = 0
        weights["output_bias"][:] = np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        )
        return model
    model.embeddings[:, 0] = _toxic_log_ratios(
        *[_document_frequencies(texts.take(rows), design) for rows in class_indices]
    )
    optimiser = gru.Adam(weights)
    for step in range(design.steps):
        batch_indices = np.concatenate(
            [rng.choice(rows, design.texts_per_class) for rows in class_indices]
        )
        batch = EncodedBatch.of(texts.take(batch_indices), design)
        _train_step(
            model, optimiser, batch, labels[batch_indices], step / design.steps, rng
        )
    return model


def _train_step(
    model: ToxicityModel,
    optimiser: gru.Adam,
    batch: EncodedBatch,
    labels: np.ndarray,
    progress: float,
    rng: np.random.Generator,
) -> None:
    """Take a gradient step on the log loss of each text's top window. ``progress`` is 0 to 1."""
    design = model.design
    vectors = model.vectors(batch)
    lr_scale = min(1.0, 2 * (1 - progress))
    # Word dropout forces the network to use the character n-gram embeddings too.
    is_dropped = rng.random(len(vectors)) < design.word_dropout
    vectors[is_dropped, : design.embedding] = 0
    if progress < _WARM_UP_FRACTION:
        window_scores = (
            vectors[:, :: design.embedding].sum(axis=1)[batch.windows].max(axis=0)
        )
    else:
        window_scores = model.logits(vectors, batch.windows)
    sort_order = np.lexsort((window_scores, batch.text_of))
    top_windows = batch.windows[:, sort_order[np.bincount(batch.text_of).cumsum() - 1]]
    # Adding input noise and modelling label noise both reduce overfitting.
    inputs = rng.normal(vectors[top_windows], design.input_noise).astype(np.float32)
    trace = gru.forward(model.weights, inputs, top_windows >= 0, keep=True)
    label_log_odds = np.log(1 / design.label_noise - 1) * (2 * labels - 1)
    errors = sigmoid(trace.logits) - sigmoid(trace.logits + label_log_odds)
    d_logits = errors.astype(np.float32) / len(labels)
    gradients, d_inputs = gru.backward(model.weights, trace, d_logits)
    optimiser.step(gradients, lr_scale * design.learning_rate)

    updates = np.zeros_like(vectors)
    np.add.at(updates, top_windows, -lr_scale * design.embedding_rate * d_inputs)
    updates[is_dropped, : design.embedding] = 0
    word_updates, pooled_updates = np.hsplit(updates[:-1], 2)
    word_ids, _ = spread(batch.grams_per_word)
    has_update = pooled_updates.any(axis=1)[word_ids]
    word_ids = word_ids[has_update]
    ngram_rows = batch.gram_rows[has_update]
    is_max = model.embeddings[ngram_rows] == vectors[word_ids, design.embedding :]
    np.add.at(model.embeddings, ngram_rows, pooled_updates[word_ids] * is_max)
    np.add.at(model.embeddings, batch.word_rows, word_updates)


def _hash_word_features(
    words: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash words and their n-grams to embedding rows, ignoring case and surrounding punctuation."""
    normalised = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION).cast(pa.string())
    data, sizes = flatten_string_bytes(
        pc.ascii_rpad(
            pc.binary_join_element_wise(" ", normalised, " ", ""), _NGRAM_BYTES
        )
    )
    counts = sizes - _NGRAM_BYTES + 1
    word_ids, offsets = spread(counts)
    starts = (np.cumsum(sizes) - sizes)[word_ids] + offsets
    ngram_hashes = scrambled(
        sum(data[starts + n].astype(np.int64) << 8 * n for n in range(_NGRAM_BYTES))
    )
    word_hashes = np.add.reduceat(ngram_hashes, np.cumsum(counts) - counts)
    return (
        (word_hashes % num_buckets).astype(np.int64),
        (ngram_hashes % num_buckets).astype(np.int64) + num_buckets,
        counts,
    )


def _document_frequencies(texts: pa.Array, design: ToxicityConfig) -> np.ndarray:
    """Count the texts that use each row of the embedding table."""
    table_size = 2 * design.buckets
    frequencies = np.zeros(table_size, np.int64)
    for batch in slice_batches([texts]):
        word_ids, text_ids, vocabulary = DictionaryEncodedTokens.words(batch)
        word_rows, ngram_rows, counts = _hash_word_features(vocabulary, design.buckets)
        token_idx, offsets = spread(counts[word_ids])
        ngram_keys = (
            text_ids[token_idx] * table_size
            + ngram_rows[(np.cumsum(counts) - counts)[word_ids[token_idx]] + offsets]
        )
        keys = np.sort(
            np.append(text_ids * table_size + word_rows[word_ids], ngram_keys)
        )
        np.add.at(frequencies, keys[np.diff(keys, prepend=-1) > 0] % table_size, 1)
    return frequencies


def _toxic_log_ratios(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Return each feature's toxic-to-clean log rate ratio, floored at 0 and scaled by significance.

    Used to initialise the first component of each embedding.
    """
    toxic_share = toxic.sum() / (toxic.sum() + clean.sum())
    total = np.maximum(clean + toxic, 1)
    llr = toxic * np.log(np.maximum(toxic, 1) / (total * toxic_share))
    llr += clean * np.log(np.maximum(clean, 1) / (total * (1 - toxic_share)))
    log_ratio = np.log((toxic / toxic_share + 1) / (clean / (1 - toxic_share) + 1))
    # Multiple-testing correction: the largest log-likelihood ratio (LLR) expected by chance.
    llr_threshold = np.log1p((toxic > 1).sum())
    return np.maximum(log_ratio, 0) * sigmoid(llr - llr_threshold)
