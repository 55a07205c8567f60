"""Language-agnostic document statistics for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.batches import (
    DictionaryEncodedTokens,
    flatten_string_bytes,
    scrambled,
)

# Bytes outside these classes count as symbols.
_BYTE_CLASSES = {
    "letter_share": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
}

FEATURES = (
    *_BYTE_CLASSES,
    "symbol_share",
    "words",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "word_variety",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per non-null text. Ratios with a zero denominator are 0."""
    columns = _byte_features(texts) | _word_features(texts)
    columns |= _line_features(texts, columns["words"])
    return np.column_stack([columns[name] for name in FEATURES])


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, sizes = flatten_string_bytes(texts)
    counts = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(data, sizes.cumsum()[:-1])
        ]
    )
    totals = {
        name: counts[:, list(members)].sum(axis=1)
        for name, members in _BYTE_CLASSES.items()
    }
    totals["symbol_share"] = sizes - sum(totals.values())
    return {name: total / np.maximum(sizes, 1) for name, total in totals.items()}


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    word_ids, text_ids, vocabulary = DictionaryEncodedTokens.words(texts)
    word_counts = np.bincount(text_ids, minlength=len(texts))

    def mean_per_word(
        group_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(group_ids, weights, len(texts)) / np.maximum(word_counts, 1)

    lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.float64)[word_ids]
    mean_length = mean_per_word(text_ids, lengths)
    term_text_ids, term_counts = _value_counts_per_text(text_ids, word_ids)
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, term_text_ids, term_counts)
    distinct_counts = np.bincount(term_text_ids, minlength=len(texts))
    is_adjacent_repeat = (word_ids[1:] == word_ids[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    in_same_text = text_ids[2:] == text_ids[:-2]
    bigrams = word_ids[:-2].astype(np.int64) << 32 | word_ids[1:-1]
    trigrams = scrambled(scrambled(bigrams) ^ word_ids[2:].astype(np.uint64))
    trigram_text_ids, trigram_counts = _value_counts_per_text(
        text_ids[2:][in_same_text], trigrams[in_same_text]
    )
    return {
        "words": word_counts,
        "mean_word_length": mean_length,
        "word_length_spread": np.sqrt(
            np.maximum(mean_per_word(text_ids, lengths**2) - mean_length**2, 0)
        ),
        "short_word_share": mean_per_word(text_ids, lengths <= 3),
        "word_variety": np.log1p(distinct_counts)
        / np.log1p(np.maximum(word_counts, 1)),
        "top_word_share": max_term_counts / np.maximum(word_counts, 1),
        "stutter_share": mean_per_word(text_ids[1:][is_adjacent_repeat]),
        "repeated_trigram_share": mean_per_word(trigram_text_ids, trigram_counts - 1),
    }


def _line_features(texts: pa.Array, word_counts: np.ndarray) -> dict[str, np.ndarray]:
    line_ids, text_ids, distinct_lines = DictionaryEncodedTokens.of(
        pc.split_pattern(texts, "\n")
    )
    line_counts = np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)
    line_text_ids, occurrences = _value_counts_per_text(text_ids, line_ids)
    last_characters = pc.utf8_slice_codeunits(
        pc.utf8_rtrim_whitespace(distinct_lines), -1
    )
    ends_sentence = pc.is_in(last_characters, pa.array(list('.!?"。'))).to_numpy(
        zero_copy_only=False
    )
    return {
        "words_per_line": word_counts / line_counts,
        "repeated_line_share": np.bincount(line_text_ids, occurrences - 1, len(texts))
        / line_counts,
        "finished_line_share": np.bincount(
            text_ids, ends_sentence[line_ids], len(texts)
        )
        / line_counts,
    }


def _value_counts_per_text(
    text_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, value) pair."""
    shift = int(text_ids.max(initial=1)).bit_length()
    keys = values.astype(np.uint64) << shift | text_ids.astype(np.uint64)
    keys, counts = np.unique(keys, return_counts=True)
    return (keys & ((1 << shift) - 1)).astype(np.int64), counts
