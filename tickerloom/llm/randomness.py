"""Statistical randomness tests for distinguishing generated keys from ordinary text.

Three statistics are computed over the smallest common encoding that covers the string: chi-squared
uniformity of its characters, runs of its character classes, and the serial correlation of its
values. They test two null hypotheses: that the string is random, and that it is ordinary text of
the same length. Failing to reject randomness alone would be weak evidence, since every test has
low power on short strings.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into character ``classes``, with baseline rates for ordinary text.

    ``text_coincidence`` is the probability that two characters of such text are equal, and
    ``text_switching`` is the probability that adjacent characters belong to different classes.
    """

    name: str
    classes: tuple[str, ...]
    text_coincidence: float
    text_switching: float

    @cached_property
    def alphabet(self) -> frozenset[str]:
        """All characters of the encoding."""
        return frozenset("".join(self.classes))

    @cached_property
    def shares(self) -> np.ndarray:
        """The proportion of the alphabet in each character class."""
        return np.array([len(class_chars) for class_chars in self.classes]) / len(
            self.alphabet
        )

    @cached_property
    def table(self) -> np.ndarray:
        """Lookup table from ASCII code to alphabet index and class index."""
        table = np.zeros((128, 2), np.uint8)
        sorted_alphabet = sorted(self.alphabet)
        for class_index, class_chars in enumerate(self.classes):
            for character in class_chars:
                table[ord(character)] = sorted_alphabet.index(character), class_index
        return table


_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase
_VOWELS = "aeiou"
_CONSONANTS = "bcdfghjklmnpqrstvwxyz"

# Ordered by alphabet size. The baseline rates model padded numbers and dumps for the hexadecimal
# encodings, and words, names and paths for the others; they err on the side of randomness.
ENCODINGS = (
    Encoding("hex", (_DIGITS, "abcdef"), 0.15, 0.25),
    Encoding("upper_hex", (_DIGITS, "ABCDEF"), 0.15, 0.25),
    Encoding("letters", (_VOWELS, _CONSONANTS), 0.06, 0.5),
    Encoding("upper_letters", (_VOWELS.upper(), _CONSONANTS.upper()), 0.06, 0.5),
    Encoding("base32", (_VOWELS.upper(), _CONSONANTS.upper() + "234567"), 0.055, 0.5),
    Encoding("base36", (_VOWELS, _CONSONANTS + _DIGITS), 0.055, 0.45),
    Encoding(
        "upper_base36", (_VOWELS.upper(), _CONSONANTS.upper() + _DIGITS), 0.055, 0.45
    ),
    Encoding("mixed_letters", (_UPPER, _LOWER), 0.05, 0.35),
    Encoding("base62", (_DIGITS, _UPPER, _LOWER), 0.05, 0.35),
    Encoding("base64", (_DIGITS, _UPPER, _LOWER, "+/"), 0.05, 0.35),
    Encoding("base64url", (_DIGITS, _UPPER, _LOWER, "-_"), 0.05, 0.35),
)


class RandomnessTestResults(NamedTuple):
    """Three p-values under the null hypothesis of randomness, and one under ordinary text."""

    uniformity: float
    runs: float
    serial_correlation: float
    as_text: float

    def as_chance(self) -> float:
        """Combine the three randomness p-values using Simes's method."""
        return min(
            3 * p_value / rank for rank, p_value in enumerate(sorted(self[:3]), 1)
        )


def infer_encoding(candidate: str) -> Encoding | None:
    """Return the smallest matching encoding, if any. Plain numbers, rarely keys, return None."""
    characters = set(candidate)
    matching_encodings = (
        encoding for encoding in ENCODINGS if characters <= encoding.alphabet
    )
    return None if candidate.isdigit() else next(matching_encodings, None)


def run_randomness_tests(candidate: str, encoding: Encoding) -> RandomnessTestResults:
    """Compute p-values for a string of at least two characters, all of them in the encoding."""
    values, classes = encoding.table[np.frombuffer(candidate.encode(), np.uint8)].T
    length = len(values)
    alphabet_size = len(encoding.alphabet)
    sum_squares = float(np.square(np.bincount(values)).sum())
    transitions = int(np.count_nonzero(np.diff(classes)))

    chi_squared = alphabet_size * sum_squares / length - length
    centred = values - (alphabet_size - 1) / 2
    correlation = (
        float(centred[1:] @ centred[:-1]) / (length - 1) / ((alphabet_size**2 - 1) / 12)
    )
    return RandomnessTestResults(
        _chi_squared_tail(chi_squared, alphabet_size - 1),
        2 * _normal_tail(abs(_runs_z_score(transitions, length, encoding.shares))),
        2 * _normal_tail(abs(correlation) * math.sqrt(length - 1)),
        _normal_tail(
            _distance_from_text(
                (sum_squares - length) / 2, transitions, length, encoding
            )
        ),
    )


def _runs_z_score(transitions: int, length: int, class_probs: np.ndarray) -> float:
    """Return the z-score of the number of runs, assuming classes are drawn from ``class_probs``."""
    p_pair = float((class_probs**2).sum())
    p_triple = float((class_probs**3).sum())
    variance = (length - 1) * p_pair * (1 - p_pair) + 2 * (length - 2) * (
        p_triple - p_pair**2
    )
    return (transitions - (length - 1) * (1 - p_pair)) / math.sqrt(variance)


def _distance_from_text(
    equal_pairs: float, transitions: int, length: int, encoding: Encoding
) -> float:
    """Return a combined uniformity and runs z-score against ordinary text; higher is more random.

    Serial correlation is excluded because ordinary text has no reliable baseline for it.
    """
    expected_pairs = encoding.text_coincidence * length * (length - 1) / 2
    # A square root makes rare-event counts roughly normal; uneven letter frequencies add variance.
    dispersion = math.sqrt(1 + length * encoding.text_coincidence / 2)
    uniformity_z = (
        2 * (math.sqrt(expected_pairs) - math.sqrt(equal_pairs + 1)) / dispersion
    )

    rate = encoding.text_switching
    direction = math.copysign(1, 1 - (encoding.shares**2).sum() - rate)
    deviation = direction * (transitions - rate * (length - 1)) - 0.5
    return (
        uniformity_z + deviation / math.sqrt((length - 1) * rate * (1 - rate))
    ) / math.sqrt(2)


def _chi_squared_tail(statistic: float, dof: int) -> float:
    """Approximate the chi-squared upper tail using the Wilson-Hilferty cube root transform."""
    variance = 2 / (9 * dof)
    return _normal_tail(
        ((max(statistic, 0) / dof) ** (1 / 3) - 1 + variance) / variance**0.5
    )


def _normal_tail(z_score: float) -> float:
    return math.erfc(z_score / math.sqrt(2)) / 2
