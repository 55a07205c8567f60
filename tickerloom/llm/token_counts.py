"""Token counting for a unigram tokenizer without materialising the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word, and the Viterbi recursion tracks
only the best score and its piece count, with no lattice or backtracking. Pieces do not cross word
boundaries, so each task caches the count for each distinct word.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tickerloom.llm.batches import apply_kernel
from tickerloom.llm.texts import sanitise_text

# A unigram tokenizer scores an unknown character this far below its least likely piece.
UNKNOWN_PENALTY = 10.0

# Normalised text encodes spaces as U+2581, and each word includes its leading spaces.
_WORD_PATTERN = re.compile("▁*[^▁]+|▁+")
_WHOLE_TEXT_PATTERN = re.compile(".+", re.DOTALL)
_MAX_CACHED_CHARS = 6_000_000


@dataclass(frozen=True)
class UnigramVocabulary:
    """SentencePiece pieces and their scores, plus the serialised model used for normalisation."""

    model: bytes
    scores: dict[str, float]
    byte_fallback: bool

    @classmethod
    def load(cls, path: str) -> UnigramVocabulary:
        """Load a ``.model`` file, treating its scores as unigram log probabilities.

        Control, unused and byte pieces never match text, as in SentencePiece.
        """
        model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in normal_ids
        }
        return cls(model, scores, any(map(processor.is_byte, piece_ids)))


class PieceCounter(dict):
    """Size-limited cache that maps normalised text to its token count, computed on a miss."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool) -> None:
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        can_split_words = "▁" in scores and all(map(_WORD_PATTERN.fullmatch, scores))
        self._unit = _WORD_PATTERN if can_split_words else _WHOLE_TEXT_PATTERN
        self._remembered = 0
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()

    def count(self, text: str) -> int:
        """Return the number of tokens in a normalised text."""
        return sum(map(self.__getitem__, self._unit.findall(text)))

    def __missing__(self, word: str) -> int:
        if self._remembered > _MAX_CACHED_CHARS:
            self.clear()
            self._remembered = 0
        self._remembered += len(word)
        num_tokens = self[word] = self._viterbi(word)
        return num_tokens

    def _viterbi(self, word: str) -> int:
        """Count the best segmentation's tokens. Ties keep the longest last piece, matched first."""
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            matches = sorted(
                [*matches, *self._unknowns(word)], key=lambda match: match[0]
            )
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * (len(word) + 1)
        unknown_end = -1
        for last_idx, (length, score, num_tokens) in matches:
            end = last_idx + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                if not num_tokens:
                    num_tokens = int(unknown_end != last_idx)
                    unknown_end = end
                best_scores[end], counts[end] = score, counts[end - length] + num_tokens
        return counts[-1]

    def _unknowns(self, word: str) -> list[tuple[int, tuple[int, float, int]]]:
        """Return a match per unknown character, counting a token per byte or 0 for one per run."""
        return [
            (
                idx,
                (1, self._unknown_score, len(character.encode()) * self._byte_fallback),
            )
            for idx, character in enumerate(word)
            if character not in self._alphabet
        ]


def with_token_count(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add or replace the ``n_tokens`` column, which is 0 for null or empty text.

    Rows are processed independently with no shuffle, so duplicates and nulls in other columns have
    no effect. Scores are summed in double precision and ties are broken as in the tokenizers
    library. Texts are never truncated, and an empty input returns an empty DataFrame.
    """

    def build_kernel():
        normalise = SentencePieceProcessor(model_proto=vocabulary.model).normalize
        count_tokens = PieceCounter(vocabulary.scores, vocabulary.byte_fallback).count
        return lambda texts: pa.array(
            map(count_tokens, map(normalise, texts.to_pylist())), pa.int64()
        )

    return documents.withColumn(
        "n_tokens", apply_kernel(sanitise_text(), build_kernel, "bigint")
    )
