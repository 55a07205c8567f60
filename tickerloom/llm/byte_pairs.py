"""Task-local byte-level BPE: split text into chunks, encode them and merge their tokens."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tickerloom.llm.batches import scrambled

# Pre-tokenization pattern that splits text into words before BPE merges are applied.
SPLIT_PATTERN = (
    r"""(?:'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
)

_WINDOW_BYTES = 16
_GEAR_HASH_TABLE = scrambled(np.arange(256)).astype(np.uint16)

# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"

# Line and clause delimiters, including those of scripts written without spaces.
_CLAUSE_DELIMITERS = "\t\n\r,.:;!?、。，．：；！？།။។"

# Input size limit for the fast encoder, which backtracks over whitespace runs on a bounded stack.
_FAST_ENCODER_BYTES = 100_000


def split_content_defined_chunks(text: bytes, mean_bytes: int) -> list[bytes]:
    """Split UTF-8 at character boundaries where a 16-byte rolling hash is below a threshold.

    Split points depend only on that window, so a passage is chunked the same wherever it occurs.
    Closely spaced split points, as in a run of one repeated character, are dropped.
    """
    data = np.frombuffer(text, np.uint8)
    hashes = _GEAR_HASH_TABLE.take(data)
    window_size = 1
    while window_size < _WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    offsets = np.flatnonzero(hashes < 2**16 // mean_bytes)
    offsets = offsets[
        (data[offsets] & 0xC0 != 0x80)
        & (np.diff(offsets, prepend=0) > mean_bytes // 16)
    ]
    return [
        text[start:end] for start, end in pairwise([0, *offsets.tolist(), len(text)])
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: the bytes for each token id, and the ids of added tokens."""

    definition: str
    pieces: list[bytes]
    added: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, rejecting anything other than plain byte-level BPE."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_bpe(config, Tokenizer.from_str(definition)):
            raise ValueError(
                f"{path} is not a plain byte-level BPE with ids in merge order"
            )
        unicode_to_byte = _build_unicode_to_byte_map()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = config["model"]["vocab"].items()
        pieces = {
            token_id: token.translate(unicode_to_byte).encode("latin-1")
            for token, token_id in vocabulary
        }
        pieces |= {token_id: token.encode() for token, token_id in added_tokens.items()}
        return cls(
            definition,
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)],
            added_tokens,
        )


class ChunkEncoder:
    """Encodes chunks independently and merges their tokens to match the full text's encoding."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        added_ids = set(vocabulary.added.values())
        ranks = {
            piece: rank
            for rank, piece in enumerate(vocabulary.pieces)
            if rank not in added_ids
        }
        self._fast = tiktoken.Encoding(
            "chunks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=vocabulary.added,
        )
        # A space followed by a visible character starts a word in any context, so the text on
        # either side of that boundary is encoded independently.
        unsafe_bytes = _WHITESPACE_LEAD_BYTES + bytes(
            token.encode()[0] for token in vocabulary.added
        )
        self._begins_word = [
            len(piece) > 1 and piece[0] == 0x20 and piece[1] not in unsafe_bytes
            for piece in vocabulary.pieces
        ]
        # The same holds for a delimiter after a letter, unless an added token could span the two.
        self._marks = set(_CLAUSE_DELIMITERS).difference(*vocabulary.added)
        lead_bytes = {delimiter.encode()[:1] for delimiter in self._marks}
        self._may_begin_mark = [piece[:1] in lead_bytes for piece in vocabulary.pieces]

    def encode(self, text: bytes) -> list[int]:
        """Encode text to token ids without any surrounding context."""
        if len(text) > _FAST_ENCODER_BYTES:
            return self._general.encode(text.decode(), add_special_tokens=False).ids
        return self._fast.encode(
            text.decode(), allowed_special="all", disallowed_special=()
        )

    def join(self, chunks: Sequence[list[int]]) -> list[int]:
        """Merge the token ids of consecutive chunks into the encoding of the full text."""
        raw_ids = list(chain.from_iterable(chunks))
        merged_ids = []
        consumed = 0
        for boundary in accumulate(map(len, chunks[:-1])):
            if boundary >= consumed:
                merged_ids += raw_ids[consumed:boundary]
                consumed = self._repair(merged_ids, raw_ids, boundary)
        return merged_ids + raw_ids[consumed:]

    def _repair(self, merged_ids: list[int], raw_ids: list[int], boundary: int) -> int:
        """Extend ``merged_ids`` across a chunk boundary and return the next ``raw_ids`` index.

        The window grows by a word or clause on each side and is re-encoded until its first and last
        tokens match the existing ones.
        """
        pieces = self._vocabulary.pieces
        start, stop = len(merged_ids), boundary
        while True:
            start = max(start - 1, 0)
            stop = min(stop + 1, len(raw_ids))
            while start and not self._is_boundary(merged_ids, start):
                start -= 1
            while stop < len(raw_ids) and not self._is_boundary(raw_ids, stop):
                stop += 1
            old_ids = merged_ids[start:] + raw_ids[boundary:stop]
            new_ids = self.encode(b"".join([pieces[token_id] for token_id in old_ids]))
            if (not start or new_ids[0] == old_ids[0]) and (
                stop == len(raw_ids) or new_ids[-1] == old_ids[-1]
            ):
                merged_ids[start:] = new_ids
                return stop

    def _is_boundary(self, tokens: list[int], index: int) -> bool:
        """Return whether ``index`` is a token boundary regardless of the surrounding text."""
        token = tokens[index]
        pieces = self._vocabulary.pieces
        if not self._may_begin_mark[token]:
            return self._begins_word[token]
        # A character spans at most four tokens.
        before, after = (
            b"".join([pieces[token_id] for token_id in context]).decode(errors="ignore")
            for context in (
                tokens[max(index - 4, 0) : index],
                tokens[index : index + 4],
            )
        )
        return after[0] in self._marks and _is_letter(before[-1])

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_letter(character: str) -> bool:
    """Check for a letter in both Unicode 3.2 and the current version, since encoders may differ."""
    return character.isalpha() and unicodedata.ucd_3_2_0.category(character).startswith(
        "L"
    )


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map code points from 256 upward to the unprintable bytes they represent in a vocabulary."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, 256))


def _is_plain_byte_bpe(config: dict, tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer only applies BPE merges within words, lowest id first."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or config["normalizer"]
    ):
        return False
    if (
        pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or model["dropout"]
    ):
        return False
    for token in config["added_tokens"]:
        if (
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
        ):
            return False
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    in_order = all(
        model["vocab"][prev] < model["vocab"][curr]
        for prev, curr in pairwise(merged_tokens)
    )
    return in_order and all(
        len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens
    )
