"""Character and word counts from one pass of a finite-state transducer over UTF-8 bytes.

Two lookup tables map a state and a byte to the next state and its output flags. The emitted word
spans go into an open-addressing hash table that compares their bytes, so distinct word counts are
exact even when hashes collide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tickerloom.llm.batches import flatten_string_bytes, scrambled, spread

COUNT_COLUMNS = ("code_points", "capitals", "symbols", "words", "distinct_words")

# Characters counted as symbols, and word separators.
SYMBOLS = b"#$%&*|"
WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"

# Sentinel that terminates each text in a batch. This byte never occurs in valid UTF-8.
_END_OF_TEXT = 0xFF

# States: outside a word, inside a word, or expecting one to three continuation bytes.
_OUTSIDE, _INSIDE, _OWES_ONE, _OWES_TWO, _OWES_THREE = _STATES = range(5)

# Bit flags that a transition can emit.
_CODE_POINT = 1
_CAPITAL = 2
_SYMBOL = 4
_WORD_START = 8
_WORD_END = 16

_BLOCK_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def _transition(state: int, byte: int) -> tuple[int, int]:
    """Return the next state and output flags for a state and an input byte."""
    if 0x80 <= byte < 0xC0:
        return (state - 1 if state > _INSIDE else state), 0
    word_end = _WORD_END * (state != _OUTSIDE)
    if byte == _END_OF_TEXT:
        return _OUTSIDE, word_end
    if byte in WHITESPACE_BYTES:
        return _OUTSIDE, _CODE_POINT | word_end
    remaining_bytes = (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
    char_flags = _CAPITAL * (ord("A") <= byte <= ord("Z")) | _SYMBOL * (byte in SYMBOLS)
    return _INSIDE + remaining_bytes, _CODE_POINT | char_flags | _WORD_START * (
        state == _OUTSIDE
    )


_TRANSITION_TABLE = np.array(
    [[_transition(state, byte) for byte in range(256)] for state in _STATES], np.uint8
)
_NEXT_STATE = _TRANSITION_TABLE[..., 0].copy()
_REPORT = _TRANSITION_TABLE[..., 1].copy()


def text_counts(texts: pa.Array) -> pa.StructArray:
    """Compute ``COUNT_COLUMNS`` per valid UTF-8 text. Word matching is exact and case-sensitive."""
    data, sizes = flatten_string_bytes(texts)
    data = np.insert(data, np.cumsum(sizes), _END_OF_TEXT)
    flags = _transduce(data)
    text_offsets = np.cumsum(sizes + 1) - sizes - 1
    *char_counts, word_counts = (
        np.add.reduceat(flags & bit, text_offsets, dtype=np.int64) // bit
        for bit in (_CODE_POINT, _CAPITAL, _SYMBOL, _WORD_START)
    )
    starts, ends = np.flatnonzero(flags >= _WORD_START).reshape(-1, 2).T
    text_indices = np.repeat(np.arange(len(sizes)), word_counts)
    distinct_indices = _WordSpans(data, starts, ends, text_indices).distinct()
    distinct_counts = np.bincount(text_indices[distinct_indices], minlength=len(sizes))
    return pa.StructArray.from_arrays(
        [*char_counts, word_counts, distinct_counts], COUNT_COLUMNS
    )


def _transduce(data: np.ndarray) -> np.ndarray:
    """Return the output flags for every byte.

    The next state depends on the previous state only for continuation bytes, and at most three of
    those occur in a row. One vectorized step covers all bytes, then three more resolve those.
    """
    states = np.append(np.uint8(_OUTSIDE), _NEXT_STATE[_INSIDE].take(data))
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    for _ in range(_OWES_THREE - _INSIDE):
        states[continuations + 1] = _NEXT_STATE[
            states[continuations], data[continuations]
        ]
    return _REPORT.take(states[:-1].astype(np.uint16) << 8 | data)


class _WordSpans:
    """The words of a batch, each stored as a text index and a sequence of 8-byte blocks."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        text_indices: np.ndarray,
    ) -> None:
        self._text_of = text_indices
        self._lengths = ends - starts
        self._block_counts = (self._lengths + 7) >> 3
        self._first_blocks = np.cumsum(self._block_counts) - self._block_counts
        word_indices, self._places = spread(self._block_counts)
        uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 7)), strides=(1,))
        offsets = starts[word_indices] + 8 * self._places
        self._blocks = (
            uint64_view[offsets]
            & _BLOCK_MASKS[np.minimum(ends[word_indices] - offsets, 8)]
        )

    def distinct(self) -> np.ndarray:
        """Return the indices of each text's distinct words, using vectorized linear probing."""
        slots = np.full(2 << len(self._lengths).bit_length(), -1)
        pending = np.arange(len(self._lengths))
        slot_mask = len(slots) - 1
        probes = self._hashes().view(np.int64) & slot_mask
        while len(pending):
            is_free = slots[probes] < 0
            slots[probes[is_free]] = pending[is_free]
            is_collision = self._differ(pending, slots[probes])
            pending = pending[is_collision]
            probes = (probes[is_collision] + 1) & slot_mask
        return slots[slots >= 0]

    def _hashes(self) -> np.ndarray:
        block_hashes = scrambled(self._blocks + scrambled(self._places))
        word_hashes = np.add.reduceat(block_hashes, self._first_blocks)
        return scrambled(word_hashes + self._text_of.view(np.uint64))

    def _differ(self, words: np.ndarray, stored_words: np.ndarray) -> np.ndarray:
        differs = self._text_of[words] != self._text_of[stored_words]
        differs |= self._lengths[words] != self._lengths[stored_words]
        candidates = np.flatnonzero(~differs & (words != stored_words))
        pair_indices, offsets = spread(self._block_counts[words[candidates]])
        left, right = (
            self._first_blocks[side[candidates]][pair_indices] + offsets
            for side in (words, stored_words)
        )
        differs[candidates[pair_indices[self._blocks[left] != self._blocks[right]]]] = (
            True
        )
        return differs
