"""Utilities for applying vectorised functions to a column in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20

# Spark's default suits short rows. With text, it fills buffers that the JVM and Python both retain.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)
Kernel = Callable[[pa.Array], pa.Array]


def slice_batches(batches: Iterable[Rows]) -> Iterator[Rows]:
    """Split batches into slices of at most ``SLICE_BYTES``; an oversized row gets its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
            yield from slice_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def apply_kernel(
    column: Column, kernel_factory: Callable[[], Kernel], result_type: str
) -> Column:
    """Apply a kernel to each slice of a column, calling ``kernel_factory`` once per task.

    Also sets a small Arrow batch byte limit on the active session if none is configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, 3 * SLICE_BYTES)

    @arrow_udf(result_type)
    def kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(kernel_factory(), slice_batches(batches))

    return kernel(column)


def flatten_string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the byte length of each."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def spread(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within the group."""
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(group_sizes) - group_sizes)[group_ids],
    )


class DictionaryEncodedTokens(NamedTuple):
    """The non-empty tokens of a batch of texts, in order, encoded as indices into ``distinct``."""

    numbers: np.ndarray
    text_of: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> DictionaryEncodedTokens:
        """Dictionary-encode pre-tokenised texts, dropping empty tokens."""
        encoded = token_lists.flatten().dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        text_indices = np.repeat(
            np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
        )
        is_non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[token_ids]
        return cls(
            token_ids[is_non_empty], text_indices[is_non_empty], encoded.dictionary
        )

    @classmethod
    def words(cls, texts: pa.Array) -> DictionaryEncodedTokens:
        """Split texts on ASCII whitespace and dictionary-encode the tokens."""
        return cls.of(pc.ascii_split_whitespace(texts))


def scrambled(values: np.ndarray) -> np.ndarray:
    """Hash each integer to a well-mixed unsigned 64-bit value using the SplitMix64 finaliser."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
