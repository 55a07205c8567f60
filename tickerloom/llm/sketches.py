"""Scaled MinHash (FracMinHash) document sketches using built-in Spark functions.

A sketch is the sorted array of all shingle hashes in the lowest ``fraction`` of the hash range.
Every text samples the same shingles at the same rate, so texts of very different lengths are
comparable, and sketches merge by union. A text with no hash under the threshold falls back to its
minimum hash, which distinguishes short texts and remains mergeable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickerloom.llm.texts import let, sanitise_text, words


@dataclass(frozen=True)
class Sketcher:
    """Builds and compares sketches. Only sketches with the same settings are comparable."""

    fraction: float = 1 / 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError("fraction must lie in (0, 1], and a shingle needs a word")

    def sketch(self, text: Column) -> Column:
        """Sketch a text. Texts under ``shingle_words`` words form one shingle, or none if blank."""
        word_hashes = transform(
            words(coalesce(text, lit(""))), lambda word: xxhash64(word)
        )
        return self._retained(let(word_hashes, self._shingle_hashes))

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the sketch of the union of their texts' shingles."""
        return self._retained(concat(*sketches))

    def is_fallback(self, sketch: Column) -> Column:
        """Return whether a sketch fell back to its minimum hash, so similarity uses only that."""
        return size(sketch) > size(self._sampled(sketch))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

        Returns null if ``query`` has no hash under the threshold to base an estimate on.
        """
        intersection = self._sampled(array_intersect(query, reference))
        return try_divide(size(intersection), size(self._sampled(query)))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingles; 1 if neither has any words."""

        def compute_jaccard(union: Column) -> Column:
            intersection = array_intersect(array_intersect(left, right), union)
            return coalesce(try_divide(size(intersection), size(union)), lit(1.0))

        return let(self.merge(left, right), compute_jaccard)

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = [
                get(word_hashes, start + offset) for offset in range(self.shingle_words)
            ]
            return shiftrightunsigned(xxhash64(*shingle), 1)

        last_start = greatest(size(word_hashes) - self.shingle_words, lit(0))
        hashes = transform(sequence(lit(0), last_start), hash_shingle)
        return when(size(word_hashes) > 0, hashes).otherwise(word_hashes)

    def _sampled(self, hashes: Column) -> Column:
        return F.filter(hashes, lambda value: value <= int(self.fraction * 2**63) - 1)

    def _retained(self, hashes: Column) -> Column:
        def sample_with_fallback(values: Column) -> Column:
            return array_union(
                self._sampled(values), array_compact(array(array_min(values)))
            )

        return sort_array(let(hashes, sample_with_fallback))


def as_hex(sketch: Column) -> Column:
    """Format a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def with_sketch(
    documents: DataFrame,
    sketcher: Sketcher = Sketcher(),
    text_col: str = "text",
    into: str = "sketch",
) -> DataFrame:
    """Add the sketch of each row's text as column ``into``, replacing any column of that name.

    Rows are sketched independently with no shuffle, so nulls in other columns and duplicate rows
    have no effect. Identical texts get identical sketches, which grow with text length. Null texts
    and texts without words get an empty sketch. Empty input gives empty output.
    """
    return documents.withColumn(into, sketcher.sketch(sanitise_text(text_col)))
