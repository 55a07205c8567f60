"""Tests for scaled MinHash sketches against exact shingle sets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import documents, make_edge_case_documents, prose, split_words
from tickerloom.llm.sketches import Sketcher, as_hex, with_sketch
from tickerloom.session import create_literal_df


def shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compute_sketch_similarities(spark, sketcher: Sketcher, pairs) -> list[tuple]:
    pairs_df = create_literal_df(spark, pairs, "one string, other string")
    sketches_df = pairs_df.select(
        *[sketcher.sketch(col(name)).alias(name) for name in pairs_df.columns]
    )
    cols = col("one"), col("other")
    return sketches_df.select(
        sketcher.containment(*cols), sketcher.resemblance(*cols)
    ).collect()


def test_fraction_of_one_gives_exact_containment_and_jaccard(spark):
    pairs = [
        (prose(1, 90), prose(1, 300)),
        (prose(1, 300), prose(1, 90)),
        ("a b", "a  b"),
        ("a b", "b a"),
    ]
    for (left, right), actual in zip(
        pairs, compute_sketch_similarities(spark, Sketcher(fraction=1), pairs)
    ):
        left, right = shingles(left), shingles(right)
        assert actual == (
            len(left & right) / len(left),
            len(left & right) / len(left | right),
        )


def test_containment_is_accurate_for_very_different_text_lengths(spark):
    passage = prose(1, 900)
    book = f"{prose(2, 40_000)} {passage} {prose(3, 40_000)}"
    pairs = [
        (passage, book),
        (f"{passage} {prose(4, 900)}", book),
        (prose(4, 900), book),
    ]
    (full_overlap, jaccard), (half_overlap, _), (no_overlap, _) = (
        compute_sketch_similarities(spark, Sketcher(), pairs)
    )
    assert (full_overlap, no_overlap) == (1, 0)
    assert half_overlap == pytest.approx(0.5, abs=0.1)
    assert jaccard < 0.02


def test_resemblance_distinguishes_texts_too_short_to_sample(spark):
    pairs = [("a b", "a b"), ("a b", "c d"), (None, " "), ("", "a b")]
    assert compute_sketch_similarities(spark, Sketcher(1e-9), pairs) == [
        (None, 1),
        (None, 0),
        (None, 1),
        (None, 0),
    ]


def test_sketch_and_merge_keep_all_hashes_below_threshold(spark):
    sketcher = Sketcher()
    other_text = lit(prose(7, 12))
    rows = (
        with_sketch(
            with_sketch(make_edge_case_documents(spark)), Sketcher(1), into="hashes"
        )
        .select(
            "text",
            "hashes",
            "sketch",
            as_hex(col("sketch")).alias("hex"),
            Sketcher(1).sketch(other_text).alias("other_hashes"),
            sketcher.merge(col("sketch"), sketcher.sketch(other_text)).alias("merged"),
        )
        .collect()
    )

    def reference_sketch(hashes: set[int]) -> list[int]:
        return sorted(value for value in hashes if value < 2**60) or sorted(hashes)[:1]

    assert len(rows) == 12
    for row in rows:
        assert len(row.hashes) == len(shingles(row.text))
        assert row.sketch == reference_sketch({*row.hashes})
        assert row.merged == reference_sketch({*row.hashes, *row.other_hashes})
        assert row.hex == "".join(f"{value:016x}" for value in row.sketch)


def test_empty_corpus_returns_no_sketches(spark):
    assert with_sketch(documents(spark, [])).collect() == []


def test_rejects_out_of_range_fraction():
    with pytest.raises(ValueError, match="fraction"):
        Sketcher(fraction=0)
