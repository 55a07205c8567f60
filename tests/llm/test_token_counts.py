"""Tests that token counts match the tokenizers library's unigram model, including tie-breaking."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.corpora import documents, make_edge_case_documents
from tickerloom.llm.queries import PIECE_FILE, read_table, token_counts, tokenizer_path
from tickerloom.llm.token_counts import (
    PieceCounter,
    UnigramVocabulary,
    with_token_count,
)


def build_reference_unigram(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    fallback = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    return Unigram([("<unk>", 0.0), *fallback, *scores.items()], 0, byte_fallback)


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.load(tokenizer_path(PIECE_FILE))


@pytest.fixture(scope="module")
def library_count(vocabulary):
    normalise = SentencePieceProcessor(model_proto=vocabulary.model).normalize
    model = build_reference_unigram(vocabulary.scores, vocabulary.byte_fallback)
    return lambda text: len(model.tokenize(normalise(text or "")))


def test_score_tie_prefers_longest_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "cd": -1.0, "abc": -2.0}
    assert PieceCounter(scores, False).count("abcd") == 3


@settings(max_examples=1000)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.text("aabbé▁日", max_size=25),
    st.booleans(),
)
def test_count_matches_reference_with_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    expected = len(build_reference_unigram(scores, byte_fallback).tokenize(text))
    assert PieceCounter(scores, byte_fallback).count(text) == expected


def test_counts_tokens_in_edge_case_rows(spark, vocabulary, library_count):
    rows = with_token_count(make_edge_case_documents(spark), vocabulary).collect()
    assert len(rows) == 12
    assert [row.n_tokens for row in rows] == [library_count(row.text) for row in rows]
    assert with_token_count(documents(spark, []), vocabulary).collect() == []


def test_token_counts_matches_reference_for_every_document(
    spark, medium_dir, library_count
):
    rows = read_table(spark, medium_dir, "documents").collect()
    assert dict(token_counts(spark, medium_dir).collect()) == {
        row.doc_id: library_count(row.text) for row in rows
    }
