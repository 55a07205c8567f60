"""Test that chunked BPE encoding exactly matches the tokenizers library and round-trips."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_edge_case_documents, prose
from tickerloom.llm import bpe
from tickerloom.llm.byte_pairs import (
    ChunkEncoder,
    Vocabulary,
    split_content_defined_chunks,
)
from tickerloom.llm.queries import BPE_FILE, bpe_round_trip, read_table, tokenizer_path
from tickerloom.session import create_literal_df

# Synthetic fragments that exercise the pre-tokenization rules.
FRAGMENTS = [
    *" \n\t'.1aé日🙂  ",
    "  ",
    "'ll",
    "'s",
    "ll",
    " the",
    "ing",
    "<|endoftext|>",
    "<|",
]
FRAGMENTS += [*"。，！?\r語𠀀", "\n\n", "..."]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_path(BPE_FILE))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return ChunkEncoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(BPE_FILE))


@settings(max_examples=1500)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30),
    st.integers(1, 9),
)
def test_join_repairs_arbitrary_chunk_boundaries(encoder, library, fragments, size):
    text = "".join(fragments)
    chunks = [
        encoder.encode(text[i : i + size].encode()) for i in range(0, len(text), size)
    ]
    assert encoder.join(chunks) == library.encode(text, add_special_tokens=False).ids


def test_encodes_long_text_without_word_boundaries(encoder, library):
    for text in (" " * 1_200_000 + "a", "".join(prose(1, 40_000).split())):
        chunks = [
            encoder.encode(chunk)
            for chunk in split_content_defined_chunks(text.encode(), 64)
        ]
        assert (
            encoder.join(chunks) == library.encode(text, add_special_tokens=False).ids
        )


def test_boundary_repairs_stay_local_for_cjk_text(encoder, library, monkeypatch):
    # Synthetic clauses of random Chinese characters, with no spaces.
    clauses = np.random.default_rng(0).integers(0x4E00, 0x5E00, (2000, 9))
    text = "".join(
        "".join(map(chr, clause)) + "，。"[clause[0] % 2] for clause in clauses
    )
    chunks = [
        encoder.encode(chunk)
        for chunk in split_content_defined_chunks(text.encode(), 512)
    ]
    windows, encode = [], encoder.encode
    monkeypatch.setattr(
        encoder, "encode", lambda window: windows.append(window) or encode(window)
    )
    assert encoder.join(chunks) == library.encode(text, add_special_tokens=False).ids
    assert len(chunks) > 20
    assert sum(map(len, windows)) < 0.1 * len(text.encode())


def test_content_defined_chunking_is_shift_resistant():
    passage = prose(1, 3000)
    standalone_chunks, embedded_chunks = (
        split_content_defined_chunks(text.encode(), 256)
        for text in (passage, f"Été {passage} fin")
    )
    assert b"".join(standalone_chunks) == passage.encode()
    assert len(standalone_chunks) > 30
    assert len(set(standalone_chunks) - set(embedded_chunks)) <= 2


def test_shared_chunks_encodes_only_duplicated_chunks_once(spark, vocabulary, encoder):
    texts = [f"{prose(n, 100)}\n{prose(99, 400)}" for n in range(30)]
    chunk_sets = [
        set(split_content_defined_chunks(text.encode(), 128)) for text in texts
    ]
    shared_chunks = {
        chunk
        for chunks in chunk_sets
        for chunk in chunks
        if sum(chunk in other for other in chunk_sets) > 1
    }
    shared_df = bpe.ChunkedCorpus(
        documents(spark, enumerate(texts)), vocabulary, 128
    ).shared_chunks()
    encoded = [
        np.frombuffer(row.tokens, np.uint16).tolist() for row in shared_df.collect()
    ]
    assert sorted(encoded) == sorted(map(encoder.encode, shared_chunks))


def test_duplicate_documents_get_same_token_ids_without_shared_chunks(
    spark, vocabulary, library
):
    texts = {doc_id: prose(doc_id, 300) for doc_id in range(5)}
    corpus = bpe.ChunkedCorpus(
        documents(spark, sorted([*texts.items()] * 3)), vocabulary, 512
    )
    assert corpus.shared_chunks().isEmpty()
    expected = [
        (n, library.encode(text, add_special_tokens=False).ids)
        for n, text in texts.items()
    ]
    assert sorted(
        (row.doc_id, row.ids) for row in corpus.encoded().collect()
    ) == sorted(expected * 3)


def test_edge_case_rows_round_trip_and_preserve_columns(spark, vocabulary, library):
    edge_case_df = make_edge_case_documents(spark).withColumn("original", col("text"))
    encoded_df = bpe.encode(edge_case_df, vocabulary, mean_chunk_bytes=32)
    assert set(encoded_df.columns) == set(edge_case_df.columns) - {"text"}
    rows = encoded_df.withColumn(
        "decoded", bpe.decode(col("ids"), vocabulary)
    ).collect()
    assert len(rows) == 12
    for row in rows:
        assert (
            row.ids == library.encode(row.original or "", add_special_tokens=False).ids
        )
        assert (row.decoded, row.route, row.packed) == (
            row.original or "",
            "extra",
            "extra",
        )
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_decode_matches_library_for_arbitrary_ids(spark, vocabulary, library):
    id_arrays = [
        None,
        [],
        [50256, 64],
        [64, None, -1, 60_000, 65],
        *np.random.default_rng(0).integers(0, 300, (50, 9)).tolist(),
    ]
    df = create_literal_df(spark, [(ids,) for ids in id_arrays], "ids array<int>")
    for ids, text in df.select("ids", bpe.decode(col("ids"), vocabulary)).collect():
        valid_ids = [
            token_id for token_id in ids or [] if token_id is not None and token_id >= 0
        ]
        assert text == library.decode(valid_ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary.load(tokenizer_path("word_bpe_49k.json"))


def test_query_digests_match_library_token_ids(spark, medium_dir, library):
    expected = set()
    for row in read_table(spark, medium_dir, "documents").collect():
        ids = np.array(library.encode(row.text, add_special_tokens=False).ids, "<u4")
        expected.add(
            (
                row.doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(row.text.encode()).hexdigest(),
            )
        )
    assert set(map(tuple, bpe_round_trip(spark, medium_dir).collect())) == expected
