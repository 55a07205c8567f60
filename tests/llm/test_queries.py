"""Tests for every query on all-null and empty input tables."""

from __future__ import annotations

import pytest

from tickerloom.llm import queries
from tickerloom.session import create_literal_df

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

# Expected output of each query for one all-null input row.
NULL_RESULTS = {
    queries.toxicity_scores: [(None, False, 0, 0)],
    queries.hamming_neighbours: [],
    queries.quality_scores: [(None, False, 0, 0)],
    queries.source_mix: [(None, 0, 0, 0, 0, 0, None)],
    queries.document_sketches: [(None, [], False)],
    queries.bpe_round_trip: [(None, 0, EMPTY_SHA256, EMPTY_SHA256)],
    queries.page_texts: [(None, None, "", 0)],
    queries.simhash_groups: [(None, "0" * 16, None)],
    queries.deduplicated_lines: [(None, None, [], None)],
    queries.token_counts: [(None, 0)],
    queries.secret_spans: [(None, 0, 0, 0, EMPTY_SHA256, "", 0)],
    queries.training_triples: [],
}


@pytest.fixture(scope="module", params=[2, 0])
def nulls(request, spark, tmp_path_factory) -> tuple[str, int]:
    corpus_dir = str(tmp_path_factory.mktemp("nulls"))
    for name, schema in TABLE_SCHEMAS.items():
        create_literal_df(spark, [()] * request.param, schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return corpus_dir, request.param


@pytest.mark.parametrize("query", NULL_RESULTS)
def test_query_handles_all_null_and_empty_tables(spark, nulls, query):
    corpus_dir, row_count = nulls
    assert query(spark, corpus_dir).collect() == NULL_RESULTS[query] * row_count
