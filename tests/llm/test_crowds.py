"""Test that salting hot keys (lines, chunks, fingerprints, codes or sources) preserves results."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.frames import collect_sorted_rows
from tests.llm.corpora import documents, prose
from tickerloom.llm.hamming_search import find_nearest_codes
from tickerloom.llm.line_dedup import delete_repeated_runs
from tickerloom.llm.mixing import mix_documents, mix_plan
from tickerloom.llm.queries import TRAINING_MIX, encoded_with_digests
from tickerloom.llm.simhash import near_duplicate_groups
from tickerloom.operators import skew

OPERATORS = {
    "line_dedup": delete_repeated_runs,
    "simhash": near_duplicate_groups,
    "bpe": encoded_with_digests,
    "mix_plan": partial(mix_plan, recipe=TRAINING_MIX),
    "mix": partial(mix_documents, recipe=TRAINING_MIX),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_salted_join_matches_unsalted_join(spark, monkeypatch, name):
    passage = prose(0, 400, line_words=100)
    texts = [prose(1, 200)] * 30 + [f"{passage}\nnote {n}" for n in range(30)]
    texts += [None, "", *(prose(n, 40) for n in range(2, 30))]
    sources = ["web", None, "web", "news"]
    corpus_df = documents(
        spark, [(n, text, sources[n % 4]) for n, text in enumerate(texts)]
    )
    unsalted_rows = collect_sorted_rows(OPERATORS[name](corpus_df))
    monkeypatch.setattr(skew, "CROWDED_ROWS", 4)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    assert collect_sorted_rows(OPERATORS[name](corpus_df)) == unsalted_rows


def test_hot_key_queries_are_spread_across_partitions(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(skew, "CROWDED_ROWS", 20)
    codes_df = session.range(300, numPartitions=8).withColumn("code", expr("array(5L)"))
    neighbours = (
        find_nearest_codes(codes_df, codes_df, 4, 1)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row[:3] for row in neighbours) == [
        (n, 1, int(n == 0)) for n in range(300)
    ]
    assert len({row.task for row in neighbours}) > 2
