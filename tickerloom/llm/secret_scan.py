"""Detect credentials in text using known patterns and randomness tests.

Every long run of key characters is tested with :mod:`randomness`. Among millions of long words and
paths some will pass by chance, so the Benjamini-Hochberg procedure controls the false discovery
rate over the whole corpus. It is stratified by encoding and length band, so that large numbers of
short words neither mask long keys nor pass because those keys relax the threshold.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    create_map,
    desc,
    inline,
    lit,
    transform,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from tickerloom.llm.batches import apply_kernel
from tickerloom.llm.randomness import infer_encoding, run_randomness_tests
from tickerloom.llm.texts import sanitise_text
from tickerloom.session import checkpointed


class SecretPattern(NamedTuple):
    """A detection rule: a match of ``pattern`` whose ``group`` is at least ``min_chars`` long."""

    kind: str
    pattern: str
    group: int
    min_chars: int


# An assignment to a credential-like name, a cloud access key, and a long hexadecimal string.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", group=0, min_chars=20),
    SecretPattern("hex", r"[0-9a-f]{24,}", group=0, min_chars=24),
)
RANDOM_KIND = "random"

FALSE_DISCOVERY_RATE = 0.01

# Approximate fraction of truly random strings that fail the randomness tests.
RANDOMNESS_TEST_ALPHA = 0.0001

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}"

# Evidence is -log2 of a p-value, rounded down to discrete steps so it can be binned in a histogram.
_STEPS_PER_BIT = 8
_MIN_P_VALUE = 2.0**-100
_BANDS_PER_DOUBLING = 2

_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "stratum": pa.string(),
            "evidence": pa.int32(),
            "digest": pa.int64(),
        }
    )
)


def find_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``: structs of ``kind``, ``start`` and ``end``.

    Offsets are zero-based code points, and the end is exclusive. A pattern's span covers its whole
    match, leftmost and non-overlapping within its kind. Spans of different kinds may overlap, as
    when a pattern match also passes the randomness tests. They are sorted by start, then in
    ``SECRET_PATTERNS`` order, with ``RANDOM_KIND`` last.

    Null and empty texts have no secrets, and long texts are scanned in full. Null ids and duplicate
    rows are processed normally, but each distinct string counts as one test. Other columns are
    ignored, and empty input gives empty output. No text or secret is shuffled or stored.
    """
    findings = apply_kernel(
        sanitise_text(),
        lambda: _scan_texts,
        from_arrow_type(_FINDINGS_ARROW_TYPE).simpleString(),
    )
    findings_df = checkpointed(documents.select("doc_id", findings.alias("findings")))
    candidates_df = findings_df.select(inline("findings")).where(
        col("kind") == RANDOM_KIND
    )
    # Safe to collect: at most one row per encoding and length band.
    threshold_rows = compute_evidence_thresholds(
        candidates_df, false_discovery_rate
    ).collect()
    thresholds = create_map(
        *[lit(value) for row in threshold_rows for value in row]
    ).cast("map<string, int>")

    def is_secret(finding: Column) -> Column:
        is_significant = finding["evidence"] >= try_element_at(
            thresholds, finding["stratum"]
        )
        return (finding["kind"] != RANDOM_KIND) | is_significant

    def to_span(finding: Column) -> Column:
        return finding.dropFields("stratum", "evidence", "digest")

    secrets = transform(F.filter("findings", is_secret), to_span)
    return findings_df.select("doc_id", secrets.alias("secrets"))


def compute_evidence_thresholds(
    candidates_df: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the Benjamini-Hochberg ``evidence`` threshold for each ``stratum`` with discoveries.

    It corresponds to the largest p-value at or below ``false_discovery_rate`` * rank / test count.
    """
    distinct_df = candidates_df.select("stratum", "evidence", "digest").distinct()
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(desc("evidence")))
    critical_value = false_discovery_rate * rank / F.sum("count").over(stratum_window)
    histogram_df = (
        distinct_df.groupBy("stratum", "evidence")
        .count()
        .withColumn("limit", critical_value)
    )
    significant_df = histogram_df.where(
        F.pow(2.0, -col("evidence") / _STEPS_PER_BIT) <= col("limit")
    )
    return significant_df.groupBy("stratum").agg(F.min("evidence").alias("evidence"))


def format_spans(secrets: Column) -> Column:
    """Format spans as a single string, such as ``assign:4:30,hex:50:82``."""
    spans = transform(
        secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(spans, ",")


def _scan_texts(texts: pa.Array) -> pa.Array:
    findings = [[] for _ in range(len(texts))]
    for rule in SECRET_PATTERNS:
        for row_index, match in _matches(texts, rule.pattern):
            if len(match[rule.group]) >= rule.min_chars:
                findings[row_index].append((rule.kind, *match.span(), None, None, None))
    for row_index, match in _matches(texts, _CANDIDATE_PATTERN):
        if result := _score_candidate(match[0]):
            findings[row_index].append((RANDOM_KIND, *match.span(), *result))
    return pa.array(
        [sorted(spans, key=lambda span: span[1]) for spans in findings],
        _FINDINGS_ARROW_TYPE,
    )


def _matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield each match with its row index, prefiltering texts with Arrow's faster regex engine."""
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        for match in re.finditer(pattern, texts[row_index].as_py(), re.ASCII):
            yield row_index, match


def _score_candidate(candidate: str) -> tuple[str, int, int] | None:
    """Return a string's stratum, evidence and digest. Evidence is 0 if randomness is rejected."""
    encoding = infer_encoding(candidate)
    if encoding is None:
        return None
    results = run_randomness_tests(candidate, encoding)
    p_value = (
        max(results.as_text, _MIN_P_VALUE)
        if results.as_chance() >= RANDOMNESS_TEST_ALPHA
        else 1
    )
    length_band = int(_BANDS_PER_DOUBLING * math.log2(len(candidate)))
    evidence = int(-_STEPS_PER_BIT * math.log2(p_value))
    return (
        f"{encoding.name}/{length_band}",
        evidence,
        xxh3_64_intdigest(candidate.encode()) >> 1,
    )
