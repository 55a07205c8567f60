"""Small test corpora. All text is synthetic, including the low-quality and toxic samples."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickerloom.llm.texts import WORD_PATTERN
from tickerloom.session import create_literal_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE école naïve 日本語のテキスト 🙂🙂 \x00 é",
    "x" * 70_000,
)

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """row key size pool weight copies count route packed others known member
    document runs edit fingerprint label draw score sketch ids n_tokens deleted_runs a.b""".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def prose(seed: int, words: int, line_words: int = 15) -> str:
    """Generate synthetic sentences, one per line, with some frequent words and many rare ones."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    lines = (
        tokens[start : start + line_words] for start in range(0, words, line_words)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def junk(seed: int, words: int) -> str:
    """Generate low-quality text with one of three defects: all caps, symbols or repeated words."""
    tokens = prose(seed, words).split()
    noisy_variants = (
        [f"{token.upper()}!!" for token in tokens],
        [f"{token}###" for token in tokens],
        [tokens[i // 20] for i in range(words)],
    )
    return " ".join(noisy_variants[seed % 3])


def split_words(text: str | None) -> list[str]:
    """Split text into words using the same pattern as the operators."""
    return re.findall(WORD_PATTERN, text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source])`` rows."""
    records = [
        (
            doc_id,
            text,
            None,
            source[0] if source else "web",
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return create_literal_df(spark, records, DOCUMENT_SCHEMA)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS`` with the literal value "extra"."""
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a documents DataFrame covering edge cases.

    Includes unusual and very long text, null and duplicate IDs, duplicate rows and conflicting
    column names.
    """
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(50, 60_000), None),
        (None, prose(51, 40)),
    ]
    rows += [(60, prose(60, 40)), (60, prose(60, 40)), (60, prose(61, 40))]
    return add_conflicting_columns(documents(spark, rows))


def run_sql_on_frames(sql: str, **tables: DataFrame) -> pa.Table:
    """Run a DuckDB query with each DataFrame registered as a view under its keyword name."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))
