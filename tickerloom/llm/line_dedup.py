"""Deleting later copies of repeated runs of lines, found through a suffix array of line ids.

A line that occurs once can be part of no repeat, so the array only covers the stretches of
repeated lines between such lines, and of equal stretches only the first. Copies of a document
therefore cost one aggregation, however many there are.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.batches import apply_kernel
from tickerloom.llm.suffix_array import longest_earlier_runs
from tickerloom.llm.texts import document_key, whole_text
from tickerloom.operators.skew import salted_join
from tickerloom.session import checkpointed

_RUNS = "array<struct<first_line: int, n_lines: int>>"
_ARROW_RUNS = pa.list_(pa.struct({"first_line": pa.int32(), "n_lines": pa.int32()}))


def delete_repeated_runs(documents: DataFrame, min_chars: int = 1) -> DataFrame:
    """Every row with its ``text`` rid of the runs of lines that already occurred earlier.

    Lines end at line feeds and match exactly. Earlier means in a lesser ``doc_id``, null being
    last, or starting further up in the same text. A run goes if it cannot be extended, so the
    first copy of any line stays. Blank runs stay too, as they only set paragraphs apart. A greater
    ``min_chars``, counted over trimmed lines, also spares short ones such as a closing brace.

    ``deleted_runs`` lists each run's ``first_line``, from 0, and ``n_lines``; runs may overlap. It
    replaces a column of that name, and other columns stay. A text without such runs stays as it
    is, even null. Rows that are equal in id and text are one document, and all get its result.
    Texts and runs may be of any length, and no rows give no rows.
    """
    runs = _copied_runs(_repeated_stretches(documents, min_chars))
    by_document = runs.groupBy("document").agg(
        sort_array(collect_list(struct("first_line", "n_lines"))).alias("runs")
    )
    rows = documents.select(document_key().alias("document"), struct("*").alias("row"))
    touched = when(col("runs").isNotNull(), whole_text("row.text")).alias("text")
    edit = apply_kernel(
        struct(touched, "runs"),
        lambda: partial(_edits, min_chars),
        f"text string, runs {_RUNS}",
    )
    # Filters are not pushed through a generator, so each text is edited exactly once.
    once = explode(array(edit)).alias("edit")
    edited = rows.join(by_document, "document", "left").select("row", once)
    row = col("row").withField("text", coalesce("edit.text", "row.text"))
    row = row.withField("deleted_runs", col("edit.runs"))
    return edited.select(row.alias("row")).select("row.*")


def _repeated_stretches(documents: DataFrame, min_chars: int) -> DataFrame:
    """The unbroken stretches of lines that occur more than once, as sequences of line ids."""
    split = documents.select(
        document_key().alias("document"), F.split(whole_text(), "\n").alias("lines")
    )
    lines = split.select(
        "document", posexplode("lines").alias("number", "line")
    ).select(
        "document.*",
        "number",
        length("line").alias("chars"),
        xxhash64("line").alias("high"),
        xxhash64(lit(1), "line").alias("low"),
    )
    digest = ["high", "low"]
    repeated = lines.groupBy(*digest).count().filter("count > 1")
    line_ids = checkpointed(
        repeated.withColumn("symbol", monotonically_increasing_id())
    )

    in_order = Window.partitionBy("id", "content").orderBy("number")
    skipped = (col("number") - row_number().over(in_order)).alias("skipped")
    known = salted_join(lines, line_ids.drop("count"), digest, sizes=line_ids)
    # Repeats of a row are reduced first, so that a window holds the lines of one document once.
    known = known.drop(*digest).distinct()
    unbroken = known.select("*", skipped).groupBy("id", "content", "skipped")
    stretches = unbroken.agg(
        F.min("number").alias("first_line"),
        sort_array(collect_list(struct("number", "symbol", "chars"))).alias("lines"),
    )
    chars = aggregate("lines.chars", lit(0), lambda total, more: total + more)
    sequence = struct("id", "content", "first_line").alias("sequence")
    return checkpointed(
        stretches.filter(chars >= min_chars).select(
            sequence, col("lines.symbol").alias("symbols")
        )
    )


def _copied_runs(stretches: DataFrame) -> DataFrame:
    """Runs that also start earlier, by ``document``; each maximal one is among them."""
    firsts = checkpointed(
        stretches.groupBy("symbols").agg(F.min("sequence").alias("sequence"))
    )
    copies = stretches.join(firsts, "sequence", "left_anti")
    runs = longest_earlier_runs(firsts).filter("length > 0")
    return runs.union(copies.select("sequence", lit(0), size("symbols"))).select(
        struct("sequence.id", "sequence.content").alias("document"),
        (col("sequence.first_line") + col("offset")).alias("first_line"),
        col("length").alias("n_lines"),
    )


def _edits(min_chars: int, rows: pa.StructArray) -> pa.Array:
    edits = [
        _edit(row["text"] or "", row["runs"] or [], min_chars)
        for row in rows.to_pylist()
    ]
    return pa.array(edits, pa.struct({"text": pa.string(), "runs": _ARROW_RUNS}))


def _edit(text: str, runs: list[dict], min_chars: int) -> dict:
    """The text without those of its sorted runs that are maximal and long enough, if any are."""
    lines = text.split("\n")
    chars_before = [0, *accumulate(len(line.strip()) for line in lines)]
    kept, deleted, reached = [], [], 0
    for run in runs:
        start = run["first_line"]
        end = run["first_line"] + run["n_lines"]
        if end > reached and chars_before[end] - chars_before[start] >= min_chars:
            kept += lines[reached:start]
            deleted.append(run)
            reached = end
    return {
        "text": "\n".join(kept + lines[reached:]) if deleted else None,
        "runs": deleted,
    }
