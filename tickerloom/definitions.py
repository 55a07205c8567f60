"""Reference queries for the jobs, written in DuckDB SQL against the landing tables.

They define each job's expected output as simply as possible, without regard for scale, and the
tests compare the Spark jobs against them. Each is stored in the ``sql`` folder next to its job's
code and can include another query with a ``{name}`` placeholder.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{(\w+)\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a reference query exists for ``name``."""
    return name in _files()


def definition(name: str) -> str:
    """Load the named reference query with its includes expanded."""
    return expand_includes(_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Recursively replace each ``{name}`` placeholder with the query it refers to."""
    return _INCLUDE_PATTERN.sub(lambda match: f"\n{definition(match[1])}", sql)
